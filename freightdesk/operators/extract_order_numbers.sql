-- Letters and digits right after the first ORDER NO (any case) and optional white space.
WITH mail AS (
SELECT * FROM mail_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1),
tail AS (
SELECT message_id, subject, strpos(upper(subject), 'ORDER NO') AS pos FROM mail)
SELECT message_id,
       CASE WHEN pos > 0 THEN nullif(regexp_extract(substr(subject, pos + 8), '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([A-Za-z0-9]+)', 1), '') END AS order_no
FROM tail
