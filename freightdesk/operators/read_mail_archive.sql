-- One row per message id; the body is text, else HTML, else empty.
WITH mail AS (
SELECT * FROM mail_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
SELECT message_id, received_at, subject,
       CASE WHEN text IS NOT NULL THEN text WHEN html IS NOT NULL THEN html ELSE '' END AS body,
       CAST(len(attachments) AS INT) AS n_attachments
FROM mail
