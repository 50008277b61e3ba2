-- SRTS when the subject or the plain-text body mentions it in any case.
WITH mail AS (
SELECT * FROM mail_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
SELECT message_id,
       CASE WHEN contains(upper(coalesce(subject, '') || ' ' || coalesce(text, '')), 'SRTS')
            THEN 'SRTS' ELSE 'OTHER' END AS supplier_type
FROM mail
