-- The intake table after all landed mail: one row per message with supplier type,
-- attachment count and PDF count.
WITH mail AS (
SELECT * FROM mail_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
SELECT message_id, received_at,
       CASE WHEN contains(upper(coalesce(subject, '') || ' ' || coalesce(text, '')), 'SRTS')
            THEN 'SRTS' ELSE 'OTHER' END AS supplier_type,
       CAST(len(attachments) AS INT) AS n_attachments,
       CAST(len(list_filter(attachments, lambda a: ends_with(lower(a.filename), '.pdf')
                             AND NOT contains(lower(a.filename), 'bank detail')
                             AND NOT contains(lower(a.filename), 'bank_detail'))) AS INT) AS n_pdf
FROM mail
