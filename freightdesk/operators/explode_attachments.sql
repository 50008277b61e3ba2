-- One row per attachment of each distinct message, with its 0-based position.
WITH mail AS (
SELECT * FROM mail_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1),
att AS (
SELECT m.message_id, CAST(i AS INT) AS attachment_idx, m.attachments[i + 1].filename AS filename,
       m.attachments[i + 1].payload AS payload
FROM mail m, range(len(m.attachments)) r(i))
SELECT message_id, attachment_idx, filename, CAST(octet_length(payload) AS INT) AS payload_bytes
FROM att
