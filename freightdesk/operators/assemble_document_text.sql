-- Per document: page 1, the non-blank pages joined in order (each + newline), page count.
WITH mail AS (
SELECT * FROM mail_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1),
att AS (
SELECT m.message_id, CAST(i AS INT) AS attachment_idx, m.attachments[i + 1].filename AS filename,
       m.attachments[i + 1].payload AS payload
FROM mail m, range(len(m.attachments)) r(i)),
kept AS (
SELECT * FROM att
WHERE ends_with(lower(filename), '.pdf') AND NOT contains(lower(filename), 'bank detail')
  AND NOT contains(lower(filename), 'bank_detail')),
hexed AS (
SELECT *, substring(hex(payload), 19) AS body_hex,
       starts_with(hex(payload), '255044462D312E340A') AS has_header
FROM kept),
parts AS (
SELECT *, CASE WHEN regexp_matches(body_hex, '^(?:[0-9A-F]{2})*?0A2525454F460A')
               THEN regexp_extract(body_hex, '^((?:[0-9A-F]{2})*?)0A2525454F460A', 1)
               ELSE body_hex END AS part
FROM hexed),
decoded AS (
SELECT message_id, attachment_idx, filename,
       CASE WHEN payload IS NULL OR NOT has_header OR part = '' THEN NULL
            ELSE try(decode(unhex(part))) END AS body,
       CASE WHEN payload IS NULL THEN 'no payload'
            WHEN NOT has_header THEN 'not a PDF'
            WHEN part = '' THEN 'no text'
            WHEN try(decode(unhex(part))) IS NULL THEN 'not UTF-8 text' END AS error
FROM parts),
pages AS (
SELECT d.message_id, d.attachment_idx, d.filename, CAST(i + 1 AS INT) AS page_no,
       string_split(d.body, chr(12))[i + 1] AS text, CAST(NULL AS VARCHAR) AS error
FROM decoded d, range(len(string_split(d.body, chr(12)))) r(i)
WHERE d.error IS NULL
UNION ALL
SELECT message_id, attachment_idx, filename, NULL, NULL, error FROM decoded WHERE error IS NOT NULL),
documents AS (
SELECT message_id, attachment_idx, min(filename) AS filename,
       max(text) FILTER (WHERE page_no = 1) AS first_page,
       nullif(string_agg(text || chr(10), '' ORDER BY page_no)
                FILTER (WHERE regexp_replace(text, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''), '') AS full_text,
       CAST(count(page_no) AS INT) AS n_pages,
       bool_and(error IS NULL) AS readable
FROM pages GROUP BY message_id, attachment_idx),
classified AS (
SELECT *, CASE
   WHEN NOT readable OR first_page IS NULL THEN 'UNKNOWN'
   WHEN contains(upper(first_page), 'BANK DETAILS') THEN 'IGNORE'
   WHEN (contains(upper(coalesce(filename, '')), 'HBL') OR contains(upper(coalesce(filename, '')), 'MBL'))
        AND NOT contains(upper(coalesce(filename, '')), 'INVOICE') THEN 'BL'
   WHEN regexp_matches(upper(first_page), 'INVOICE|DEBIT NOTE|TAX RECEIPT|PAYMENT REQUEST|CREDIT NOTE')
        AND regexp_matches(upper(first_page), 'BILL OF LADING|WAYBILL|TELEX RELEASE|CARGO RECEIPT')
   THEN CASE WHEN contains(substring(upper(first_page), 1, 500), 'BILL OF LADING') THEN 'BL'
             WHEN regexp_matches(upper(first_page), 'TOTAL|AMOUNT DUE|BALANCE') THEN 'INVOICE'
             ELSE 'BL' END
   WHEN regexp_matches(upper(first_page), 'INVOICE|DEBIT NOTE|TAX RECEIPT|PAYMENT REQUEST|CREDIT NOTE') THEN 'INVOICE'
   WHEN regexp_matches(upper(first_page), 'BILL OF LADING|WAYBILL|TELEX RELEASE|CARGO RECEIPT') THEN 'BL'
   ELSE 'UNKNOWN' END AS doc_type
FROM documents),
routes AS (
SELECT message_id, attachment_idx, doc_type, doc_type IN ('INVOICE', 'UNKNOWN') AS is_invoice,
       doc_type IN ('BL', 'UNKNOWN') AS is_bl
FROM classified WHERE doc_type <> 'IGNORE'),
per_message AS (
SELECT m.message_id, CAST(count(r.message_id) AS INT) AS n_documents,
       CAST(count(*) FILTER (WHERE r.is_invoice) AS INT) AS n_invoice,
       CAST(count(*) FILTER (WHERE r.is_bl) AS INT) AS n_bl
FROM mail m LEFT JOIN routes r USING (message_id) GROUP BY m.message_id)
SELECT message_id, attachment_idx, filename, first_page, full_text,
       CASE WHEN readable THEN n_pages ELSE 0 END AS n_pages, readable
FROM documents
