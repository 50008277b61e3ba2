-- Where each extracted invoice and paired bill of lading is filed (a document once).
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
FROM mail m LEFT JOIN routes r USING (message_id) GROUP BY m.message_id),
final AS (
SELECT * FROM extract_replies
WHERE content IS NOT NULL AND error IS NULL
QUALIFY row_number() OVER (PARTITION BY message_id, attachment_idx
                           ORDER BY requested_at DESC, reply_id DESC) = 1),
body AS (
SELECT message_id, attachment_idx, reply_id, model,
       regexp_replace(replace(replace(content, '```json', ''), '```', ''), '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
FROM final),
arr AS (
SELECT *, CASE WHEN starts_with(t, '[') AND ends_with(t, ']') THEN t
               WHEN starts_with(t, '{') AND ends_with(t, '}') THEN '[' || t || ']' END AS a
FROM body),
items AS (
SELECT *, json_extract(a, '$[*]') AS objs FROM arr WHERE a IS NOT NULL AND json_valid(a)),
good AS (
SELECT * FROM items
WHERE len(objs) > 0 AND list_bool_and(list_transform(objs, lambda x: json_type(x) = 'OBJECT'))),
lines AS (
SELECT message_id, attachment_idx, reply_id, model, CAST(i AS INT) AS line_idx, objs[i + 1] AS o
FROM good, range(len(objs)) r(i)),
parsed AS (
SELECT message_id, attachment_idx, line_idx,
       json_extract_string(o, '$."InvoiceNo"') AS invoice_no,
       json_extract_string(o, '$."OriginalFileNo"') AS original_file_no,
       json_extract_string(o, '$."DATE"') AS invoice_date,
       json_extract_string(o, '$."Carrier"') AS carrier,
       json_extract_string(o, '$."loadingport"') AS loading_port,
       json_extract_string(o, '$."Destination"') AS destination,
       json_extract_string(o, '$."Vessel_Voyage"') AS vessel_voyage,
       json_extract_string(o, '$."ETD"') AS etd,
       json_extract_string(o, '$."ETADate"') AS eta,
       json_extract_string(o, '$."OBL"') AS obl,
       json_extract_string(o, '$."HBL"') AS hbl,
       json_extract_string(o, '$."Receipt"') AS receipt,
       json_extract_string(o, '$."DueDate"') AS due_date,
       json_extract_string(o, '$."SupplierName"') AS supplier_name,
       json_extract_string(o, '$."OCEANFREIGHT"') AS item,
       json_extract_string(o, '$."XUSD"') AS quantity,
       json_extract_string(o, '$."USD"') AS amount,
       json_extract_string(o, '$."Currency"') AS currency,
       json_extract_string(o, '$."Unit_Price"') AS unit_price,
       json_extract_string(o, '$."Container_Type"') AS container_type
FROM lines),
headers AS (
SELECT message_id, attachment_idx,
       coalesce(nullif(regexp_replace(original_file_no, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''),
                nullif(regexp_replace(invoice_no, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS archive_key,
       nullif(regexp_replace(hbl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS hbl
FROM parsed
QUALIFY row_number() OVER (PARTITION BY message_id, attachment_idx ORDER BY line_idx) = 1),
bl_docs AS (
SELECT message_id, attachment_idx FROM routes WHERE doc_type = 'BL'
UNION ALL
SELECT message_id, attachment_idx FROM routes r WHERE doc_type = 'UNKNOWN'
  AND NOT EXISTS (SELECT 1 FROM headers h
                  WHERE h.message_id = r.message_id AND h.attachment_idx = r.attachment_idx)),
first_invoice AS (
SELECT * FROM headers QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY attachment_idx) = 1),
pairs AS (
SELECT b.message_id, b.attachment_idx, f.attachment_idx AS invoice_attachment_idx, f.hbl
FROM bl_docs b JOIN first_invoice f USING (message_id)),
archive_rows AS (
SELECT h.message_id, h.attachment_idx, 'Invoice附件' AS folder,
       CASE WHEN h.archive_key IS NOT NULL THEN 'invoice ' || h.archive_key || '.pdf' ELSE a.filename END AS base
FROM headers h LEFT JOIN att a USING (message_id, attachment_idx)
UNION ALL
SELECT p.message_id, p.attachment_idx, 'BL附件',
       CASE WHEN p.hbl IS NOT NULL THEN 'BL ' || p.hbl || '.pdf' ELSE 'BL_未知_' || a.filename END
FROM pairs p LEFT JOIN att a USING (message_id, attachment_idx)
WHERE NOT EXISTS (SELECT 1 FROM headers h
                  WHERE h.message_id = p.message_id AND h.attachment_idx = p.attachment_idx)),
named AS (
SELECT message_id, attachment_idx, folder, translate(base, '<>:"/\|?*', '_________') AS base_name
FROM archive_rows),
numbered AS (
SELECT *, row_number() OVER (PARTITION BY folder, base_name ORDER BY message_id, attachment_idx) - 1 AS n
FROM named),
manifest AS (
SELECT message_id, attachment_idx, folder,
       CASE WHEN n = 0 THEN base_name
            WHEN contains(base_name, '.')
            THEN regexp_extract(base_name, '(?s)^(.*)\.[^.]*$', 1) || '_' || CAST(n AS VARCHAR)
                 || regexp_extract(base_name, '(\.[^.]*)$', 1)
            ELSE base_name || '_' || CAST(n AS VARCHAR) END AS target_name
FROM numbered)
SELECT * FROM manifest
