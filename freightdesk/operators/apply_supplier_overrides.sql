-- SRTS mail forces supplier SRTS and currency USD; other mail keeps what was extracted.
WITH final AS (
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
mail AS (
SELECT * FROM mail_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1),
tags AS (
SELECT message_id,
       CASE WHEN contains(upper(coalesce(subject, '') || ' ' || coalesce(text, '')), 'SRTS')
            THEN 'SRTS' ELSE 'OTHER' END AS supplier_type
FROM mail)
SELECT p.message_id, p.attachment_idx, p.line_idx, t.supplier_type,
       CASE WHEN t.supplier_type = 'SRTS' THEN 'SRTS' ELSE p.supplier_name END AS supplier_name,
       CASE WHEN t.supplier_type = 'SRTS' THEN 'USD' ELSE p.currency END AS currency
FROM parsed p LEFT JOIN tags t USING (message_id)
