-- Extracted dates parsed per row, day-first, after dropping a time of day; English
-- month names ('30 Dec 2025', 'December 30, 2025') are read too.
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
texts AS (
SELECT message_id, attachment_idx, line_idx,
       regexp_replace(regexp_replace(invoice_date, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r ]\d{1,2}:\d{2}(:\d{2})?$', '') AS t_invoice,
       regexp_replace(regexp_replace(etd, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r ]\d{1,2}:\d{2}(:\d{2})?$', '') AS t_etd,
       regexp_replace(regexp_replace(eta, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r ]\d{1,2}:\d{2}(:\d{2})?$', '') AS t_eta
FROM parsed)
SELECT message_id, attachment_idx, line_idx,
       (SELECT coalesce(CASE WHEN regexp_matches(t, '^\d{4}/\d{1,2}/\d{1,2}$')
                 THEN try(make_date(CAST(split_part(t, '/', 1) AS INT), CAST(split_part(t, '/', 2) AS INT), CAST(split_part(t, '/', 3) AS INT)))
            WHEN regexp_matches(t, '^\d{4}-\d{1,2}-\d{1,2}$')
                 THEN try(make_date(CAST(split_part(t, '-', 1) AS INT), CAST(split_part(t, '-', 2) AS INT), CAST(split_part(t, '-', 3) AS INT)))
            WHEN regexp_matches(t, '^\d{4}\.\d{1,2}\.\d{1,2}$')
                 THEN try(make_date(CAST(split_part(t, '.', 1) AS INT), CAST(split_part(t, '.', 2) AS INT), CAST(split_part(t, '.', 3) AS INT)))
            WHEN regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{4}$')
                 THEN coalesce(try(make_date(CAST(split_part(t, '/', 3) AS INT), CAST(split_part(t, '/', 2) AS INT), CAST(split_part(t, '/', 1) AS INT))),
                               try(make_date(CAST(split_part(t, '/', 3) AS INT), CAST(split_part(t, '/', 1) AS INT), CAST(split_part(t, '/', 2) AS INT))))
            WHEN regexp_matches(t, '^\d{1,2}-\d{1,2}-\d{4}$')
                 THEN coalesce(try(make_date(CAST(split_part(t, '-', 3) AS INT), CAST(split_part(t, '-', 2) AS INT), CAST(split_part(t, '-', 1) AS INT))),
                               try(make_date(CAST(split_part(t, '-', 3) AS INT), CAST(split_part(t, '-', 1) AS INT), CAST(split_part(t, '-', 2) AS INT))))
       END,
                CASE WHEN regexp_matches(t, '^\d{1,2}[\t\n\x0b\f\r ]+[A-Za-z]{3}[\t\n\x0b\f\r ]+\d{4}$')
                     THEN try(make_date(CAST(regexp_extract(t, '(\d{4})$', 1) AS INT),
                                        list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                                      lower(regexp_extract(t, '([A-Za-z]{3})', 1))),
                                        CAST(regexp_extract(t, '^(\d{1,2})', 1) AS INT))) END,
                CASE WHEN regexp_matches(t, '^[A-Za-z]+[\t\n\x0b\f\r ]+\d{1,2},[\t\n\x0b\f\r ]+\d{4}$')
                     THEN try(make_date(CAST(regexp_extract(t, '(\d{4})$', 1) AS INT),
                                        list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'],
                                                      lower(regexp_extract(t, '^([A-Za-z]+)', 1))),
                                        CAST(regexp_extract(t, '(\d{1,2}),', 1) AS INT))) END) FROM (SELECT t_invoice AS t)) AS invoice_date,
       (SELECT coalesce(CASE WHEN regexp_matches(t, '^\d{4}/\d{1,2}/\d{1,2}$')
                 THEN try(make_date(CAST(split_part(t, '/', 1) AS INT), CAST(split_part(t, '/', 2) AS INT), CAST(split_part(t, '/', 3) AS INT)))
            WHEN regexp_matches(t, '^\d{4}-\d{1,2}-\d{1,2}$')
                 THEN try(make_date(CAST(split_part(t, '-', 1) AS INT), CAST(split_part(t, '-', 2) AS INT), CAST(split_part(t, '-', 3) AS INT)))
            WHEN regexp_matches(t, '^\d{4}\.\d{1,2}\.\d{1,2}$')
                 THEN try(make_date(CAST(split_part(t, '.', 1) AS INT), CAST(split_part(t, '.', 2) AS INT), CAST(split_part(t, '.', 3) AS INT)))
            WHEN regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{4}$')
                 THEN coalesce(try(make_date(CAST(split_part(t, '/', 3) AS INT), CAST(split_part(t, '/', 2) AS INT), CAST(split_part(t, '/', 1) AS INT))),
                               try(make_date(CAST(split_part(t, '/', 3) AS INT), CAST(split_part(t, '/', 1) AS INT), CAST(split_part(t, '/', 2) AS INT))))
            WHEN regexp_matches(t, '^\d{1,2}-\d{1,2}-\d{4}$')
                 THEN coalesce(try(make_date(CAST(split_part(t, '-', 3) AS INT), CAST(split_part(t, '-', 2) AS INT), CAST(split_part(t, '-', 1) AS INT))),
                               try(make_date(CAST(split_part(t, '-', 3) AS INT), CAST(split_part(t, '-', 1) AS INT), CAST(split_part(t, '-', 2) AS INT))))
       END,
                CASE WHEN regexp_matches(t, '^\d{1,2}[\t\n\x0b\f\r ]+[A-Za-z]{3}[\t\n\x0b\f\r ]+\d{4}$')
                     THEN try(make_date(CAST(regexp_extract(t, '(\d{4})$', 1) AS INT),
                                        list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                                      lower(regexp_extract(t, '([A-Za-z]{3})', 1))),
                                        CAST(regexp_extract(t, '^(\d{1,2})', 1) AS INT))) END,
                CASE WHEN regexp_matches(t, '^[A-Za-z]+[\t\n\x0b\f\r ]+\d{1,2},[\t\n\x0b\f\r ]+\d{4}$')
                     THEN try(make_date(CAST(regexp_extract(t, '(\d{4})$', 1) AS INT),
                                        list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'],
                                                      lower(regexp_extract(t, '^([A-Za-z]+)', 1))),
                                        CAST(regexp_extract(t, '(\d{1,2}),', 1) AS INT))) END) FROM (SELECT t_etd AS t)) AS etd,
       (SELECT coalesce(CASE WHEN regexp_matches(t, '^\d{4}/\d{1,2}/\d{1,2}$')
                 THEN try(make_date(CAST(split_part(t, '/', 1) AS INT), CAST(split_part(t, '/', 2) AS INT), CAST(split_part(t, '/', 3) AS INT)))
            WHEN regexp_matches(t, '^\d{4}-\d{1,2}-\d{1,2}$')
                 THEN try(make_date(CAST(split_part(t, '-', 1) AS INT), CAST(split_part(t, '-', 2) AS INT), CAST(split_part(t, '-', 3) AS INT)))
            WHEN regexp_matches(t, '^\d{4}\.\d{1,2}\.\d{1,2}$')
                 THEN try(make_date(CAST(split_part(t, '.', 1) AS INT), CAST(split_part(t, '.', 2) AS INT), CAST(split_part(t, '.', 3) AS INT)))
            WHEN regexp_matches(t, '^\d{1,2}/\d{1,2}/\d{4}$')
                 THEN coalesce(try(make_date(CAST(split_part(t, '/', 3) AS INT), CAST(split_part(t, '/', 2) AS INT), CAST(split_part(t, '/', 1) AS INT))),
                               try(make_date(CAST(split_part(t, '/', 3) AS INT), CAST(split_part(t, '/', 1) AS INT), CAST(split_part(t, '/', 2) AS INT))))
            WHEN regexp_matches(t, '^\d{1,2}-\d{1,2}-\d{4}$')
                 THEN coalesce(try(make_date(CAST(split_part(t, '-', 3) AS INT), CAST(split_part(t, '-', 2) AS INT), CAST(split_part(t, '-', 1) AS INT))),
                               try(make_date(CAST(split_part(t, '-', 3) AS INT), CAST(split_part(t, '-', 1) AS INT), CAST(split_part(t, '-', 2) AS INT))))
       END,
                CASE WHEN regexp_matches(t, '^\d{1,2}[\t\n\x0b\f\r ]+[A-Za-z]{3}[\t\n\x0b\f\r ]+\d{4}$')
                     THEN try(make_date(CAST(regexp_extract(t, '(\d{4})$', 1) AS INT),
                                        list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                                      lower(regexp_extract(t, '([A-Za-z]{3})', 1))),
                                        CAST(regexp_extract(t, '^(\d{1,2})', 1) AS INT))) END,
                CASE WHEN regexp_matches(t, '^[A-Za-z]+[\t\n\x0b\f\r ]+\d{1,2},[\t\n\x0b\f\r ]+\d{4}$')
                     THEN try(make_date(CAST(regexp_extract(t, '(\d{4})$', 1) AS INT),
                                        list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'],
                                                      lower(regexp_extract(t, '^([A-Za-z]+)', 1))),
                                        CAST(regexp_extract(t, '(\d{1,2}),', 1) AS INT))) END) FROM (SELECT t_eta AS t)) AS eta
FROM texts
