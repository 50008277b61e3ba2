-- Per bill of the accounting import (contact, invoice number, currency): lines, the
-- invoiced total of well-formed amounts, the total the import carries (quantity times a
-- positive unit price), their difference and the number of credit lines.
WITH kept AS (
SELECT *,
       regexp_replace(coalesce(quantity, ''), '[^0-9.]', '', 'g') AS quantity_kept,
       regexp_matches(coalesce(quantity, ''), '^[^0-9]*-') AS quantity_neg,
       regexp_replace(coalesce(unit_price, ''), '[^0-9.]', '', 'g') AS unit_price_kept,
       regexp_matches(coalesce(unit_price, ''), '^[^0-9]*-') AS unit_price_neg,
       regexp_replace(coalesce(amount, ''), '[^0-9.]', '', 'g') AS amount_kept,
       regexp_matches(coalesce(amount, ''), '^[^0-9]*-') AS amount_neg,
       1 AS _k
FROM charge_ledger),
mag AS (
SELECT *,
       TRY_CAST(round(TRY_CAST(quantity_kept AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS quantity_mag,
       TRY_CAST(round(TRY_CAST(unit_price_kept AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS unit_price_mag,
       TRY_CAST(round(TRY_CAST(amount_kept AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS amount_mag,
       1 AS _m
FROM kept),
stat AS (
SELECT *,
       CASE WHEN NOT regexp_matches(quantity_kept, '[0-9]') THEN 'blank'
            WHEN length(quantity_kept) - length(replace(quantity_kept, '.', '')) > 1 OR quantity_mag IS NULL
            THEN 'malformed' ELSE 'ok' END AS quantity_status,
       CASE WHEN NOT regexp_matches(unit_price_kept, '[0-9]') THEN 'blank'
            WHEN length(unit_price_kept) - length(replace(unit_price_kept, '.', '')) > 1 OR unit_price_mag IS NULL
            THEN 'malformed' ELSE 'ok' END AS unit_price_status,
       CASE WHEN NOT regexp_matches(amount_kept, '[0-9]') THEN 'blank'
            WHEN length(amount_kept) - length(replace(amount_kept, '.', '')) > 1 OR amount_mag IS NULL
            THEN 'malformed' ELSE 'ok' END AS amount_status,
       1 AS _s
FROM mag),
money AS (
SELECT *,
       CAST(CASE WHEN quantity_status = 'blank' THEN 0 WHEN quantity_status = 'malformed' THEN NULL
                 WHEN quantity_neg THEN -quantity_mag ELSE quantity_mag END AS DECIMAL(18,4)) AS quantity_value,
       CAST(CASE WHEN unit_price_status = 'blank' THEN 0 WHEN unit_price_status = 'malformed' THEN NULL
                 WHEN unit_price_neg THEN -unit_price_mag ELSE unit_price_mag END AS DECIMAL(18,4)) AS unit_price_value,
       CAST(CASE WHEN amount_status = 'blank' THEN 0 WHEN amount_status = 'malformed' THEN NULL
                 WHEN amount_neg THEN -amount_mag ELSE amount_mag END AS DECIMAL(18,4)) AS amount_value,
       1 AS _v
FROM stat),
imputed AS (
SELECT *,
       coalesce(unit_price_value = 0 AND amount_value > 0, false) AS bill_fill,
       coalesce(unit_price_value = 0 AND amount_value > 0 AND quantity_value = 0, false) AS report_fill
FROM money),
filled AS (
SELECT *,
       CASE WHEN bill_fill THEN CAST(1 AS DECIMAL(18,4)) ELSE quantity_value END AS bill_quantity,
       CASE WHEN bill_fill THEN amount_value ELSE unit_price_value END AS bill_unit_price,
       CASE WHEN report_fill THEN CAST(1 AS DECIMAL(18,4)) ELSE quantity_value END AS report_quantity,
       CASE WHEN report_fill THEN amount_value ELSE unit_price_value END AS report_unit_price
FROM imputed),
keyed AS (
SELECT *,
       CASE WHEN coalesce(contains(upper(supplier_name), 'SRTS'), false) THEN 'SRTS Far East Ltd'
            ELSE nullif(regexp_replace(supplier_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') END AS contact_name,
       concat_ws('/', nullif(regexp_replace(file_no, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''),
                      nullif(regexp_replace(obl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''),
                      nullif(regexp_replace(hbl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS invoice_ref,
       CASE WHEN regexp_full_match(coalesce(regexp_replace(currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '[A-Za-z]{3}')
            THEN upper(regexp_replace(currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
            WHEN contains(currency, '$') THEN 'USD'
            WHEN contains(currency, '€') THEN 'EUR'
            WHEN contains(currency, '¥') THEN 'CNY'
            ELSE 'USD' END AS currency_code
FROM filled),
bills AS (
SELECT contact_name, invoice_ref, currency_code, count(*) AS lines,
       CAST(coalesce(sum(amount_value) FILTER (WHERE amount_status = 'ok'), 0) AS DECIMAL(38,4)) AS invoiced_total,
       CAST(coalesce(sum(CASE WHEN bill_unit_price > 0 THEN bill_quantity * bill_unit_price END), 0) AS DECIMAL(38,8)) AS import_total,
       count(*) FILTER (WHERE amount_status = 'ok' AND amount_value < 0) AS credit_lines
FROM keyed GROUP BY ALL)
SELECT contact_name, invoice_ref, currency_code, lines, invoiced_total, import_total,
       CAST(invoiced_total - import_total AS DECIMAL(38,8)) AS difference, credit_lines
FROM bills
