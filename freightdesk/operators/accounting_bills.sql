-- One import row per ledger line: contact, invoice number (file number, OBL, HBL),
-- dates as yyyy/MM/dd, description, bill-mode quantity and positive unit amount, the
-- fixed account, tax type and tax, and the currency (USD when none is given).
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
due AS (
SELECT *, regexp_replace(due_date, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM charge_ledger),
parsed AS (
SELECT *, coalesce(t <> '', false) AS due_stated,
       CASE WHEN regexp_matches(t, '^\d{4}/\d{1,2}/\d{1,2}$')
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
       END AS due_parsed
FROM due),
dated AS (
SELECT *,
       CASE WHEN coalesce(contains(upper(supplier_name), 'SRTS'), false)
            THEN coalesce(eta + 7, invoice_date + 30)
            WHEN due_stated THEN due_parsed
            ELSE invoice_date + 30 END AS due_on
FROM parsed)
SELECT CASE WHEN coalesce(contains(upper(f.supplier_name), 'SRTS'), false) THEN 'SRTS Far East Ltd'
            ELSE nullif(regexp_replace(f.supplier_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') END AS "*ContactName",
       CAST(NULL AS VARCHAR) AS "EmailAddress", CAST(NULL AS VARCHAR) AS "POAddressLine1",
       CAST(NULL AS VARCHAR) AS "POAddressLine2", CAST(NULL AS VARCHAR) AS "POAddressLine3",
       CAST(NULL AS VARCHAR) AS "POAddressLine4", CAST(NULL AS VARCHAR) AS "POCity",
       CAST(NULL AS VARCHAR) AS "PORegion", CAST(NULL AS VARCHAR) AS "POPostalCode",
       CAST(NULL AS VARCHAR) AS "POCountry",
       concat_ws('/', nullif(regexp_replace(f.file_no, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''),
                      nullif(regexp_replace(f.obl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''),
                      nullif(regexp_replace(f.hbl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS "*InvoiceNumber",
       strftime(f.invoice_date, '%Y/%m/%d') AS "*InvoiceDate",
       strftime(d.due_on, '%Y/%m/%d') AS "*DueDate",
       CAST(NULL AS VARCHAR) AS "Total", CAST(NULL AS VARCHAR) AS "InventoryItemCode",
       nullif(regexp_replace(f.item, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS "Description",
       CASE WHEN NOT (f.quantity_status = 'blank' AND f.bill_quantity = 0) THEN CAST(f.bill_quantity AS VARCHAR) END AS "*Quantity",
       CAST(CASE WHEN f.bill_unit_price > 0 THEN f.bill_unit_price END AS VARCHAR) AS "*UnitAmount",
       '310' AS "*AccountCode", 'Tax on Purchases' AS "*TaxType", '0' AS "TaxAmount",
       CAST(NULL AS VARCHAR) AS "TrackingName1", CAST(NULL AS VARCHAR) AS "TrackingOption1",
       CAST(NULL AS VARCHAR) AS "TrackingName2", CAST(NULL AS VARCHAR) AS "TrackingOption2",
       CASE WHEN regexp_full_match(nullif(regexp_replace(f.currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '[A-Za-z]{3}') THEN upper(nullif(regexp_replace(f.currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''))
            WHEN contains(nullif(regexp_replace(f.currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '$') THEN 'USD'
            WHEN contains(nullif(regexp_replace(f.currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '€') THEN 'EUR'
            WHEN contains(nullif(regexp_replace(f.currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '¥') THEN 'CNY'
            ELSE 'USD' END AS "Currency"
FROM filled f JOIN dated d USING (line_id)
