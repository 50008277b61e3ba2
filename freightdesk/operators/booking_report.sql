-- The 41-column booking report, one row per ledger line: trimmed names and keys, dates
-- as yyyy/MM/dd, the client, report-mode quantities and positive prices in the 20ft,
-- 40ft or 40ft-HQ pair, and their product as the line total.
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
typed AS (SELECT *, CASE WHEN regexp_extract(upper(coalesce(container_type, '')), '(20|40|45)', 1) = '20' THEN '20GP'
            WHEN regexp_extract(upper(coalesce(container_type, '')), '(20|40|45)', 1) IN ('40', '45')
            THEN CASE WHEN regexp_matches(upper(coalesce(container_type, '')), 'HQ|HC|HIGH|CUBE')
                      THEN '40HQ' ELSE '40GP' END
            WHEN regexp_matches(upper(coalesce(container_type, '')), 'HQ|HC|HIGH|CUBE') THEN '40HQ'
            WHEN contains(upper(coalesce(container_type, '')), 'TEU') THEN '20GP'
            WHEN contains(upper(coalesce(container_type, '')), 'FEU') THEN '40GP'
            ELSE 'Unknown' END AS kind FROM filled),
client_col AS (
SELECT workbook, sheet_idx, min(col_idx) AS client_col
FROM booking_cells
WHERE regexp_matches(lower(header), 'client|customer|cnee|consignee')
GROUP BY workbook, sheet_idx),
cells AS (
SELECT b.*, c.client_col FROM booking_cells b JOIN client_col c USING (workbook, sheet_idx)),
booking_rows AS (
SELECT workbook, sheet_idx, row_no,
       max(CASE WHEN col_idx = client_col THEN nullif(regexp_replace(value, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') END) AS client,
       min(sheet) AS sheet
FROM cells GROUP BY workbook, sheet_idx, row_no),
tokens AS (
SELECT DISTINCT workbook, sheet_idx, row_no, upper(nullif(regexp_replace(value, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS token
FROM cells),
booking_index AS (
SELECT t.workbook, t.sheet_idx, t.row_no, t.token, r.client, r.sheet || '-row' || CAST(t.row_no AS VARCHAR) AS position
FROM tokens t JOIN booking_rows r USING (workbook, sheet_idx, row_no)
WHERE t.token IS NOT NULL),
keys AS (
SELECT line_id,
       upper(nullif(regexp_replace(booking_no, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS k1,
       upper(nullif(regexp_replace(obl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS k2,
       upper(nullif(regexp_replace(hbl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS k3
FROM charge_ledger),
hits AS (
SELECT DISTINCT k.line_id, i.workbook, i.sheet_idx, i.row_no, i.client, i.position
FROM keys k JOIN booking_index i ON i.token = k.k1 OR i.token = k.k2 OR i.token = k.k3),
ranked AS (
SELECT *, count(*) OVER (PARTITION BY line_id) AS n,
       row_number() OVER (PARTITION BY line_id ORDER BY workbook, sheet_idx, row_no) AS rn
FROM hits),
matched AS (
SELECT l.line_id,
       CASE WHEN r.n IS NULL THEN 'no client mapping' ELSE r.client END AS client_name,
       r.position,
       CASE WHEN r.n > 1 THEN 'Warning: Multiple matches found (' || CAST(r.n AS VARCHAR) || ')' END AS note,
       CAST(coalesce(r.n, 0) AS INT) AS n_matches
FROM charge_ledger l LEFT JOIN ranked r ON r.line_id = l.line_id AND r.rn = 1)
SELECT 'Bill' AS "Type", nullif(regexp_replace(l.supplier_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS "From/to",
       CAST(NULL AS VARCHAR) AS "todo", 'Checked/correct' AS "check rate",
       nullif(regexp_replace(l.loading_port, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS "POL", nullif(regexp_replace(l.destination, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS "POD", nullif(regexp_replace(l.carrier, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS "Carrier for SRTS",
       nullif(regexp_replace(l.file_no, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS "File no", nullif(regexp_replace(l.obl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS "MBL", nullif(regexp_replace(l.hbl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS "HBLs",
       nullif(regexp_replace(l.booking_no, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS "Booking number matching",
       strftime(l.etd, '%Y/%m/%d') AS "ETD/atd", strftime(l.eta, '%Y/%m/%d') AS "ETA",
       m.client_name AS "Customer", CAST(NULL AS VARCHAR) AS "INV-Number",
       CASE WHEN l.kind = '20GP' THEN l.report_quantity END AS "# 20ft",
       CASE WHEN l.kind = '40GP' THEN l.report_quantity END AS "# 40ft",
       CASE WHEN l.kind = '40HQ' THEN l.report_quantity END AS "# 40ft hq",
       CASE WHEN l.kind = '20GP' AND l.report_unit_price > 0 THEN l.report_unit_price END AS "price 20ft",
       CASE WHEN l.kind = '40GP' AND l.report_unit_price > 0 THEN l.report_unit_price END AS "price 40ft",
       CASE WHEN l.kind = '40HQ' AND l.report_unit_price > 0 THEN l.report_unit_price END AS "price 40ft hq",
       CAST(NULL AS VARCHAR) AS "ETS 20ft",
       CAST(NULL AS VARCHAR) AS "ETS 40ft",
       CAST(NULL AS VARCHAR) AS "ETS HQ",
       CAST(NULL AS VARCHAR) AS "Other charge per container",
       CAST(NULL AS VARCHAR) AS "comment on other charge",
       CAST(CASE WHEN l.report_quantity > 0 AND l.report_unit_price > 0
                 THEN l.report_quantity * l.report_unit_price END AS DECIMAL(38,8)) AS "total",
       CAST(NULL AS VARCHAR) AS "# 20ft.1",
       CAST(NULL AS VARCHAR) AS "# 40ft.1",
       CAST(NULL AS VARCHAR) AS "# 40ft hq.1",
       CAST(NULL AS VARCHAR) AS "price 20ft.1",
       CAST(NULL AS VARCHAR) AS "price 40ft.1",
       CAST(NULL AS VARCHAR) AS "price 40ft hq.1",
       CAST(NULL AS VARCHAR) AS "ets 20ft.1",
       CAST(NULL AS VARCHAR) AS "ets 40ft.1",
       CAST(NULL AS VARCHAR) AS "ets hq.1",
       CAST(NULL AS VARCHAR) AS "Other charge per container.1",
       CAST(NULL AS VARCHAR) AS "Comment on other charge.1",
       CAST(NULL AS VARCHAR) AS "Total.1",
       CAST(NULL AS VARCHAR) AS "Difference",
       CAST(NULL AS VARCHAR) AS "JC check"
FROM typed l JOIN matched m USING (line_id)
