-- Lines by client-match outcome.
WITH client_col AS (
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
SELECT count(*) AS total, count(*) FILTER (WHERE n_matches = 0) AS unmatched,
       count(*) FILTER (WHERE n_matches = 1) AS single, count(*) FILTER (WHERE n_matches > 1) AS multiple
FROM matched
