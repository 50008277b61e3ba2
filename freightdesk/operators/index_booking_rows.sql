-- Each booking row's distinct trimmed upper-case cell values, with its client and position.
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
WHERE t.token IS NOT NULL)
SELECT * FROM booking_index
