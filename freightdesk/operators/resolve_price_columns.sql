-- Price header per container type: exact (spaces removed, upper case), then each alias
-- in turn, then containment either way; lowest tier, earlier alias, leftmost wins.
WITH headers AS (
SELECT DISTINCT workbook, sheet_idx, col_idx, header,
       regexp_replace(header, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
FROM rate_cells),
cleaned AS (
SELECT workbook, sheet_idx, col_idx, header,
       CASE WHEN regexp_matches(upper(t), '20GP|40GP|40HQ') THEN regexp_replace(t, '[ \x{3000}]', '', 'g')
            ELSE t END AS clean_header
FROM headers),
first_seen AS (
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY clean_header ORDER BY workbook, sheet_idx, col_idx) = 1),
union_headers AS (
SELECT clean_header, CAST(row_number() OVER (ORDER BY workbook, sheet_idx, col_idx) AS INT) AS position
FROM first_seen),
leftmost AS (
SELECT workbook, sheet_idx, clean_header, min(col_idx) AS col_idx FROM cleaned GROUP BY ALL),
sheet_values AS (
SELECT DISTINCT c.workbook, c.sheet_idx, c.row_no, l.clean_header, c.value
FROM rate_cells c JOIN leftmost l
  ON l.workbook = c.workbook AND l.sheet_idx = c.sheet_idx AND l.col_idx = c.col_idx),
rate_rows AS (
SELECT DISTINCT workbook, sheet_idx, row_no FROM rate_cells),
union_rows AS (
SELECT r.workbook, r.sheet_idx, r.row_no, u.position, u.clean_header, v.value
FROM rate_rows r CROSS JOIN union_headers u
LEFT JOIN sheet_values v
  ON v.workbook = r.workbook AND v.sheet_idx = r.sheet_idx AND v.row_no = r.row_no
 AND v.clean_header = u.clean_header),
price_types AS (
SELECT * FROM (VALUES ('20GP'), ('40GP'), ('40HQ')) v(container_type)),
price_aliases AS (
SELECT * FROM (VALUES ('40HQ', '40HC', 0), ('40HQ', '40HIGH', 1), ('20GP', '20GP', 0),
                      ('20GP', '20FT', 1)) a(container_type, alias, k)),
squeezed AS (
SELECT clean_header, position, upper(replace(clean_header, ' ', '')) AS s
FROM union_headers WHERE clean_header <> ''),
price_candidates AS (
SELECT t.container_type, q.clean_header, q.position, 1 AS tier, 0 AS k
FROM price_types t JOIN squeezed q ON q.s = t.container_type
UNION ALL
SELECT a.container_type, q.clean_header, q.position, 2, a.k
FROM price_aliases a JOIN squeezed q ON contains(q.s, a.alias) OR contains(a.alias, q.s)
UNION ALL
SELECT t.container_type, q.clean_header, q.position, 3, 0
FROM price_types t JOIN squeezed q ON contains(q.s, t.container_type) OR contains(t.container_type, q.s)),
best_price AS (
SELECT * FROM price_candidates
QUALIFY row_number() OVER (PARTITION BY container_type ORDER BY tier, k, position) = 1),
price_columns AS (
SELECT t.container_type, b.clean_header, b.position, CAST(b.tier AS INT) AS tier
FROM price_types t LEFT JOIN best_price b USING (container_type))
SELECT * FROM price_columns
