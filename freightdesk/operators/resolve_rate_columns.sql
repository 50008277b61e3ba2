-- Rate-card column roles over the union of headers: the leftmost keyword hit, else a
-- fixed position (carrier 2, POL 3, POD 8) or the first suitable date header.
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
lowered AS (
SELECT clean_header, position, lower(clean_header) AS h FROM union_headers),
role_hits AS (
SELECT 'carrier' AS role, clean_header, position FROM lowered
WHERE contains(h, 'carrier') OR contains(h, '船公司') OR contains(h, 'line')
UNION ALL
SELECT 'pol', clean_header, position FROM lowered
WHERE (contains(h, 'pol') AND contains(h, 'code')) OR (contains(h, 'pol') AND contains(h, 'port'))
   OR (contains(h, 'origin') AND contains(h, 'code')) OR h = 'pol'
UNION ALL
SELECT 'pod', clean_header, position FROM lowered
WHERE (contains(h, 'pod') AND contains(h, 'code')) OR (contains(h, 'pod') AND contains(h, 'port'))
   OR (contains(h, 'destination') AND contains(h, 'code'))
   OR (contains(h, 'discharge') AND contains(h, 'code')) OR h = 'pod'
UNION ALL
SELECT 'effective', clean_header, position FROM lowered
WHERE (contains(h, 'effective') AND contains(h, 'date')) OR contains(h, '生效日期')
UNION ALL
SELECT 'expiry', clean_header, position FROM lowered
WHERE contains(h, 'expiry date') OR contains(h, 'expiry_date') OR contains(h, '到期日期')
   OR (contains(h, 'expire') AND contains(h, 'date')) OR contains(h, 'valid until')
   OR contains(h, 'valid_until')),
keyword AS (
SELECT * FROM role_hits QUALIFY row_number() OVER (PARTITION BY role ORDER BY position) = 1),
effective_fallback AS (
SELECT clean_header, position FROM lowered
WHERE contains(h, 'date') AND NOT contains(h, 'expir') ORDER BY position LIMIT 1),
effective_role AS (
SELECT coalesce(k.clean_header, f.clean_header) AS clean_header
FROM (SELECT 1 AS one) x
LEFT JOIN keyword k ON k.role = 'effective' LEFT JOIN effective_fallback f ON true),
fallbacks AS (
SELECT 'carrier' AS role, clean_header, position FROM lowered WHERE position = 2
UNION ALL SELECT 'pol', clean_header, position FROM lowered WHERE position = 3
UNION ALL SELECT 'pod', clean_header, position FROM lowered WHERE position = 8
UNION ALL SELECT 'effective', clean_header, position FROM effective_fallback
UNION ALL
SELECT * FROM (
  SELECT 'expiry', l.clean_header, l.position FROM lowered l, effective_role e
  WHERE contains(l.h, 'date') AND l.clean_header IS DISTINCT FROM e.clean_header
  ORDER BY l.position LIMIT 1)),
roles AS (
SELECT * FROM (VALUES ('carrier', 1), ('pol', 2), ('pod', 3), ('effective', 4), ('expiry', 5)) r(role, o)),
rate_roles AS (
SELECT r.role, coalesce(k.clean_header, f.clean_header) AS clean_header,
       CAST(coalesce(k.position, f.position) AS INT) AS position,
       k.clean_header IS NULL AND f.clean_header IS NOT NULL AS by_fallback, r.o
FROM roles r LEFT JOIN keyword k USING (role) LEFT JOIN fallbacks f USING (role))
SELECT role, clean_header, position, by_fallback FROM rate_roles
