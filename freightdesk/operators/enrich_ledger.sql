-- Each ledger line with its client match and its contracted rate.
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
FROM charge_ledger l LEFT JOIN ranked r ON r.line_id = l.line_id AND r.rn = 1),
headers AS (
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
FROM price_types t LEFT JOIN best_price b USING (container_type)),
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
FROM roles r LEFT JOIN keyword k USING (role) LEFT JOIN fallbacks f USING (role)),
layout AS (
SELECT (SELECT clean_header FROM union_headers WHERE position = 1) AS month_h,
       (SELECT clean_header FROM rate_roles WHERE role = 'carrier') AS carrier_h,
       (SELECT clean_header FROM rate_roles WHERE role = 'pol') AS pol_h,
       (SELECT clean_header FROM rate_roles WHERE role = 'pod') AS pod_h,
       (SELECT clean_header FROM rate_roles WHERE role = 'effective') AS effective_h,
       (SELECT clean_header FROM rate_roles WHERE role = 'expiry') AS expiry_h,
       (SELECT clean_header FROM price_columns WHERE container_type = '20GP') AS p20_h,
       (SELECT clean_header FROM price_columns WHERE container_type = '40GP') AS p40_h,
       (SELECT clean_header FROM price_columns WHERE container_type = '40HQ') AS p40hq_h),
raw_rates AS (
SELECT u.workbook, u.sheet_idx, u.row_no,
       max(u.value) FILTER (WHERE u.clean_header = l.month_h) AS month,
       max(u.value) FILTER (WHERE u.clean_header = l.carrier_h) AS carrier,
       max(u.value) FILTER (WHERE u.clean_header = l.pol_h) AS pol,
       max(u.value) FILTER (WHERE u.clean_header = l.pod_h) AS pod,
       max(u.value) FILTER (WHERE u.clean_header = l.effective_h) AS eff,
       max(u.value) FILTER (WHERE u.clean_header = l.expiry_h) AS exp,
       max(u.value) FILTER (WHERE u.clean_header = l.p20_h) AS p20,
       max(u.value) FILTER (WHERE u.clean_header = l.p40_h) AS p40,
       max(u.value) FILTER (WHERE u.clean_header = l.p40hq_h) AS p40hq
FROM union_rows u, layout l
GROUP BY u.workbook, u.sheet_idx, u.row_no),
rate_texts AS (
SELECT *, regexp_replace(regexp_replace(eff, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r ]\d{1,2}:\d{2}(:\d{2})?$', '') AS t_eff, regexp_replace(regexp_replace(exp, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t\n\x0b\f\r ]\d{1,2}:\d{2}(:\d{2})?$', '') AS t_exp FROM raw_rates),
rates AS (
SELECT workbook, sheet_idx, row_no, month,
       upper(nullif(regexp_replace(carrier, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS carrier,
       upper(nullif(regexp_replace(pol, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS pol,
       upper(nullif(regexp_replace(pod, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS pod,
       coalesce((SELECT coalesce(CASE WHEN regexp_matches(t, '^\d{4}/\d{1,2}/\d{1,2}$')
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
                                        CAST(regexp_extract(t, '(\d{1,2}),', 1) AS INT))) END) FROM (SELECT t_eff AS t)), DATE '1900-01-01') AS effective,
       coalesce((SELECT coalesce(CASE WHEN regexp_matches(t, '^\d{4}/\d{1,2}/\d{1,2}$')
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
                                        CAST(regexp_extract(t, '(\d{1,2}),', 1) AS INT))) END) FROM (SELECT t_exp AS t)), DATE '2100-12-31') AS expiry,
       CASE WHEN NOT regexp_matches(regexp_replace(coalesce(p20, ''), '[^0-9.]', '', 'g'), '[0-9]') THEN NULL
            WHEN length(regexp_replace(coalesce(p20, ''), '[^0-9.]', '', 'g'))
                 - length(replace(regexp_replace(coalesce(p20, ''), '[^0-9.]', '', 'g'), '.', '')) > 1 THEN NULL
            ELSE CAST((CASE WHEN regexp_matches(coalesce(p20, ''), '^[^0-9]*-') THEN -1 ELSE 1 END)
                      * TRY_CAST(round(TRY_CAST(regexp_replace(coalesce(p20, ''), '[^0-9.]', '', 'g') AS DECIMAL(38,18)), 4) AS DECIMAL(18,4))
                      AS DECIMAL(18,4)) END AS price_20gp,
       CASE WHEN NOT regexp_matches(regexp_replace(coalesce(p40, ''), '[^0-9.]', '', 'g'), '[0-9]') THEN NULL
            WHEN length(regexp_replace(coalesce(p40, ''), '[^0-9.]', '', 'g'))
                 - length(replace(regexp_replace(coalesce(p40, ''), '[^0-9.]', '', 'g'), '.', '')) > 1 THEN NULL
            ELSE CAST((CASE WHEN regexp_matches(coalesce(p40, ''), '^[^0-9]*-') THEN -1 ELSE 1 END)
                      * TRY_CAST(round(TRY_CAST(regexp_replace(coalesce(p40, ''), '[^0-9.]', '', 'g') AS DECIMAL(38,18)), 4) AS DECIMAL(18,4))
                      AS DECIMAL(18,4)) END AS price_40gp,
       CASE WHEN NOT regexp_matches(regexp_replace(coalesce(p40hq, ''), '[^0-9.]', '', 'g'), '[0-9]') THEN NULL
            WHEN length(regexp_replace(coalesce(p40hq, ''), '[^0-9.]', '', 'g'))
                 - length(replace(regexp_replace(coalesce(p40hq, ''), '[^0-9.]', '', 'g'), '.', '')) > 1 THEN NULL
            ELSE CAST((CASE WHEN regexp_matches(coalesce(p40hq, ''), '^[^0-9]*-') THEN -1 ELSE 1 END)
                      * TRY_CAST(round(TRY_CAST(regexp_replace(coalesce(p40hq, ''), '[^0-9.]', '', 'g') AS DECIMAL(38,18)), 4) AS DECIMAL(18,4))
                      AS DECIMAL(18,4)) END AS price_40hq
FROM rate_texts),
keyed_lines AS (
SELECT line_id, etd, upper(nullif(regexp_replace(carrier, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS c,
       upper(nullif(regexp_replace(loading_port_code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS pol_code,
       upper(nullif(regexp_replace(destination_code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS pod_code,
       CASE WHEN contains(upper(coalesce(container_type, '')), '40')
            THEN CASE WHEN regexp_matches(upper(coalesce(container_type, '')), 'HQ|HIGH|CUBE')
                      THEN '40HQ' ELSE '40GP' END
            WHEN contains(upper(coalesce(container_type, '')), '20') THEN '20GP'
            ELSE 'Unknown' END AS kind
FROM charge_ledger),
line_keys AS (
SELECT line_id, etd, pol_code, pod_code, kind, CASE WHEN c IS NULL THEN NULL
            WHEN contains(c, 'YANG MING') OR contains(c, 'YANGMING') THEN 'YML'
            WHEN contains(c, 'HYUNDAI') OR contains(c, 'HMM') THEN 'HMM'
            WHEN contains(c, 'EVERGREEN') THEN 'EMC'
            WHEN contains(c, 'MAERSK') OR contains(c, 'MSK') THEN 'MSK'
            WHEN contains(c, 'COSCO') THEN 'COSCO'
            WHEN contains(c, 'ONE') THEN 'ONE'
            WHEN contains(c, 'CMA') THEN 'CMA'
            WHEN contains(c, 'MSC') THEN 'MSC'
            WHEN contains(c, 'OOCL') THEN 'OOCL'
            ELSE c END AS carrier_code FROM keyed_lines),
coded_rates AS (
SELECT *, (SELECT CASE WHEN c IS NULL THEN NULL
            WHEN contains(c, 'YANG MING') OR contains(c, 'YANGMING') THEN 'YML'
            WHEN contains(c, 'HYUNDAI') OR contains(c, 'HMM') THEN 'HMM'
            WHEN contains(c, 'EVERGREEN') THEN 'EMC'
            WHEN contains(c, 'MAERSK') OR contains(c, 'MSK') THEN 'MSK'
            WHEN contains(c, 'COSCO') THEN 'COSCO'
            WHEN contains(c, 'ONE') THEN 'ONE'
            WHEN contains(c, 'CMA') THEN 'CMA'
            WHEN contains(c, 'MSC') THEN 'MSC'
            WHEN contains(c, 'OOCL') THEN 'OOCL'
            ELSE c END FROM (SELECT r.carrier AS c)) AS rate_code FROM rates r),
first_rate AS (
SELECT l.line_id, r.*
FROM line_keys l JOIN coded_rates r
  ON r.rate_code = l.carrier_code AND r.pol = l.pol_code AND contains(r.pod, l.pod_code)
 AND l.etd BETWEEN r.effective AND r.expiry
WHERE l.kind <> 'Unknown'
QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY r.workbook, r.sheet_idx, r.row_no) = 1),
priced AS (
SELECT l.*, f.workbook, f.sheet_idx, f.row_no, f.line_id IS NOT NULL AS found,
       CASE l.kind WHEN '20GP' THEN f.price_20gp WHEN '40GP' THEN f.price_40gp
                   WHEN '40HQ' THEN f.price_40hq END AS price,
       (SELECT clean_header FROM price_columns p WHERE p.container_type = l.kind) IS NOT NULL AS has_column
FROM line_keys l LEFT JOIN first_rate f USING (line_id)),
rate_matches AS (
SELECT line_id,
       CASE WHEN carrier_code IS NULL OR pol_code IS NULL OR pod_code IS NULL OR etd IS NULL THEN 'missing_key'
            WHEN kind = 'Unknown' THEN 'unknown_container'
            WHEN NOT found THEN 'no_rate'
            WHEN NOT has_column THEN 'no_price_column'
            WHEN price IS NULL THEN 'blank_price'
            ELSE 'matched' END AS rate_status,
       price, workbook, sheet_idx, row_no
FROM priced),
matched_rates AS (
SELECT line_id, rate_status,
       CAST(CASE WHEN rate_status = 'matched' THEN price END AS DECIMAL(18,4)) AS standard_price,
       workbook AS rate_workbook, sheet_idx AS rate_sheet_idx, row_no AS rate_row_no
FROM rate_matches)
SELECT l.line_id, l.run_id, c.client_name, c.position, c.note, r.rate_status, r.standard_price
FROM charge_ledger l JOIN matched c USING (line_id) JOIN matched_rates r USING (line_id)
