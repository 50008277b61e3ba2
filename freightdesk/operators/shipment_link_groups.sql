-- Connected components of lines sharing a booking number, OBL or HBL (same field),
-- by recursive closure; the group is its smallest line id.
WITH RECURSIVE keys AS (
SELECT line_id, f, v FROM (
  SELECT line_id, 'b' AS f, upper(nullif(regexp_replace(booking_no, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS v FROM charge_ledger
  UNION ALL
  SELECT line_id, 'o', upper(nullif(regexp_replace(obl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) FROM charge_ledger
  UNION ALL
  SELECT line_id, 'h', upper(nullif(regexp_replace(hbl, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) FROM charge_ledger)
WHERE v IS NOT NULL),
edges AS (
SELECT a.line_id AS u, b.line_id AS w FROM keys a JOIN keys b ON a.f = b.f AND a.v = b.v
WHERE a.line_id <> b.line_id),
reach(line_id, g) AS (
SELECT line_id, line_id FROM charge_ledger
UNION
SELECT e.w, r.g FROM reach r JOIN edges e ON e.u = r.line_id),
groups AS (
SELECT line_id, min(g) AS group_id FROM reach GROUP BY line_id)
SELECT line_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
