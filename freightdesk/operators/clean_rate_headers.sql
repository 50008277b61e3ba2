-- Headers trimmed; price headers (20GP, 40GP, 40HQ) also lose inner ASCII and ideographic spaces.
WITH cols AS (
SELECT DISTINCT workbook, sheet_idx, col_idx, header FROM rate_cells),
trimmed AS (
SELECT *, regexp_replace(header, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM cols)
SELECT workbook, sheet_idx, col_idx, header,
       CASE WHEN regexp_matches(upper(t), '20GP|40GP|40HQ') THEN regexp_replace(t, '[ \x{3000}]', '', 'g')
            ELSE t END AS clean_header
FROM trimmed
