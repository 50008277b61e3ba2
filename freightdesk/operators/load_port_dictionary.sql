-- One code per normalised port name: the smallest, with the number of distinct codes.
WITH named AS (
SELECT upper(nullif(regexp_replace(name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS name_key,
       nullif(regexp_replace(code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS code
FROM port_names)
SELECT name_key, min(code) AS code, CAST(count(DISTINCT code) AS INT) AS n_codes
FROM named
WHERE name_key IS NOT NULL AND code IS NOT NULL
GROUP BY name_key
