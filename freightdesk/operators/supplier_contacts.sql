-- SRTS in any case gives the SRTS company contact; else the trimmed supplier name.
SELECT line_id,
       CASE WHEN coalesce(contains(upper(supplier_name), 'SRTS'), false) THEN 'SRTS Far East Ltd'
            ELSE nullif(regexp_replace(supplier_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') END AS contact_name,
       coalesce(contains(upper(supplier_name), 'SRTS'), false) AS is_srts
FROM charge_ledger
