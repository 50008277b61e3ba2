-- A line can be priced when it has ETD, carrier, both port codes and a known container type.
SELECT line_id,
       NOT (etd IS NULL
            OR nullif(regexp_replace(carrier, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') IS NULL
            OR nullif(regexp_replace(loading_port_code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') IS NULL
            OR nullif(regexp_replace(destination_code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') IS NULL
            OR (CASE WHEN contains(upper(coalesce(container_type, '')), '40')
            THEN CASE WHEN regexp_matches(upper(coalesce(container_type, '')), 'HQ|HIGH|CUBE')
                      THEN '40HQ' ELSE '40GP' END
            WHEN contains(upper(coalesce(container_type, '')), '20') THEN '20GP'
            ELSE 'Unknown' END) = 'Unknown') AS priceable
FROM charge_ledger
