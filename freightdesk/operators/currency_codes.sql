-- Three ASCII letters upper-cased, else the code of a currency symbol, else USD.
SELECT line_id, CASE WHEN regexp_full_match(coalesce(regexp_replace(currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '[A-Za-z]{3}')
            THEN upper(regexp_replace(currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
            WHEN contains(currency, '$') THEN 'USD'
            WHEN contains(currency, '€') THEN 'EUR'
            WHEN contains(currency, '¥') THEN 'CNY'
            ELSE 'USD' END AS currency_code FROM charge_ledger
