-- Exact distinct booking numbers per carrier and departure month (the job may estimate).
WITH keyed AS (
SELECT upper(nullif(regexp_replace(carrier, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS c,
       strftime(etd, '%Y%m') AS month_key,
       upper(nullif(regexp_replace(booking_no, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS booking
FROM charge_ledger)
SELECT CASE WHEN c IS NULL THEN NULL
            WHEN contains(c, 'YANG MING') OR contains(c, 'YANGMING') THEN 'YML'
            WHEN contains(c, 'HYUNDAI') OR contains(c, 'HMM') THEN 'HMM'
            WHEN contains(c, 'EVERGREEN') THEN 'EMC'
            WHEN contains(c, 'MAERSK') OR contains(c, 'MSK') THEN 'MSK'
            WHEN contains(c, 'COSCO') THEN 'COSCO'
            WHEN contains(c, 'ONE') THEN 'ONE'
            WHEN contains(c, 'CMA') THEN 'CMA'
            WHEN contains(c, 'MSC') THEN 'MSC'
            WHEN contains(c, 'OOCL') THEN 'OOCL'
            ELSE c END AS carrier_code, month_key, count(*) AS lines, count(DISTINCT booking) AS bookings
FROM keyed
GROUP BY ALL
