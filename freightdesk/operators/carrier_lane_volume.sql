-- Ocean-freight lines, containers (report quantity) and distinct invoices per carrier,
-- lane, departure month and report container bucket.
WITH kept AS (
SELECT *,
       regexp_replace(coalesce(quantity, ''), '[^0-9.]', '', 'g') AS quantity_kept,
       regexp_matches(coalesce(quantity, ''), '^[^0-9]*-') AS quantity_neg,
       regexp_replace(coalesce(unit_price, ''), '[^0-9.]', '', 'g') AS unit_price_kept,
       regexp_matches(coalesce(unit_price, ''), '^[^0-9]*-') AS unit_price_neg,
       regexp_replace(coalesce(amount, ''), '[^0-9.]', '', 'g') AS amount_kept,
       regexp_matches(coalesce(amount, ''), '^[^0-9]*-') AS amount_neg,
       1 AS _k
FROM charge_ledger),
mag AS (
SELECT *,
       TRY_CAST(round(TRY_CAST(quantity_kept AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS quantity_mag,
       TRY_CAST(round(TRY_CAST(unit_price_kept AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS unit_price_mag,
       TRY_CAST(round(TRY_CAST(amount_kept AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS amount_mag,
       1 AS _m
FROM kept),
stat AS (
SELECT *,
       CASE WHEN NOT regexp_matches(quantity_kept, '[0-9]') THEN 'blank'
            WHEN length(quantity_kept) - length(replace(quantity_kept, '.', '')) > 1 OR quantity_mag IS NULL
            THEN 'malformed' ELSE 'ok' END AS quantity_status,
       CASE WHEN NOT regexp_matches(unit_price_kept, '[0-9]') THEN 'blank'
            WHEN length(unit_price_kept) - length(replace(unit_price_kept, '.', '')) > 1 OR unit_price_mag IS NULL
            THEN 'malformed' ELSE 'ok' END AS unit_price_status,
       CASE WHEN NOT regexp_matches(amount_kept, '[0-9]') THEN 'blank'
            WHEN length(amount_kept) - length(replace(amount_kept, '.', '')) > 1 OR amount_mag IS NULL
            THEN 'malformed' ELSE 'ok' END AS amount_status,
       1 AS _s
FROM mag),
money AS (
SELECT *,
       CAST(CASE WHEN quantity_status = 'blank' THEN 0 WHEN quantity_status = 'malformed' THEN NULL
                 WHEN quantity_neg THEN -quantity_mag ELSE quantity_mag END AS DECIMAL(18,4)) AS quantity_value,
       CAST(CASE WHEN unit_price_status = 'blank' THEN 0 WHEN unit_price_status = 'malformed' THEN NULL
                 WHEN unit_price_neg THEN -unit_price_mag ELSE unit_price_mag END AS DECIMAL(18,4)) AS unit_price_value,
       CAST(CASE WHEN amount_status = 'blank' THEN 0 WHEN amount_status = 'malformed' THEN NULL
                 WHEN amount_neg THEN -amount_mag ELSE amount_mag END AS DECIMAL(18,4)) AS amount_value,
       1 AS _v
FROM stat),
imputed AS (
SELECT *,
       coalesce(unit_price_value = 0 AND amount_value > 0, false) AS bill_fill,
       coalesce(unit_price_value = 0 AND amount_value > 0 AND quantity_value = 0, false) AS report_fill
FROM money),
filled AS (
SELECT *,
       CASE WHEN bill_fill THEN CAST(1 AS DECIMAL(18,4)) ELSE quantity_value END AS bill_quantity,
       CASE WHEN bill_fill THEN amount_value ELSE unit_price_value END AS bill_unit_price,
       CASE WHEN report_fill THEN CAST(1 AS DECIMAL(18,4)) ELSE quantity_value END AS report_quantity,
       CASE WHEN report_fill THEN amount_value ELSE unit_price_value END AS report_unit_price
FROM imputed),
keyed AS (
SELECT *, upper(nullif(regexp_replace(carrier, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS c,
       upper(nullif(regexp_replace(loading_port_code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS pol_code,
       upper(nullif(regexp_replace(destination_code, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) AS pod_code,
       strftime(etd, '%Y%m') AS month_key,
       CASE WHEN regexp_extract(upper(coalesce(container_type, '')), '(20|40|45)', 1) = '20' THEN '20GP'
            WHEN regexp_extract(upper(coalesce(container_type, '')), '(20|40|45)', 1) IN ('40', '45')
            THEN CASE WHEN regexp_matches(upper(coalesce(container_type, '')), 'HQ|HC|HIGH|CUBE')
                      THEN '40HQ' ELSE '40GP' END
            WHEN regexp_matches(upper(coalesce(container_type, '')), 'HQ|HC|HIGH|CUBE') THEN '40HQ'
            WHEN contains(upper(coalesce(container_type, '')), 'TEU') THEN '20GP'
            WHEN contains(upper(coalesce(container_type, '')), 'FEU') THEN '40GP'
            ELSE 'Unknown' END AS container_report_type
FROM filled
WHERE contains(replace(upper(item), ' ', ''), 'OCEANFREIGHT') OR replace(upper(item), ' ', '') = 'O/F')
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
            ELSE c END AS carrier_code, pol_code, pod_code, month_key, container_report_type,
       count(*) AS lines, CAST(sum(report_quantity) AS DECIMAL(38,4)) AS containers,
       count(DISTINCT fileno) AS invoices
FROM keyed
GROUP BY ALL
