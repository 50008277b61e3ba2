-- Typed money: digits and dots kept, '-' before the first digit makes a credit, no digits
-- is 0 ('blank'), more than one dot is NULL ('malformed'), else rounded half up to 4 places.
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
FROM stat)
SELECT line_id, quantity_value AS quantity, unit_price_value AS unit_price,
       amount_value AS amount, quantity_status, unit_price_status, amount_status
FROM money
