-- Well-formed amounts due per contact, currency and week (Monday), charges and credits apart.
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
due AS (
SELECT *, regexp_replace(due_date, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM charge_ledger),
parsed AS (
SELECT *, coalesce(t <> '', false) AS due_stated,
       CASE WHEN regexp_matches(t, '^\d{4}/\d{1,2}/\d{1,2}$')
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
       END AS due_parsed
FROM due),
dated AS (
SELECT *,
       CASE WHEN coalesce(contains(upper(supplier_name), 'SRTS'), false)
            THEN coalesce(eta + 7, invoice_date + 30)
            WHEN due_stated THEN due_parsed
            ELSE invoice_date + 30 END AS due_on
FROM parsed),
keyed AS (
SELECT d.*, m.amount_status, m.amount_value,
       CASE WHEN coalesce(contains(upper(d.supplier_name), 'SRTS'), false) THEN 'SRTS Far East Ltd'
            ELSE nullif(regexp_replace(d.supplier_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') END AS contact_name,
       CASE WHEN regexp_full_match(coalesce(regexp_replace(d.currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '[A-Za-z]{3}')
            THEN upper(regexp_replace(d.currency, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
            WHEN contains(d.currency, '$') THEN 'USD'
            WHEN contains(d.currency, '€') THEN 'EUR'
            WHEN contains(d.currency, '¥') THEN 'CNY'
            ELSE 'USD' END AS currency_code,
       CAST(date_trunc('week', d.due_on) AS DATE) AS due_week
FROM dated d JOIN money m USING (line_id))
SELECT contact_name, currency_code, due_week, count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN amount_value > 0 THEN amount_value END), 0) AS DECIMAL(38,4)) AS charges,
       CAST(coalesce(sum(CASE WHEN amount_value < 0 THEN amount_value END), 0) AS DECIMAL(38,4)) AS credits,
       CAST(coalesce(sum(CASE WHEN amount_value > 0 THEN amount_value END), 0)
            + coalesce(sum(CASE WHEN amount_value < 0 THEN amount_value END), 0) AS DECIMAL(38,4)) AS net
FROM keyed
WHERE amount_status = 'ok'
GROUP BY contact_name, currency_code, due_week
