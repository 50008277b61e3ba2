-- SRTS: ETA + 7 days, else invoice date + 30, any stated date ignored. Others: the parsed
-- stated date when one is written (NULL if it does not parse), else invoice date + 30.
WITH due AS (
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
FROM parsed)
SELECT line_id, CAST(due_on AS DATE) AS due_on, strftime(due_on, '%Y/%m/%d') AS due_text FROM dated
