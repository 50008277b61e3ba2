-- Per supplier contact and departure month: lines, distinct invoice numbers, average
-- and longest days from ETD to the recording run, and lines recorded over 60 days late.
WITH lagged AS (
SELECT CASE WHEN coalesce(contains(upper(supplier_name), 'SRTS'), false) THEN 'SRTS Far East Ltd'
            ELSE nullif(regexp_replace(supplier_name, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') END AS contact_name,
       strftime(etd, '%Y%m') AS month_key, fileno, date_diff('day', etd, run_date) AS lag
FROM charge_ledger)
SELECT contact_name, month_key, count(*) AS lines, count(DISTINCT fileno) AS invoices,
       avg(lag) AS avg_lag_days, CAST(max(lag) AS INT) AS max_lag_days,
       count(*) FILTER (WHERE lag > 60) AS late_lines
FROM lagged GROUP BY ALL
