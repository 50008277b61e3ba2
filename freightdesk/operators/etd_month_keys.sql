-- Departure month as 'yyyyMM'.
SELECT line_id, strftime(etd, '%Y%m') AS month_key FROM charge_ledger
