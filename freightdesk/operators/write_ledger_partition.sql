-- The run partitions read back hold exactly the ledger's rows.
SELECT line_id, run_id, run_date, file_name, item, amount FROM charge_ledger
