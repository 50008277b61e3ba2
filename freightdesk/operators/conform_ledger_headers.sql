-- A ledger with canonical headers: every other column in its order, then file_no,
-- booking_no, invoice_date and item.
SELECT line_id, run_id, run_date, file_name, fileno, carrier, vessel_voyage, loading_port, loading_port_code, destination, destination_code, etd, eta, receipt, obl, hbl, mbl, quantity, unit_price, container_type, amount, supplier_name, due_date, currency, file_no, booking_no, invoice_date, item
FROM charge_ledger
