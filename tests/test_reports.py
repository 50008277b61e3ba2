"""Booking report, accounting bills and their CSV files on ledgers built here."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from freightdesk.operators import reports
from freightdesk.operators.ledger import conform_ledger
from freightdesk.plans import jobs
from freightdesk.sources.tables import CHARGE_LEDGER, read_table

from .builders import cells, folder, ledger_row, write


def ledger(spark):
    path = folder()
    write(spark, path, "charge_ledger", [
        # Quantity 3, no unit price, amount 300: the bill shows 1 x 300, the report 3 x none.
        ledger_row(1, quantity="3", unit_price="", amount="300", container_type="40HC",
                   supplier_name="SRTS", eta=dt.date(2024, 1, 15), invoice_date=dt.date(2024, 1, 1),
                   file_no="F1", obl=" ", hbl="H1", item="OCEAN FREIGHT", currency="usd"),
        ledger_row(2, quantity="2", unit_price="$1,000.50", amount="2001", container_type="20GP",
                   supplier_name="Other Co", due_date="Net 30", invoice_date=dt.date(2024, 1, 1)),
        ledger_row(3, quantity="1", unit_price="-50.00", amount="-50", supplier_name="Other Co",
                   due_date="15/02/2024", run_id="run-2"),
    ])
    write(spark, path, "booking_cells", cells("bookings.xlsx", 0, "Jan", ["Customer", "HBL"],
                                              [["Acme Trading", "h1"]]))
    return path


def test_report_and_bill_layouts(spark):
    path = ledger(spark)
    report = jobs.booking_report(spark, path)
    bills = jobs.accounting_bills(spark, path)
    assert len(report.columns) == 41 and len(bills.columns) == 26
    assert report.count() == 3 and bills.count() == 3
    b = {r["*InvoiceNumber"]: r for r in bills.collect()}
    assert b["F1/H1"]["*Quantity"] == "1.0000" and b["F1/H1"]["*UnitAmount"] == "300.0000"
    assert b["F1/H1"]["*DueDate"] == "2024/01/22"          # SRTS: ETA + 7 days
    assert b["F1/H1"]["*ContactName"] == "SRTS Far East Ltd"
    assert b["F1/H1"]["Currency"] == "usd" or b["F1/H1"]["Currency"] == "USD"
    assert b[""]["*DueDate"] == "2024/02/15"
    assert b[""]["*UnitAmount"] is None                      # credits carry no unit amount
    rows = report.collect()
    first = [r for r in rows if r["HBLs"] == "H1"][0]
    assert first["# 40ft"] is None and first["# 40ft hq"] == 3 and first["price 40ft hq"] is None
    assert first["total"] is None and first["check rate"] == "Checked/correct"


def test_report_names_the_client(spark):
    path = ledger(spark)
    write(spark, path, "booking_cells", cells("bookings.xlsx", 0, "Jan", ["Customer", "HBL"],
                                              [["Acme Trading", " h1 "]]))
    rows = {r["HBLs"]: r["Customer"] for r in jobs.booking_report(spark, path).collect()}
    assert rows["H1"] == "Acme Trading" and rows[None] == "no client mapping"


def test_bill_csv_bytes(spark):
    path = ledger(spark)
    out = os.path.join(folder(), "bills")
    bills = reports.accounting_bills(read_table(spark, path, "charge_ledger"), keep=("run_id",))
    reports.write_csv(bills, out, per=("run_id",))
    files = sorted(glob.glob(os.path.join(out, "run_id=*", "*.csv")))
    assert len(files) == 2                                   # one import file per run
    for f in files:
        data = open(f, "rb").read()
        assert data.startswith(b"\xef\xbb\xbf*ContactName,EmailAddress,")
        assert data.count(b"\xef\xbb\xbf") == 1


def test_import_files_hold_whole_bills(spark):
    sizes = {"a": 3, "b": 4, "c": 1, "d": 30, "e": 2, "f": 5, "g": 1, "h": 6, None: 2}
    lines = [ledger_row(100 * run + i, run_id=f"r{run}", supplier_name=name, file_no=name, currency="USD")
             for run in (1, 2) for i, name in enumerate(n for n, k in sizes.items() for _ in range(k))]
    path = folder()
    write(spark, path, "charge_ledger", lines)
    bills = reports.accounting_bills(read_table(spark, path, "charge_ledger"), keep=("run_id",))
    files = reports.with_import_file(bills, most_lines=10).groupBy("run_id", "file_no").agg(
        F.count("*").alias("n"), F.collect_set(F.coalesce("`*ContactName`", F.lit("none"))).alias("bills")).collect()
    assert all(f.n <= 10 or f.bills == ["d"] for f in files)
    for run in ("r1", "r2"):
        own = [f for f in files if f.run_id == run]
        assert sorted(b for f in own for b in f.bills) == sorted(n or "none" for n in sizes)
        assert sum(f.n for f in own) == sum(sizes.values())


def test_bills_take_payment_terms(spark):
    path = folder()
    day = dt.date(2025, 3, 1)
    write(spark, path, "charge_ledger", [ledger_row(1, supplier_name="Acme", invoice_date=day),
                                         ledger_row(2, supplier_name="SRTS", eta=day)])
    bills = reports.accounting_bills(read_table(spark, path, "charge_ledger"), srts_days=3, default_days=10)
    assert {r["*ContactName"][:4]: r["*DueDate"] for r in bills.collect()} == {"Acme": "2025/03/11", "SRTS": "2025/03/04"}


def test_generate_reports_writes_both(spark):
    path = ledger(spark)
    write(spark, path, "booking_cells", cells("bookings.xlsx", 0, "Jan", ["Customer", "HBL"],
                                              [["Acme Trading", "h1"]]))
    out = jobs.generate_reports(spark, path).collect()
    assert [r.output for r in out] == ["booking_report", "accounting_bills"]
    assert all(r.rows == 3 for r in out)


def test_conform_header_variants(spark):
    df = spark.createDataFrame([("F1", "B1", "2024-01-01", "Freight", "x")],
                               "`File No` string, `Booking No.` string, Date string, "
                               "Description string, other string")
    got = conform_ledger(df)
    assert set(got.columns) == {"file_no", "booking_no", "invoice_date", "item", "other"}
    r = got.first()
    assert (r.file_no, r.booking_no, r.invoice_date, r.item) == ("F1", "B1", "2024-01-01", "Freight")


def test_all_headers_of_a_written_ledger_are_known(spark):
    headers = ("NO", "File Name", "FILENO", "File No", "DATE", "Carrier", "Vessel/Voyage", "Loading Port",
               "Loading Port Code", "Destination", "Destination Code", "ETD", "ETA", "Receipt", "OBL", "HBL", "MBL",
               "Item", "Quantity", "Unit Price", "Container Type", "Amount", "Booking No", "Supplier Name", "Due Date",
               "Currency")
    written = spark.createDataFrame([headers], ", ".join(f"`{h}` string" for h in headers))
    got = conform_ledger(written)
    ours = {f.name for f in CHARGE_LEDGER.fields} - {"line_id", "run_id", "run_date"}
    assert set(got.columns) == ours | {"NO"}
    row = got.first()
    assert (row.fileno, row.file_no, row.invoice_date, row.vessel_voyage) == ("FILENO", "File No", "DATE", "Vessel/Voyage")
    alone = conform_ledger(written.drop("File No")).first()
    assert (alone.fileno, alone.file_no) == ("FILENO", "FILENO")
