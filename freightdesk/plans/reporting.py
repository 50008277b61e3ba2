"""Reports from one reviewed ledger: the booking report, then the accounting bills.

The ledger is checked first (required columns present, not empty); a failure at any
step stops the run before the next output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import ledger as L
from ..operators import reports
from ..sources.tables import CHARGE_LEDGER
from .enrich import client_matches

REQUIRED = tuple(f.name for f in CHARGE_LEDGER.fields)


class UnusableLedger(ValueError):
    """A reviewed ledger that no report can be made from."""


def check_ledger(ledger: DataFrame, required=REQUIRED) -> DataFrame:
    """Conform header variants, then refuse a ledger missing columns or without rows."""
    df = L.conform_ledger(ledger)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise UnusableLedger(f"ledger lacks columns {missing}")
    if df.isEmpty():
        raise UnusableLedger("ledger has no rows")
    return df


def read_reviewed_ledger(ledger: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Per line: which later jobs can use it. Lines with malformed money are also
    written to a quarantine table for correction; no line is dropped."""
    flags = L.usability(check_ledger(ledger))
    if quarantine_path:
        bad = ledger.join(flags.where(~F.col("money_ok")).select("line_id"), "line_id",
                          "left_semi")
        bad.write.mode("errorifexists").parquet(quarantine_path)
    return flags


def generate_reports(ledger: DataFrame, booking_cells: DataFrame | None, out_dir: str
                     ) -> DataFrame:
    """Booking report CSV, one file per run, then bills CSV, one or more per run; returns one row
    per written output. A failure stops the run before the next output is written."""
    spark = ledger.sparkSession
    checked = check_ledger(ledger)
    matched = client_matches(checked, booking_cells) if booking_cells is not None else None
    written = []
    report = reports.booking_report_for_runs(checked, matched)
    written.append(("booking_report", reports.write_csv(report, f"{out_dir}/booking_report",
                                                        byte_order_mark=False, per=("run_id",))))
    bills = reports.with_import_file(reports.accounting_bills(checked, keep=("run_id",)))
    written.append(("accounting_bills", reports.write_csv(bills, f"{out_dir}/bills", per=("run_id", "file_no"))))
    rows = checked.count()
    return spark.createDataFrame([(name, path, rows, "written") for name, path in written],
                                 "output string, path string, rows bigint, status string")
