"""Booking report and accounting bills: line-grain projections of a reviewed ledger.

Both keep one row per ledger line and need no shuffle beyond the client match. Display
headers are applied as the very last step, because the report repeats some headers in
different letter case, which only CSV output accepts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import as_date_text
from ..functions.money import BLANK
from .ledger import prepare_ledger
from .ordering import with_running_total

S = "string"


def _blank():
    return F.lit(None).cast(S)


# Booking report headers, in order.
BOOKING_REPORT_HEADERS = (
    "Type", "From/to", "todo", "check rate", "POL", "POD", "Carrier for SRTS", "File no",
    "MBL", "HBLs", "Booking number matching", "ETD/atd", "ETA", "Customer", "INV-Number",
    "# 20ft", "# 40ft", "# 40ft hq", "price 20ft", "price 40ft", "price 40ft hq",
    "ETS 20ft", "ETS 40ft", "ETS HQ", "Other charge per container", "comment on other charge",
    "total", "# 20ft.1", "# 40ft.1", "# 40ft hq.1", "price 20ft.1", "price 40ft.1",
    "price 40ft hq.1", "ets 20ft", "ets 40ft", "ets hq", "Other charge per container.1",
    "Comment on other charge", "Total", "Difference", "JC check",
)

# Accounting bill import headers, in order.
BILL_HEADERS = (
    "*ContactName", "EmailAddress", "POAddressLine1", "POAddressLine2", "POAddressLine3",
    "POAddressLine4", "POCity", "PORegion", "POPostalCode", "POCountry", "*InvoiceNumber",
    "*InvoiceDate", "*DueDate", "Total", "InventoryItemCode", "Description", "*Quantity",
    "*UnitAmount", "*AccountCode", "*TaxType", "TaxAmount", "TrackingName1",
    "TrackingOption1", "TrackingName2", "TrackingOption2", "Currency",
)
# What makes lines one accounting bill.
BILL_KEY = ("*ContactName", "*InvoiceNumber", "Currency")
# Lines that one import file holds at most.
MOST_IMPORT_LINES = 100_000


def booking_report_rows(ledger: DataFrame, matched: DataFrame | None,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """The 41 report values per line, under internal names, in report order."""
    t = prepare_ledger(ledger)
    if matched is not None:
        t = t.join(matched.select("line_id", "client_name"), "line_id", "left")
    else:
        t = t.withColumn("client_name", _blank())
    values = [
        F.lit("Bill"), F.col("c_supplier_name"), _blank(), F.lit(rules.CHECK_RATE_TEXT),
        F.col("c_loading_port"), F.col("c_destination"), F.col("c_carrier"), F.col("c_file_no"),
        F.col("c_obl"), F.col("c_hbl"), F.col("c_booking_no"), as_date_text("etd"),
        as_date_text("eta"), F.col("client_name"), _blank(),
        F.col("n_20"), F.col("n_40"), F.col("n_40hq"),
        F.col("price_20"), F.col("price_40"), F.col("price_40hq"),
        *[_blank()] * 5, F.col("line_total"), *[_blank()] * 14,
    ]
    cols = [v.alias(f"c{i:02d}") for i, v in enumerate(values)]
    return t.select("line_id", *keep, *cols)


def unique_names(headers: tuple[str, ...]) -> list[str]:
    """Headers as column names: one that differs from an earlier one only by case gets '.1'."""
    seen: set[str] = set()
    names = []
    for header in headers:
        names.append(header + ".1" if header.lower() in seen else header)
        seen.add(header.lower())
    return names


def booking_report(ledger: DataFrame, matched: DataFrame | None) -> DataFrame:
    """One row per ledger line with the 41 report columns, under names that tables accept."""
    rows = booking_report_rows(ledger, matched).drop("line_id")
    return rows.toDF(*unique_names(BOOKING_REPORT_HEADERS))


def accounting_bill_rows(ledger: DataFrame, keep: tuple[str, ...] = (), srts_days: int = rules.SRTS_DUE_DAYS,
                         default_days: int = rules.DEFAULT_DUE_DAYS) -> DataFrame:
    """The 26 bill values per line, under internal names, in import order."""
    t = prepare_ledger(ledger, srts_days, default_days)
    unit = F.when(F.col("bill_unit_price") > 0, F.col("bill_unit_price"))
    # A quantity that nobody typed and no rule fills stays blank; 0 would void the bill.
    untyped = (F.col("quantity_status") == BLANK) & (F.col("bill_quantity") == 0)
    values = [
        F.col("contact_name"), *[_blank()] * 9, F.col("invoice_ref"),
        as_date_text("invoice_date"), F.col("due_text"), _blank(), _blank(), F.col("c_item"),
        F.when(~untyped, F.col("bill_quantity")).cast(S), unit.cast(S), F.lit(rules.ACCOUNT_CODE),
        F.lit(rules.TAX_TYPE), F.lit(rules.TAX_AMOUNT), *[_blank()] * 4,
        F.col("currency_code"),
    ]
    return t.select("line_id", *keep, *[v.alias(f"b{i:02d}") for i, v in enumerate(values)])


def accounting_bills(ledger: DataFrame, keep: tuple[str, ...] = (), srts_days: int = rules.SRTS_DUE_DAYS,
                     default_days: int = rules.DEFAULT_DUE_DAYS) -> DataFrame:
    """One row per ledger line under the 26 import headers (plus ``keep`` ledger columns
    in front, e.g. ``run_id`` to write import files per run).

    ``srts_days`` and ``default_days`` are the payment terms, as in ``due_dates``.
    """
    rows = accounting_bill_rows(ledger, keep, srts_days, default_days).drop("line_id")
    return rows.toDF(*keep, *BILL_HEADERS)


def with_import_file(bills: DataFrame, most_lines: int = MOST_IMPORT_LINES) -> DataFrame:
    """``bills`` (with ``run_id``) plus ``file_no``, which deals each run's bills to import files.

    A bill is what one contact invoices under one number and currency. It stays whole, and no file
    has more than ``most_lines`` lines, apart from a single bill that does.
    """
    bill = F.to_json(F.struct("run_id", *[F.col(f"`{name}`") for name in BILL_KEY]))
    keyed = bills.withColumn("__bill", bill)
    sizes = with_running_total(keyed.groupBy("run_id", "__bill").agg(F.count("*").alias("__lines")),
                               ["run_id", "__bill"], "__lines", "__before")
    # Bills of up to half a file share the file that their first line falls into; others have their own.
    half = max(1, most_lines // 2)
    shared = F.floor(F.col("__before") / half) * 2
    file_no = F.when(F.col("__lines") <= half, shared).otherwise(F.col("__before") * 2 + 1)
    return keyed.join(sizes.select("__bill", file_no.cast("long").alias("file_no")), "__bill").drop("__bill")


def booking_report_for_runs(ledger: DataFrame, matched: DataFrame | None) -> DataFrame:
    """The booking report with ``run_id`` in front, for one output file per run."""
    rows = booking_report_rows(ledger, matched, keep=("run_id",)).drop("line_id")
    return rows.toDF("run_id", *BOOKING_REPORT_HEADERS)


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = True,
              per: tuple[str, ...] = ()) -> str:
    """Write ``df`` as CSV import files with a header row; return the output folder.

    With ``per`` (columns such as ``run_id``) every combination of their values gets its own single
    file, under ``run_id=value/``, and all are written in parallel; the columns themselves are not
    written. Without it the whole input becomes one file, written by one task, which suits a ledger
    of one run. Empty strings stay empty, quotes are doubled,
    and the first header carries U+FEFF, which UTF-8 encodes as the byte-order mark.
    An existing ``path`` is refused rather than replaced.
    """
    names = list(df.columns)
    if byte_order_mark:
        first = next(i for i, name in enumerate(names) if name not in per)
        names[first] = "\ufeff" + names[first]
    out = df.toDF(*names)
    writer = (out.repartition(*per) if per else out.repartition(1)).write
    if per:
        writer = writer.partitionBy(*per)
    (writer.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("emptyValue", "").option("nullValue", "").option("encoding", "UTF-8")
     .csv(path))
    return path
