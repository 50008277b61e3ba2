"""Per-line ledger jobs: cleaning, typed money and dates, buckets, codes, flags.

``prepare_ledger`` derives every per-line value the later jobs read, in a few staged
projections: each text is trimmed once, each money text scanned once, each date parsed
once, and later stages read those columns. Catalyst drops whatever a job does not
select, and because nothing here shuffles, the work is a single scan-and-project
pipeline per file split that grows linearly with the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import (as_date_text, carrier_code_from_key, clean_text, date_from_text,
                         date_text, is_srts, month_key, supplier_contact, with_money)
from ..functions.codes import container_key, currency_from_text, rates_bucket, report_bucket
from ..functions.money import MALFORMED, MONEY
from ..sources.tables import CHARGE_LEDGER

MONEY_FIELDS = ("quantity", "unit_price", "amount")
TEXT_FIELDS = ("carrier", "loading_port", "destination", "obl", "hbl", "booking_no", "item",
               "supplier_name", "currency")
# Text columns trimmed once and reused by later stages, as c_<name>.
_CLEANED = TEXT_FIELDS + ("loading_port_code", "destination_code", "container_type",
                          "due_date", "file_no", "fileno")


def _c(name: str) -> Column:
    return F.col("c_" + name)


def prepare_ledger(ledger: DataFrame, srts_days: int = rules.SRTS_DUE_DAYS,
                   default_days: int = rules.DEFAULT_DUE_DAYS) -> DataFrame:
    """The ledger plus every derived per-line value, in staged projections."""
    df = ledger.withColumns({"c_" + n: clean_text(n) for n in _CLEANED})
    df = df.withColumns({
        "carrier_key": F.upper(_c("carrier")),
        "pol_code": F.upper(_c("loading_port_code")),
        "pod_code": F.upper(_c("destination_code")),
        "container_key": container_key("container_type"),
        "__due_text": date_text("due_date"),
    })
    df = with_money(df, {f + "_value": f for f in MONEY_FIELDS})
    df = df.withColumnsRenamed({f + "_value_status": f + "_status" for f in MONEY_FIELDS})
    q, u, a = F.col("quantity_value"), F.col("unit_price_value"), F.col("amount_value")
    bill_fill = F.coalesce((u == 0) & (a > 0), F.lit(False))
    report_fill = bill_fill & F.coalesce(q == 0, F.lit(False))
    ck = F.col("container_key")
    df = df.withColumns({
        "carrier_code": carrier_code_from_key("carrier_key"),
        "month_key": month_key("etd"),
        "container_rate_type": rates_bucket(ck),
        "container_report_type": report_bucket(ck),
        "is_srts": is_srts("supplier_name"),
        "contact_name": supplier_contact(_c("supplier_name")),
        "currency_code": currency_from_text(_c("currency")),
        "due_stated": F.coalesce(F.col("__due_text") != "", F.lit(False)),
        "due_parsed": date_from_text("__due_text"),
        "bill_quantity": F.when(bill_fill, F.lit(1).cast(MONEY)).otherwise(q),
        "bill_unit_price": F.when(bill_fill, a).otherwise(u),
        "report_quantity": F.when(report_fill, F.lit(1).cast(MONEY)).otherwise(q),
        "report_unit_price": F.when(report_fill, a).otherwise(u),
        "invoice_ref": F.concat_ws("/", _c("file_no"), _c("obl"), _c("hbl")),
        "is_ocean_freight": is_ocean_freight(),
    }).drop("__due_text")
    from_invoice = F.date_add("invoice_date", default_days)
    rq, ru = F.col("report_quantity"), F.col("report_unit_price")
    kind = F.col("container_report_type")
    df = df.withColumns({
        "due_on": F.when(F.col("is_srts"),
                         F.coalesce(F.date_add("eta", srts_days), from_invoice))
                   .when(F.col("due_stated"), F.col("due_parsed"))
                   .otherwise(from_invoice),
        "line_total": F.when((rq > 0) & (ru > 0), (rq * ru).cast("decimal(38,8)")),
        "priceable": ~(F.col("etd").isNull() | _c("carrier").isNull()
                       | _c("loading_port_code").isNull() | _c("destination_code").isNull()
                       | (F.col("container_rate_type") == rules.CUNKNOWN)),
        "client_keys_ok": ~(_c("booking_no").isNull() & _c("obl").isNull() & _c("hbl").isNull()),
        "rate_keys_ok": (F.col("etd").isNotNull() & _c("carrier").isNotNull()
                         & _c("loading_port_code").isNotNull()
                         & _c("destination_code").isNotNull() & _c("container_type").isNotNull()),
        "money_ok": ~((F.col("quantity_status") == MALFORMED)
                      | (F.col("unit_price_status") == MALFORMED)
                      | (F.col("amount_status") == MALFORMED)),
    })
    spread = {}
    price = F.when(ru > 0, ru)
    for bucket, suffix in ((rules.C20GP, "20"), (rules.C40GP, "40"), (rules.C40HQ, "40hq")):
        spread["n_" + suffix] = F.when(kind == bucket, rq)
        spread["price_" + suffix] = F.when(kind == bucket, price)
    return df.withColumns(spread).withColumn("due_text", as_date_text("due_on"))


def is_ocean_freight(item: Column | str = "item") -> Column:
    """An ocean-freight charge: the item, upper-cased without spaces, contains
    OCEANFREIGHT or is O/F."""
    c = F.col(item) if isinstance(item, str) else item
    squeezed = F.replace(F.upper(c), F.lit(" "), F.lit(""))
    return F.coalesce(squeezed.contains(rules.OCEAN_FREIGHT_WORD)
                      | (squeezed == rules.OCEAN_FREIGHT_SHORT), F.lit(False))


def _pick(ledger: DataFrame, *cols) -> DataFrame:
    return prepare_ledger(ledger).select("line_id", *cols)


def clean_ledger_text(ledger: DataFrame) -> DataFrame:
    """Text fields trimmed of Unicode white space; blanks become NULL."""
    return _pick(ledger, *[_c(n).alias(n) for n in TEXT_FIELDS])


def parse_ledger_money(ledger: DataFrame) -> DataFrame:
    """Money and counts as signed decimals with ok / blank / malformed status."""
    return _pick(ledger, *[F.col(f + "_value").alias(f) for f in MONEY_FIELDS],
                 *[f + "_status" for f in MONEY_FIELDS])


def parse_due_dates(ledger: DataFrame) -> DataFrame:
    """Stated due dates parsed day-first; unparseable text stays NULL."""
    return _pick(ledger, "due_stated", "due_parsed")


def due_dates(ledger: DataFrame, srts_days: int = rules.SRTS_DUE_DAYS,
              default_days: int = rules.DEFAULT_DUE_DAYS) -> DataFrame:
    """Payment due date by supplier rules.

    SRTS is paid from arrival (ETA + srts_days, else invoice date + default_days) and
    ignores any stated date. Others use the stated date when one is written, even if it
    does not parse, else invoice date + default_days.
    """
    return (prepare_ledger(ledger, srts_days, default_days)
            .select("line_id", "due_on", "due_text"))


def etd_month_keys(ledger: DataFrame) -> DataFrame:
    return ledger.select("line_id", month_key("etd").alias("month_key"))


def invoice_references(ledger: DataFrame) -> DataFrame:
    """Accounting invoice number: file number, OBL and HBL joined by '/', blanks skipped."""
    return _pick(ledger, "invoice_ref")


def currency_codes(ledger: DataFrame) -> DataFrame:
    return _pick(ledger, "currency_code")


def impute_unit_price(ledger: DataFrame) -> DataFrame:
    """Quantity and unit price after filling a zero unit price from the amount.

    ``bill`` fills whenever unit price is 0 and amount > 0; ``report`` only when the
    quantity is 0 too. Blank counts as 0; malformed values are NULL and never filled.
    """
    return _pick(ledger, "bill_quantity", "bill_unit_price", "report_quantity",
                 "report_unit_price")


def line_totals(ledger: DataFrame) -> DataFrame:
    """Report quantity times unit price when both are positive, exact; else NULL."""
    return _pick(ledger, "line_total")


def spread_by_container(ledger: DataFrame) -> DataFrame:
    """Quantity and price in the 20ft, 40ft or 40ft-HQ pair of the report bucket."""
    return _pick(ledger, "n_20", "price_20", "n_40", "price_40", "n_40hq", "price_40hq")


def normalize_container_rates(ledger: DataFrame) -> DataFrame:
    return _pick(ledger, "container_rate_type")


def normalize_container_report(ledger: DataFrame) -> DataFrame:
    return _pick(ledger, "container_report_type")


def standardize_carriers(ledger: DataFrame) -> DataFrame:
    return _pick(ledger, "carrier_code")


def supplier_contacts(ledger: DataFrame) -> DataFrame:
    return _pick(ledger, "contact_name", "is_srts")


def flag_priceable(ledger: DataFrame) -> DataFrame:
    return _pick(ledger, "priceable")


def usability(ledger: DataFrame) -> DataFrame:
    """Which later job can use a line: client match, rate match, money."""
    return _pick(ledger, "run_id", "run_date", "client_keys_ok", "rate_keys_ok", "money_ok")


# Header variants a person may leave in a hand-edited ledger, per canonical column.
HEADER_VARIANTS = {
    "file_no": ("file_no", "File No", "FILENO"),
    "booking_no": ("booking_no", "Booking No", "Booking No."),
    "invoice_date": ("invoice_date", "DATE", "Date", "Invoice Date"),
    "item": ("item", "Item", "Description", "Fee Name"),
}


def _letters(header: str) -> str:
    return "".join(ch for ch in header.lower() if ch.isalnum())


def conform_ledger(df: DataFrame, variants: dict = HEADER_VARIANTS) -> DataFrame:
    """Rename header variants to canonical names; columns that are absent stay absent.

    Besides the listed variants, a header counts as a ledger column if it has the same letters
    and digits in any case (``Loading Port``, ``UNIT PRICE``). The choice is by which column
    exists, not by which value is blank: a present but blank preferred column wins over a
    filled variant. FILENO is the invoice's own number (``fileno``); it also stands in for the
    forwarder's file number where a ledger has no column for that.
    """
    present = set(df.columns)
    squeezed = {_letters(f.name): f.name for f in CHARGE_LEDGER.fields if f.name not in variants}
    listed = {n for names in variants.values() for n in names}
    others = {c: squeezed.get(_letters(c), c) for c in df.columns if c not in listed}
    df = df.withColumnsRenamed({c: name for c, name in others.items() if name not in present})
    taken = set()
    out = [F.col("FILENO").alias("fileno")] if "FILENO" in present else []
    for canonical, names in variants.items():
        chosen = next((n for n in names if n in present), None)
        if chosen:
            out.append(F.col(f"`{chosen}`").alias(canonical))
        taken.update(n for n in names if n in present)
    rest = [F.col(f"`{c}`") for c in df.columns if c not in taken and c not in variants]
    return df.select(*rest, *out)
