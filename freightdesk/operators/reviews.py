"""Lists for people who check invoices: claims on suppliers, invoices sent again, costs per
booking, and how well extraction agrees with the reviewed ledger.

Where a frequent value meets many rows, one side is aggregated first and the join runs on a key
derived from the grouping columns. Spark then shuffles both sides for the join itself and can
split the frequent value over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import currency_code, norm_key, with_dates, with_money
from ..functions.money import OK
from .analytics import DUPLICATE_FIELDS
from .documents import messages
from .extraction import DOC_KEY, parsed_lines
from .ledger import prepare_ledger
from .matching import BOOKING_ROW, key_subsets, line_keys, row_subsets, subset_text

SUM, PRODUCT = "decimal(38,4)", "decimal(38,8)"
#: A booking number that is not known yet; it names no shipment.
NO_NUMBER_YET = "TBA"
#: Invoice header fields: the extracted column and the ledger's.
HEADER_TEXTS = (("original_file_no", "file_no"), *[(c, c) for c in (
    "carrier", "vessel_voyage", "loading_port", "destination", "obl", "hbl")])
HEADER_DATES = ("invoice_date", "etd", "eta")


def supplier_claims(ledger: DataFrame, priced: DataFrame) -> DataFrame:
    """Per bill, charges billed again and ocean freight above the contracted rate.

    A line billed again claims its amount; any other line may claim what its unit price exceeds
    the contracted one by. ``priced`` has the contracted price per line.
    """
    same = F.array(*[norm_key(c) for c in DUPLICATE_FIELDS])
    first = (ledger.groupBy(same.alias("same")).agg(F.min("line_id").alias("first_line"), F.count("*").alias("n"))
             .where("n > 1").select(F.to_json("same").alias("charge"), "first_line"))
    lines = (prepare_ledger(ledger).withColumn("charge", F.to_json(same)).join(first, "charge", "left")
             .join(priced.where("rate_status = 'matched'").select("line_id", "standard_price"), "line_id", "left"))
    amount, unit, quantity = (F.col(f"{c}_value") for c in ("amount", "unit_price", "quantity"))
    again = F.coalesce((amount > 0) & (F.col("first_line") < F.col("line_id")), F.lit(False))
    above = F.coalesce(F.col("is_ocean_freight") & (F.col("unit_price_status") == OK) & (unit > 0) & (quantity > 0)
                       & (F.col("currency_code") == "USD") & (unit > F.col("standard_price")), F.lit(False))
    excess = (unit - F.col("standard_price")) * quantity
    claims = (lines.select("contact_name", "invoice_ref", "currency_code", again.alias("again"),
                           (above & ~again).alias("above"), amount.alias("amount"), excess.alias("excess"))
              .where("again or above").groupBy("contact_name", "invoice_ref", "currency_code")
              .agg(F.count_if("again").alias("repeated_lines"),
                   F.coalesce(F.sum(F.when(F.col("again"), F.col("amount"))), F.lit(0)).cast(SUM)
                   .alias("repeated_amount"),
                   F.count_if("above").alias("overcharged_lines"),
                   F.coalesce(F.sum(F.when(F.col("above"), F.col("excess"))), F.lit(0)).cast(PRODUCT)
                   .alias("overcharge")))
    return claims.withColumn("claim", (F.col("repeated_amount") + F.col("overcharge")).cast(PRODUCT))


def booking_costs(index: DataFrame, ledger: DataFrame) -> DataFrame:
    """Charges invoiced so far per booking row and currency; rows without any stay, with 0.

    A line counts once for a row, however many of its keys the row holds. As in client matching
    that comes from adding and subtracting totals of key subsets, so lines and rows that share a
    frequent key are never paired.
    """
    keys = F.filter("keys", lambda k: k != NO_NUMBER_YET)
    lines = with_money(line_keys(ledger, "amount", "currency").select(
        keys.alias("keys"), currency_code("currency").alias("currency_code"), "amount"), {"value": "amount"})
    totals = (lines.select("currency_code", "value", F.inline(key_subsets(F.col("keys"), 3)))
              .groupBy("subset", "currency_code")
              .agg(F.sum("sign").alias("lines"), F.sum(F.col("sign") * F.coalesce("value", F.lit(0))).alias("amount"))
              .select(subset_text("subset").alias("shared"), "currency_code", "lines", "amount"))
    used = totals.select("shared").distinct()
    tokens = (index.withColumn("shared", subset_text(F.array("token"))).join(used, "shared", "left_semi")
              .groupBy(*BOOKING_ROW).agg(F.array_sort(F.collect_set("token")).alias("tokens")))
    costs = (tokens.select(*BOOKING_ROW, F.explode(row_subsets(F.col("tokens"))).alias("subset"))
             .withColumn("shared", subset_text("subset")).join(totals, "shared")
             .groupBy(*BOOKING_ROW, "currency_code")
             .agg(F.sum("lines").alias("lines"), F.sum("amount").cast(SUM).alias("amount")))
    rows = index.groupBy(*BOOKING_ROW).agg(F.first("client").alias("client"), F.first("position").alias("position"))
    return (rows.join(costs, list(BOOKING_ROW), "left")
            .select(*BOOKING_ROW, "client", "position", "currency_code",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("amount", F.lit(0)).cast(SUM).alias("amount")))


def resent_invoices(lines: DataFrame, mail: DataFrame) -> DataFrame:
    """Invoice numbers with charge lines in two or more documents, and where they came first.

    Documents of messages that aren't in ``mail`` come last.
    """
    documents = (with_money(lines, {"value": "amount"})
                 .groupBy(norm_key("invoice_no").alias("invoice_no"), *DOC_KEY)
                 .agg(F.coalesce(F.sum("value"), F.lit(0)).cast(SUM).alias("total"))
                 .where("invoice_no is not null"))
    arrived = documents.join(messages(mail).select("message_id", "received_at"), "message_id", "left")
    order = F.struct(F.col("received_at").isNull().alias("unknown"), "received_at", *DOC_KEY)
    found = (arrived.groupBy("invoice_no")
             .agg(F.count("*").alias("documents"), F.countDistinct("message_id").alias("messages"),
                  F.min(order).alias("first"), F.min("total").alias("lowest_total"),
                  F.max("total").alias("highest_total")).where("documents > 1"))
    return found.select("invoice_no", "documents", "messages", F.col("first.message_id").alias("first_message_id"),
                        F.col("first.attachment_idx").alias("first_attachment_idx"),
                        F.col("first.received_at").alias("first_received_at"), "lowest_total", "highest_total")


def _header_values(table: DataFrame, names: dict[str, str], *keep: str) -> DataFrame:
    """A row per header field with its value as text; "" stands for none."""
    fields = F.array(*[F.struct(F.lit(field).alias("field"), F.coalesce(norm_key(column), F.lit("")).alias("value"))
                       for field, column in names.items()])
    return table.select(*keep, "invoice", F.inline(fields))


def extraction_accuracy(replies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per model and header field, how many extracted invoices agree with the reviewed ledger.

    A field agrees if any ledger line of the invoice has the extracted value, or lacks one too.
    Invoices that the ledger doesn't have are left out.
    """
    # Lines are numbered from 0 without gaps, so each document has exactly one first line.
    first = with_dates(parsed_lines(replies, extra=True).where("line_idx = 0"),
                       {f"{c}_read": c for c in HEADER_DATES}, lenient=True)
    first = first.withColumn("invoice", norm_key("invoice_no"))
    reviewed = ledger.withColumn("invoice", norm_key("fileno")).where("invoice is not null")
    known = reviewed.select("invoice").distinct()
    extracted = _header_values(first.join(known, "invoice", "left_semi"),
                               {b: a for a, b in HEADER_TEXTS} | {c: f"{c}_read" for c in HEADER_DATES}, "model")
    held = (_header_values(reviewed, {b: b for _, b in HEADER_TEXTS} | {c: c for c in HEADER_DATES})
            .distinct().withColumn("held", F.lit(True)))
    counted = extracted.groupBy("model", "invoice", "field", "value").agg(F.count("*").alias("n"))
    result = F.when(F.col("held"), "agreed").when(F.col("value") == "", "missed").otherwise("wrong")
    return (counted.join(held, ["invoice", "field", "value"], "left").withColumn("result", result)
            .groupBy("model", "field")
            .agg(F.sum("n").alias("documents"), *[
                F.coalesce(F.sum(F.when(F.col("result") == r, F.col("n"))), F.lit(0)).alias(r)
                for r in ("agreed", "missed", "wrong")]))
