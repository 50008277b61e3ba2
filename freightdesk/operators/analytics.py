"""Aggregate reports over the ledger: duplicates, volumes, spend, payables, lanes.

All of them group on derived keys with partial (map-side) aggregation, so a key that
holds a third of the ledger is combined on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (carrier_code, container_type_rates, month_key, norm_key, strip_ws,
                         with_money)
from ..functions.money import OK
from .ledger import is_ocean_freight, prepare_ledger
from .matching import rate_keys

SUM = "decimal(38,4)"
#: Lines that agree in all of these bill the same charge.
DUPLICATE_FIELDS = ("fileno", "obl", "hbl", "item", "container_type", "quantity", "unit_price", "amount")


def duplicate_charge_lines(ledger: DataFrame) -> DataFrame:
    """Charge lines billed more than once: same invoice, BL, item and money.

    Identical lines are legal, so nothing is removed; this lists them for review.
    """
    keyed = ledger.select("line_id", "run_id", *[norm_key(c).alias("k_" + c) for c in DUPLICATE_FIELDS])
    return (keyed.groupBy(*["k_" + c for c in DUPLICATE_FIELDS])
            .agg(F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"),
                 F.count("*").alias("lines"), F.countDistinct("run_id").alias("runs"))
            .where(F.col("lines") >= 2)
            .select("first_line_id", "last_line_id", "lines", "runs"))


def approx_distinct_bookings(ledger: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct booking numbers per carrier and departure month, estimated.

    A theta sketch per group keeps up to 2 ** ``log_size`` hashed numbers. Smaller counts are
    exact, larger ones off by about one percent.
    """
    t = prepare_ledger(ledger).select("carrier_code", "month_key", norm_key("booking_no").alias("booking"))
    return t.groupBy("carrier_code", "month_key").agg(
        F.count("*").alias("lines"),
        F.expr(f"theta_sketch_estimate(theta_sketch_agg(booking, {log_size}))").cast("bigint").alias("bookings"))


def payables_schedule(ledger: DataFrame) -> DataFrame:
    """What falls due per supplier contact, currency and week, credits apart."""
    t = prepare_ledger(ledger).where(F.col("amount_status") == OK)
    week = F.date_sub(F.next_day("due_on", "Mon"), 7)
    a = F.col("amount_value")
    out = (t.groupBy("contact_name", "currency_code", week.alias("due_week"))
           .agg(F.count("*").alias("lines"),
                F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).cast(SUM).alias("charges"),
                F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0)).cast(SUM).alias("credits")))
    return out.withColumn("net", (F.col("charges") + F.col("credits")).cast(SUM))


def carrier_lane_volume(ledger: DataFrame) -> DataFrame:
    """Ocean-freight lines, containers and invoices per carrier, lane, month and type."""
    t = prepare_ledger(ledger).where("is_ocean_freight")
    return (t.groupBy("carrier_code", "pol_code", "pod_code", "month_key", "container_report_type")
            .agg(F.count("*").alias("lines"),
                 F.sum("report_quantity").cast(SUM).alias("containers"),
                 F.countDistinct("fileno").alias("invoices")))


def client_freight_spend(ledger: DataFrame, matched: DataFrame) -> DataFrame:
    """Invoiced charges per client, departure month and currency."""
    t = (prepare_ledger(ledger).where(F.col("amount_status") == OK)
         .join(matched.select("line_id", "client_name"), "line_id", "inner"))
    return (t.groupBy("client_name", "month_key", "currency_code")
            .agg(F.count("*").alias("lines"), F.sum("amount_value").cast(SUM).alias("amount"),
                 F.countDistinct(norm_key("hbl")).alias("shipments")))


def unpriced_lanes(ledger: DataFrame, priced: DataFrame) -> DataFrame:
    """Lanes where lines find no contracted rate, with the span of departures."""
    t = (rate_keys(ledger).join(priced.where(F.col("rate_status") == "no_rate")
                                .select("line_id"), "line_id", "left_semi"))
    return (t.groupBy("carrier_code", "pol_code", "pod_code", "container_rate_type")
            .agg(F.count("*").alias("lines"), F.min("etd").alias("first_etd"),
                 F.max("etd").alias("last_etd")))


def rate_variance_by_lane(ledger: DataFrame, priced: DataFrame) -> DataFrame:
    """Invoiced ocean-freight unit prices against contracted rates per lane and month.

    Only the columns it groups and sums on are derived from the ledger, so the plan
    stays a narrow scan-and-project ahead of the join with the matched lines.
    """
    keyed = ledger.select(
        "line_id", carrier_code("carrier").alias("carrier_code"),
        norm_key("loading_port_code").alias("pol_code"),
        norm_key("destination_code").alias("pod_code"), month_key("etd").alias("month_key"),
        container_type_rates("container_type").alias("container_rate_type"),
        is_ocean_freight("item").alias("is_ocean_freight"), "unit_price")
    t = (with_money(keyed, {"unit_price_value": "unit_price"})
         .where(F.col("is_ocean_freight") & (F.col("unit_price_value_status") == OK)
                & (F.col("unit_price_value") > 0))
         .join(priced.where(F.col("rate_status") == "matched")
               .select("line_id", "standard_price"), "line_id", "inner"))
    u, s = F.col("unit_price_value"), F.col("standard_price")
    out = (t.groupBy("carrier_code", "pol_code", "pod_code", "month_key", "container_rate_type")
           .agg(F.count("*").alias("lines"), F.sum(u).cast(SUM).alias("invoiced_sum"),
                F.sum(s).cast(SUM).alias("contract_sum"), F.count_if(u > s).alias("above")))
    return out.withColumn("variance", (F.col("invoiced_sum") - F.col("contract_sum")).cast(SUM))


def shipment_keys(ledger: DataFrame) -> DataFrame:
    """(line_id, field, value) for each non-blank link key of a line."""
    kv = F.array(*[F.struct(F.lit(c).alias("field"), F.upper(strip_ws(c)).alias("value"))
                   for c in ("booking_no", "obl", "hbl")])
    return (ledger.select("line_id", F.inline(kv))
            .where(F.col("value").isNotNull() & (F.col("value") != "")))


def bill_totals(ledger: DataFrame) -> DataFrame:
    """Each accounting bill the import creates (lines grouped by contact, invoice
    number and currency), with the invoiced total beside what the import carries.

    The import keeps a line's quantity times unit price only when the unit price is
    positive, so credits and unpriced lines drop out of it; ``difference`` shows where
    a bill in the accounting system will not match the supplier's invoice.
    """
    t = prepare_ledger(ledger)
    a = F.col("amount_value")
    carried = F.when(F.col("bill_unit_price") > 0,
                     F.col("bill_quantity") * F.col("bill_unit_price"))
    out = (t.groupBy("contact_name", "invoice_ref", "currency_code")
           .agg(F.count("*").alias("lines"),
                F.coalesce(F.sum(F.when(F.col("amount_status") == OK, a)), F.lit(0))
                .cast(SUM).alias("invoiced_total"),
                F.coalesce(F.sum(carried), F.lit(0)).cast("decimal(38,8)").alias("import_total"),
                F.count_if(F.col("amount_status").eqNullSafe(OK) & (a < 0)).alias("credit_lines")))
    return out.select("contact_name", "invoice_ref", "currency_code", "lines", "invoiced_total",
                      "import_total",
                      (F.col("invoiced_total") - F.col("import_total")).cast("decimal(38,8)")
                      .alias("difference"),
                      "credit_lines")


def invoice_lag_by_supplier(ledger: DataFrame, late_after_days: int = 60) -> DataFrame:
    """How long after departure each supplier's charges reach the ledger.

    Per supplier contact and departure month: lines, distinct invoice numbers, and the
    average and longest lag in days from ETD to the run that recorded the line, with
    the lines recorded more than ``late_after_days`` after departure.
    """
    t = prepare_ledger(ledger)
    lag = F.datediff("run_date", "etd")
    return (t.groupBy("contact_name", "month_key")
            .agg(F.count("*").alias("lines"), F.countDistinct("fileno").alias("invoices"),
                 F.avg(lag).alias("avg_lag_days"), F.max(lag).alias("max_lag_days"),
                 F.count_if(lag > late_after_days).alias("late_lines")))
