"""Ledger enrichment joins: client from booking lists, contracted rate from rate cards.

Client match. A line's keys (booking number, OBL, HBL) may each equal any whole cell of
any booking row, and a row hit by several keys counts once. Joining lines to rows would
pair every line holding a placeholder key such as ``TBA`` with every row holding it, a
product that grows with the square of the data. Instead the number of distinct rows
hit by a key set is computed by inclusion-exclusion over its subsets:

    |R(a) u R(b) u R(c)| = |R(a)| + |R(b)| + |R(c)| - |R(a,b)| - ... + |R(a,b,c)|

where ``R(a,b)`` is the rows holding both tokens. Booking rows emit their key-token
subsets (bounded by the row's width), lines emit their key subsets (at most seven), and
both meet in one equi-join on the subset, aggregated before the join. The first matching
row is the minimum of the first rows of the single keys.

Rate match. Lines are reduced to distinct (carrier, POL, POD, ETD) keys, so a busy lane
costs one probe per day, not per line. Validity periods are cut into blocks of days (see
``periods``) that keep only their first rate; a departure date finds its blocks by equality.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions import carrier_code, clean_text, container_type_rates, norm_key
from ..session import cut_lineage
from .periods import day_blocks, period_blocks

BOOKING_ROW = ("workbook", "sheet_idx", "row_no")


# ---------------------------------------------------------------- booking index

def client_columns(cells: DataFrame) -> DataFrame:
    """Per sheet, the leftmost column whose header names the client."""
    h = F.lower(F.col("header"))
    named = F.lit(False)
    for w in rules.CLIENT_HEADER_WORDS:
        named = named | h.contains(w)
    return (cells.where(named).groupBy("workbook", "sheet_idx")
            .agg(F.min("col_idx").alias("client_col")))


def index_booking_rows(cells: DataFrame) -> DataFrame:
    """Each booking row's distinct normalised cell values, with its client and position.

    Sheets without a client column are skipped. One row per (booking row, token).
    """
    with_client = cells.join(client_columns(cells), ["workbook", "sheet_idx"], "inner")
    rows = (with_client.groupBy(*BOOKING_ROW)
            .agg(F.max(F.when(F.col("col_idx") == F.col("client_col"),
                              clean_text("value"))).alias("client"),
                 F.min("sheet").alias("sheet")))
    tokens = (with_client.select(*BOOKING_ROW, norm_key("value").alias("token"))
              .where(F.col("token").isNotNull()).distinct())
    position = F.concat(F.col("sheet"), F.lit("-row"), F.col("row_no").cast("string"))
    return (tokens.join(rows, list(BOOKING_ROW), "inner")
            .select(*BOOKING_ROW, "token", "client", position.alias("position")))


# ---------------------------------------------------------------- client match

def key_subsets(arr: Column, max_size: int) -> Column:
    """All non-empty subsets (size <= max_size) of a sorted distinct array, as
    ``struct(subset, sign)``; a subset of k elements has sign (-1)^(k+1)."""
    out = []
    for k in range(1, max_size + 1):
        for idx in combinations(range(max_size), k):
            subset = F.array(*[F.get(arr, i) for i in idx])
            out.append(F.when(F.size(arr) > max(idx),
                              F.struct(subset.alias("subset"),
                                       F.lit(1 if k % 2 else -1).alias("sign"))))
    return F.filter(F.array(*out), lambda s: s.isNotNull())


def row_subsets(tokens: Column) -> Column:
    """Subsets of size 1 to 3 of a booking row's sorted key tokens, of any width."""
    n = F.size(tokens)
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    singles = F.transform(F.filter(idx, lambda i: i < n), lambda i: F.array(F.get(tokens, i)))
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.filter(idx, lambda j: (j > i) & (j < n)),
        lambda j: F.array(F.get(tokens, i), F.get(tokens, j)))))
    triples = F.flatten(F.transform(idx, lambda i: F.flatten(F.transform(
        F.filter(idx, lambda j: (j > i) & (j < n)),
        lambda j: F.transform(F.filter(idx, lambda m: (m > j) & (m < n)),
                              lambda m: F.array(F.get(tokens, i), F.get(tokens, j),
                                                F.get(tokens, m)))))))
    return F.concat(singles, pairs, triples)


def subset_text(tokens: Column | str) -> Column:
    """A subset as one text. Joined on it instead of the grouped array, both sides are
    shuffled for the join, and a frequent token can be split over several tasks."""
    return F.to_json(tokens)


def line_keys(ledger: DataFrame, *keep: str) -> DataFrame:
    """Each line's distinct non-blank keys, trimmed and upper-cased, as a sorted array."""
    keys = F.array_sort(F.array_distinct(F.filter(
        F.array(norm_key("booking_no"), norm_key("obl"), norm_key("hbl")),
        lambda k: k.isNotNull())))
    return ledger.select("line_id", keys.alias("keys"), *keep)


def match_clients(ledger: DataFrame, index: DataFrame) -> DataFrame:
    """Client, position, note and match count per line (see the module docstring)."""
    # Written once, since the keys are read several times and cleaning their texts costs more than that.
    lines = cut_lineage(line_keys(ledger), "line-keys")
    key_sets = lines.select("keys").where(F.size("keys") > 0).distinct()
    wanted = (key_sets.select(F.explode("keys").alias("token")).distinct()
              .select(subset_text(F.array("token")).alias("shared")))

    # Booking side: each row's tokens that some line uses, then their subsets.
    order = F.struct(*BOOKING_ROW, "client", "position")
    row_tokens = (index.withColumn("shared", subset_text(F.array("token"))).join(wanted, "shared", "left_semi")
                  .groupBy(*BOOKING_ROW)
                  .agg(F.array_sort(F.collect_set("token")).alias("tokens"),
                       F.first(order).alias("row")))
    stats = (row_tokens.select(F.explode(row_subsets(F.col("tokens"))).alias("subset"), "row")
             .groupBy("subset")
             .agg(F.count("*").alias("rows"), F.min("row").alias("first")))

    # Line side: the subsets of each distinct key set, signed.
    per_set = (key_sets.select("keys", F.inline(key_subsets(F.col("keys"), 3)))
               .join(stats, "subset", "left")
               .groupBy("keys")
               .agg(F.sum(F.col("sign") * F.coalesce(F.col("rows"), F.lit(0))).alias("n"),
                    F.min(F.when(F.size("subset") == 1, F.col("first"))).alias("first")))

    # Lines without keys match nothing; keeping them out of the join keeps their shared
    # empty key set from landing on one reducer.
    keyed = F.size("keys") > 0
    per_set = per_set.select(subset_text("keys").alias("shared"), "n", "first")
    joined = (lines.where(keyed).withColumn("shared", subset_text("keys")).join(per_set, "shared", "left")
              .unionByName(lines.where(~keyed), allowMissingColumns=True))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("int")
    return joined.select(
        "line_id",
        F.when(n == 0, F.lit(rules.NO_CLIENT)).otherwise(F.col("first.client")).alias("client_name"),
        F.when(n > 0, F.col("first.position")).alias("position"),
        F.when(n > 1, F.concat(F.lit("Warning: Multiple matches found ("), n.cast("string"),
                               F.lit(")"))).alias("note"),
        n.alias("n_matches"))


def client_match_stats(matched: DataFrame) -> DataFrame:
    n = F.col("n_matches")
    return matched.agg(F.count("*").alias("total"),
                       F.count_if(n == 0).alias("unmatched"),
                       F.count_if(n == 1).alias("single"),
                       F.count_if(n > 1).alias("multiple"))


# ---------------------------------------------------------------- rate match

MISSING_KEY, UNKNOWN_CONTAINER, NO_RATE = "missing_key", "unknown_container", "no_rate"
NO_PRICE_COLUMN, BLANK_PRICE, MATCHED = "no_price_column", "blank_price", "matched"


def rate_keys(ledger: DataFrame, container=container_type_rates) -> DataFrame:
    """The ledger columns rate matching reads, normalised (built directly, so the plan
    carries only these five expressions). ``container`` buckets the container type:
    the rate-card rule by default, or ``container_type_report`` for the report's rule
    (which prices 40HC as 40HQ and 45HQ and TEU at all)."""
    return ledger.select("line_id", carrier_code("carrier").alias("carrier_code"),
                         norm_key("loading_port_code").alias("pol_code"),
                         norm_key("destination_code").alias("pod_code"), "etd",
                         container("container_type").alias("container_rate_type"))


def first_rates(keys: DataFrame, rates: DataFrame) -> DataFrame:
    """First qualifying rate row per distinct (carrier, POL, POD, ETD) key."""
    lane = ["carrier_code", "pol_code", "pod_code"]
    probe = (keys.where(F.col("carrier_code").isNotNull() & F.col("pol_code").isNotNull()
                        & F.col("pod_code").isNotNull() & F.col("etd").isNotNull())
             .select(*lane, "etd").distinct())
    row = F.struct("workbook", "sheet_idx", "row_no", "price_20gp", "price_40gp", "price_40hq")
    # Written once, since the ports are read before the periods.
    periods = cut_lineage(rates.groupBy("carrier_code", "pol_code", "pod", "effective", "expiry")
                          .agg(F.min(row).alias("rate")), "rate-periods")
    # A rate may list several ports of discharge in one text, which is compared once per text.
    texts = periods.select("carrier_code", "pol_code", "pod").distinct()
    listed = (probe.select(*lane).distinct().join(texts, ["carrier_code", "pol_code"])
              .where(F.instr("pod", F.col("pod_code")) > 0))
    index = (periods.join(listed, ["carrier_code", "pol_code", "pod"])
             .select(*lane, F.explode(period_blocks(F.col("effective"), F.col("expiry"))).alias("block"), "rate")
             .groupBy(*lane, "block").agg(F.min("rate").alias("rate")))
    return (probe.select("*", F.explode(day_blocks(F.col("etd"))).alias("block")).join(index, [*lane, "block"])
            .groupBy(*lane, "etd").agg(F.min("rate").alias("rate")))


def match_rates(ledger: DataFrame, rates: DataFrame, price_columns: dict,
                container=container_type_rates) -> DataFrame:
    """Standard freight price and outcome per line.

    ``price_columns`` maps each container type to its resolved price header (or None),
    so a type the card has no column for is ``no_price_column`` rather than blank.
    ``container`` is the container bucketing rule (see ``rate_keys``).
    """
    # Written once, since the keys are read for the probes and again for the lines.
    keys = cut_lineage(rate_keys(ledger, container), "rate-keys")
    found = first_rates(keys, rates)
    kind = F.col("container_rate_type")
    missing = (F.col("carrier_code").isNull() | F.col("pol_code").isNull()
               | F.col("pod_code").isNull() | F.col("etd").isNull())
    # Lines that cannot be priced skip the join: their keys are NULL or their type is
    # unknown, and such lines (a third of a ledger, say) would all hash to one reducer.
    probing = ~missing & (kind != rules.CUNKNOWN)
    joined = (keys.where(probing)
              .join(found, ["carrier_code", "pol_code", "pod_code", "etd"], "left")
              .unionByName(keys.where(~probing), allowMissingColumns=True))
    price = (F.when(kind == rules.C20GP, F.col("rate.price_20gp"))
             .when(kind == rules.C40GP, F.col("rate.price_40gp"))
             .when(kind == rules.C40HQ, F.col("rate.price_40hq")))
    has_column = F.lit(False)
    for k in rules.CONTAINER_TYPES:
        if price_columns.get(k):
            has_column = has_column | (kind == k)
    status = (F.when(missing, F.lit(MISSING_KEY))
              .when(kind == rules.CUNKNOWN, F.lit(UNKNOWN_CONTAINER))
              .when(F.col("rate").isNull(), F.lit(NO_RATE))
              .when(~has_column, F.lit(NO_PRICE_COLUMN))
              .when(price.isNull(), F.lit(BLANK_PRICE))
              .otherwise(F.lit(MATCHED)))
    chosen = ~missing & (kind != rules.CUNKNOWN)
    return joined.select(
        "line_id", status.alias("rate_status"),
        F.when(status == MATCHED, price).alias("standard_price"),
        F.when(chosen, F.col("rate.workbook")).alias("rate_workbook"),
        F.when(chosen, F.col("rate.sheet_idx")).alias("rate_sheet_idx"),
        F.when(chosen, F.col("rate.row_no")).alias("rate_row_no"))


def rate_match_stats(priced: DataFrame) -> DataFrame:
    return priced.groupBy("rate_status").agg(F.count("*").alias("lines"))
