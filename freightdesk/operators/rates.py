"""Rate cards held as spreadsheet cells: clean headers, union sheets, resolve columns,
and turn rows into typed rates.

Header work runs on the distinct headers only (metadata: a few dozen names however
many rows the cards hold). Only the resolved role and price headers, at most eight
names, reach the driver; rows are pivoted by conditional aggregation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions import carrier_code, norm_key, strip_ws, with_dates, with_money
from ..session import cut_lineage
from .periods import day_blocks, period_blocks

ROW_KEY = ("workbook", "sheet_idx", "row_no")


class MissingRateColumn(ValueError):
    """A rate-card role has neither a keyword hit nor a fallback header."""


def clean_header(c: Column | str) -> Column:
    """Trim a header; price headers (20GP, 40GP, 40HQ) also lose inner spaces."""
    t = strip_ws(c)
    price = F.lit(False)
    for kind in rules.CONTAINER_TYPES:
        price = price | F.upper(t).contains(kind)
    return F.when(price, F.regexp_replace(t, r"[ \u3000]", "")).otherwise(t)


def clean_rate_headers(cells: DataFrame) -> DataFrame:
    """One row per sheet column with its raw and cleaned header."""
    cols = (cells.groupBy("workbook", "sheet_idx", "col_idx")
            .agg(F.min("header").alias("header")))
    return cols.select("workbook", "sheet_idx", "col_idx", "header",
                       clean_header("header").alias("clean_header"))


def union_headers(cells: DataFrame) -> DataFrame:
    """Cleaned headers of all sheets with their position (from 1) by first appearance."""
    first = (clean_rate_headers(cells).groupBy("clean_header")
             .agg(F.min(F.struct("workbook", "sheet_idx", "col_idx")).alias("seen")))
    # A global window over distinct header names only: metadata, not rows.
    return first.select("clean_header",
                        F.row_number().over(Window.orderBy("seen")).alias("position"))


def sheet_cells(cells: DataFrame) -> DataFrame:
    """Cells under cleaned headers, keeping the leftmost column of a repeated header."""
    keyed = cells.select(*ROW_KEY, "col_idx", "value", clean_header("header").alias("clean_header"))
    leftmost = (keyed.groupBy("workbook", "sheet_idx", "clean_header")
                .agg(F.min("col_idx").alias("col_idx")))
    return keyed.join(leftmost, ["workbook", "sheet_idx", "clean_header", "col_idx"], "left_semi")


def union_rate_sheets(cells: DataFrame) -> DataFrame:
    """Every rate row against every union header; NULL where its sheet lacks one."""
    headers = union_headers(cells).orderBy("position").collect()
    grid = F.array(*[F.struct(F.lit(h["position"]).alias("position"),
                              F.lit(h["clean_header"]).alias("clean_header")) for h in headers])
    rows = cells.select(*ROW_KEY).distinct()
    expanded = rows.select(*ROW_KEY, F.inline(grid))
    values = sheet_cells(cells).select(*ROW_KEY, "clean_header", "value")
    return (expanded.join(values, [*ROW_KEY, "clean_header"], "left")
            .select(*ROW_KEY, "position", "clean_header", "value"))


def _has(h: Column, test: tuple) -> Column:
    if len(test) == 1 and test[0].startswith("="):
        return h == test[0][1:]
    out = F.lit(True)
    for part in test:
        out = out & h.contains(part)
    return out


def resolve_rate_columns(cells: DataFrame, headers: DataFrame | None = None,
                         by: tuple[str, ...] = ()) -> DataFrame:
    """Header and position of carrier, POL, POD, effective and expiry, one row per role.

    A keyword hit wins, the leftmost first; else carrier, POL and POD take a fixed
    position, the effective date the first header with 'date' but not 'expir', and the
    expiry date the first other header with 'date'. ``headers`` is the union of headers
    when it is already at hand; ``by`` resolves each group of them on its own.
    """
    h = F.lower(F.col("clean_header"))
    hits = []
    for role in rules.RATE_ROLES:
        test = F.lit(False)
        for t in rules.RATE_ROLE_TESTS[role]:
            test = test | _has(h, t)
        hits.append(F.min(F.when(test, F.struct("position", "clean_header"))).alias(role))
    for role, pos in rules.RATE_ROLE_FALLBACK_POSITION.items():
        hits.append(F.min(F.when(F.col("position") == pos, F.struct("position", "clean_header")))
                    .alias(role + "_fb"))
    hits.append(F.min(F.when(h.contains("date") & ~h.contains("expir"),
                             F.struct("position", "clean_header"))).alias("effective_fb"))
    dated = F.collect_list(F.when(h.contains("date"), F.struct("position", "clean_header")))
    hits.append(F.array_sort(dated).alias("dated"))
    agg = (headers if headers is not None else union_headers(cells)).groupBy(*by).agg(*hits)
    effective = F.coalesce(F.col("effective"), F.col("effective_fb"))
    expiry_fb = F.get(F.filter("dated", lambda s: ~s["clean_header"].eqNullSafe(
        effective["clean_header"])), 0)
    rows = []
    for role in rules.RATE_ROLES:
        fb = {"effective": F.col("effective_fb"), "expiry": expiry_fb}.get(
            role, F.col(role + "_fb") if role in rules.RATE_ROLE_FALLBACK_POSITION else None)
        chosen = F.coalesce(F.col(role), fb)
        rows.append(F.struct(F.lit(role).alias("role"),
                             chosen["clean_header"].alias("clean_header"),
                             chosen["position"].alias("position"),
                             (F.col(role).isNull() & chosen.isNotNull()).alias("by_fallback")))
    return agg.select(*by, F.inline(F.array(*rows)))


def resolve_price_columns(cells: DataFrame, headers: DataFrame | None = None,
                          by: tuple[str, ...] = ()) -> DataFrame:
    """Header holding each container type's price: exact, then alias, then containment.

    ``headers`` and ``by`` are as in ``resolve_rate_columns``.
    """
    squeezed = F.upper(F.replace(F.col("clean_header"), F.lit(" "), F.lit("")))
    aggs = []
    for kind in rules.CONTAINER_TYPES:
        cands = [F.when(squeezed == kind, F.struct(F.lit(1).alias("tier"), F.lit(0).alias("alias"),
                                                   "position", "clean_header"))]
        for i, alias in enumerate(rules.PRICE_ALIASES[kind]):
            hit = squeezed.contains(alias) | F.lit(alias).contains(squeezed)
            cands.append(F.when(hit, F.struct(F.lit(2).alias("tier"), F.lit(i).alias("alias"),
                                              "position", "clean_header")))
        hit = squeezed.contains(kind) | F.lit(kind).contains(squeezed)
        cands.append(F.when(hit, F.struct(F.lit(3).alias("tier"), F.lit(0).alias("alias"),
                                          "position", "clean_header")))
        best = F.least(*cands) if len(cands) > 1 else cands[0]
        aggs.append(F.min(best).alias(kind))
    named = (headers if headers is not None else union_headers(cells))
    agg = named.where(F.col("clean_header") != "").groupBy(*by).agg(*aggs)
    rows = [F.struct(F.lit(k).alias("container_type"), F.col(f"`{k}`.clean_header").alias("clean_header"),
                     F.col(f"`{k}`.position").alias("position"), F.col(f"`{k}`.tier").alias("tier"))
            for k in rules.CONTAINER_TYPES]
    return agg.select(*by, F.inline(F.array(*rows)))


def rate_layout(cells: DataFrame) -> dict:
    """Resolved role and price headers as a small dict (driver-side header metadata).

    Raises ``MissingRateColumn`` when a role has neither a keyword hit nor a fallback.
    """
    # The union of headers is computed once and held as a small local table: a few dozen
    # names however many rows the cards hold, so the role and price rules below do not
    # scan the cells again.
    spark = cells.sparkSession
    union = union_headers(cells).collect()
    headers = spark.createDataFrame([(r["clean_header"], r["position"]) for r in union],
                                    "clean_header string, position int")
    roles = {r["role"]: r["clean_header"]
             for r in resolve_rate_columns(cells, headers).collect()}
    missing = [r for r, h in roles.items() if h is None]
    if missing:
        raise MissingRateColumn(f"rate card lacks columns for: {', '.join(missing)}")
    prices = {r["container_type"]: r["clean_header"]
              for r in resolve_price_columns(cells, headers).collect()}
    month = [r["clean_header"] for r in union if r["position"] == 1]
    return {"roles": roles, "prices": prices, "month": month[0] if month else None}


def normalize_rates(cells: DataFrame, layout: dict | None = None) -> DataFrame:
    """Typed rates, one row per rate row: carrier, POL, POD list text, validity, prices.

    Blank or unparseable validity ends are open (1900-01-01, 2100-12-31). Prices with no
    digits, malformed prices and types without a price header are NULL.
    """
    layout = layout or rate_layout(cells)
    wanted = {"month": layout["month"], **layout["roles"],
              **{"price_" + k.lower(): v for k, v in layout["prices"].items()}}
    values = sheet_cells(cells)
    aggs = []
    for field, header in wanted.items():
        if header is None:
            aggs.append(F.lit(None).cast("string").alias(field))
        else:
            aggs.append(F.max(F.when(F.col("clean_header") == header, F.col("value"))).alias(field))
    return _typed_rates(values.groupBy(*ROW_KEY).agg(*aggs), "month")


def _typed_rates(raw: DataFrame, *keep: str) -> DataFrame:
    """Text of the role and price columns as typed values."""
    prices = {"price_" + k.lower(): "price_" + k.lower() for k in rules.CONTAINER_TYPES}
    typed = with_money(with_dates(raw, {"eff": "effective", "exp": "expiry"}, lenient=True),
                       prices, blank_as_zero=False, status_suffix=None)
    return typed.select(
        *ROW_KEY, *keep,
        norm_key("carrier").alias("carrier"), norm_key("pol").alias("pol"),
        norm_key("pod").alias("pod"),
        F.coalesce("eff", F.lit(rules.OPEN_START).cast("date")).alias("effective"),
        F.coalesce("exp", F.lit(rules.OPEN_END).cast("date")).alias("expiry"),
        *prices)


def sheet_rates(cells: DataFrame) -> DataFrame:
    """Typed rates like ``normalize_rates``, each sheet read under its own headers.

    A role or price that a sheet has no header for is blank there.
    """
    sheet = ("workbook", "sheet_idx")
    headers = (clean_rate_headers(cells).groupBy(*sheet, "clean_header").agg(F.min("col_idx").alias("col_idx"))
               .select(*sheet, "clean_header",
                       F.row_number().over(Window.partitionBy(*sheet).orderBy("col_idx")).alias("position")))
    roles = resolve_rate_columns(cells, headers, sheet).select(*sheet, "clean_header", F.col("role").alias("field"))
    prices = resolve_price_columns(cells, headers, sheet).select(
        *sheet, "clean_header", F.concat(F.lit("price_"), F.lower("container_type")).alias("field"))
    fields = [*rules.RATE_ROLES, *["price_" + k.lower() for k in rules.CONTAINER_TYPES]]
    read = sheet_cells(cells).join(roles.unionByName(prices), [*sheet, "clean_header"], "left")
    return _typed_rates(read.groupBy(*ROW_KEY).agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in fields]))


def rate_lane_history(rates: DataFrame) -> DataFrame:
    """Contracted prices per lane and validity period, with the change from the period before.

    A rate for several ports of discharge counts for each. Of rows with the same lane and
    period the first one prices, as in rate matching.
    """
    ports = F.filter(F.transform(F.split("pod", "[,/]"), strip_ws), lambda p: p != "")
    prices = ["price_" + k.lower() for k in rules.CONTAINER_TYPES]
    lane = ["carrier_code", "pol", "pod_code"]
    periods = (rates.where("carrier is not null and pol is not null")
               .select(carrier_code("carrier").alias("carrier_code"), "pol", "effective", "expiry",
                       F.struct(*ROW_KEY, *prices).alias("row"), F.explode(F.array_distinct(ports)).alias("pod_code"))
               .groupBy(*lane, "effective", "expiry")
               .agg(F.count("*").alias("rate_rows"), F.min("row").alias("row")))
    before = Window.partitionBy(*lane).orderBy("effective", "expiry")
    return periods.select(
        *lane, "effective", "expiry", F.row_number().over(before).cast("long").alias("period_no"), "rate_rows",
        *[F.col(f"row.{p}").alias(p) for p in prices],
        *[(F.col(f"row.{p}") - F.lag(f"row.{p}").over(before)).cast("decimal(18,4)")
          .alias(p.replace("price_", "change_")) for p in prices])


def rate_card_coverage(now: DataFrame, own: DataFrame, priced_now: DataFrame, priced_own: DataFrame) -> DataFrame:
    """Per sheet, usable rates and priced ledger lines: headers resolved for the whole card, and per sheet.

    ``now`` and ``own`` are the rates under either reading, ``priced_now`` and ``priced_own``
    the ledger lines matched with them.
    """
    keyed = F.count_if(F.col("carrier").isNotNull() & F.col("pol").isNotNull() & F.col("pod").isNotNull())
    sheet = ("workbook", "sheet_idx")

    def lines(priced: DataFrame, name: str) -> DataFrame:
        return (priced.where("rate_status = 'matched'")
                .groupBy(F.col("rate_workbook").alias("workbook"), F.col("rate_sheet_idx").alias("sheet_idx"))
                .agg(F.count("*").alias(name)))

    parts = [own.groupBy(*sheet).agg(F.count("*").alias("rate_rows"), keyed.alias("keyed_own")),
             now.groupBy(*sheet).agg(keyed.alias("keyed_now")),
             lines(priced_now, "priced_now"), lines(priced_own, "priced_own")]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy(*sheet).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
        "rate_rows", "keyed_now", "keyed_own", "priced_now", "priced_own")])


def rate_card_overlaps(rates: DataFrame) -> DataFrame:
    """Rate rows whose validity overlaps another row of the same carrier and lane.

    Two rows overlap when their closed validity ranges share a day. Rows are first reduced to the
    distinct periods of a lane. A period overlaps those that begin within it after its first day,
    and those that hold its first day. Both are counted over blocks of days (see ``periods``), so
    no two periods are ever paired.
    """
    lane = ["cc", "pol", "pod"]
    # A row whose effective date is after its expiry has an empty validity range: it
    # intersects nothing (and can never price a line), so it takes no part.
    rows = cut_lineage(rates.where(F.col("carrier").isNotNull() & F.col("pol").isNotNull()
                                   & F.col("pod").isNotNull() & (F.col("effective") <= F.col("expiry")))
                       .select(*ROW_KEY, carrier_code("carrier").alias("cc"), "pol", "pod", "effective", "expiry",
                               F.struct(*ROW_KEY).alias("ord")), "rate-rows")
    periods = (rows.groupBy(*lane, "effective", "expiry")
               .agg(F.count("*").alias("n"), F.min("ord").alias("first")))
    first, last = F.col("effective"), F.col("expiry")

    def places(beginning: Column, holding: Column) -> Column:
        """Blocks of first days are even numbers, blocks of whole periods odd ones."""
        return F.explode(F.concat(F.transform(beginning, lambda b: b * 2),
                                  F.transform(holding, lambda b: b * 2 + 1))).alias("place")

    held = (periods.select(*lane, places(day_blocks(first), period_blocks(first, last)), "n", "first")
            .groupBy(*lane, "place").agg(F.sum("n").alias("n"), F.min("first").alias("first")))
    asked = periods.select(*lane, "effective", "expiry",
                           places(period_blocks(F.date_add(first, 1), last), day_blocks(first)))
    reach = (asked.join(held, [*lane, "place"]).groupBy(*lane, "effective", "expiry")
             .agg(F.sum("n").alias("n"), F.min("first").alias("first")))
    # A row is among those its period overlaps.
    return (rows.join(reach, [*lane, "effective", "expiry"]).where(F.col("n") > 1)
            .select(*ROW_KEY, (F.col("n") - 1).alias("overlaps"), (F.col("first") < F.col("ord")).alias("shadowed")))


def rates_for_matching(rates: DataFrame) -> DataFrame:
    """Rates keyed for the ledger match: carrier code, POL, POD list and validity."""
    return rates.select(*ROW_KEY, carrier_code("carrier").alias("carrier_code"),
                        F.col("pol").alias("pol_code"), "pod", "effective", "expiry",
                        "price_20gp", "price_40gp", "price_40hq")

