"""Ledger enrichment: client and contracted rate, written back once per run.

Both enrichments read the same ledger and neither reads the other's output, so they
are two independent joins merged on ``line_id``. The enriched ledger is written
partitioned by run with dynamic partition overwrite: a rerun replaces only its own
run's partition and leaves every other run as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import container_type_rates
from ..operators import matching, rates
from ..rules import CONTAINER_TYPES

CLIENT_KEYS = ("booking_no", "obl", "hbl")
RATE_KEYS = ("etd", "carrier", "loading_port_code", "destination_code", "container_type")
ENRICHED = ("client_name", "position", "note", "rate_status", "standard_price")


class MissingColumns(ValueError):
    """A ledger lacks the columns an enrichment needs."""


def require(ledger: DataFrame, columns, purpose: str) -> None:
    missing = [c for c in columns if c not in ledger.columns]
    if missing:
        raise MissingColumns(f"{purpose} needs columns {missing}")


def client_matches(ledger: DataFrame, booking_cells: DataFrame) -> DataFrame:
    return matching.match_clients(ledger, matching.index_booking_rows(booking_cells))


def rate_matches(ledger: DataFrame, rate_cells: DataFrame,
                 container=container_type_rates) -> DataFrame:
    layout = rates.rate_layout(rate_cells)
    typed = rates.rates_for_matching(rates.normalize_rates(rate_cells, layout))
    return matching.match_rates(ledger, typed, layout["prices"], container)


def own_rate_matches(ledger: DataFrame, own: DataFrame) -> DataFrame:
    """Contracted rate per line from rates whose sheets were each read under their own headers.

    A type that a sheet has no price header for has no price there.
    """
    return matching.match_rates(ledger, rates.rates_for_matching(own), dict.fromkeys(CONTAINER_TYPES, "own"))


def enrich(ledger: DataFrame, booking_cells: DataFrame | None,
           rate_cells: DataFrame | None, keep_all: bool = True) -> DataFrame:
    """The ledger with client, position, note, rate status and standard price.

    A switched-off enrichment leaves its columns NULL. Rows are never added or lost.
    """
    found, off = [], {}
    if booking_cells is not None:
        require(ledger, CLIENT_KEYS, "client matching")
        found.append(client_matches(ledger, booking_cells).select("line_id", "client_name", "position", "note"))
    else:
        off |= {k: F.lit(None).cast("string") for k in ("client_name", "position", "note")}
    if rate_cells is not None:
        require(ledger, RATE_KEYS, "rate matching")
        found.append(rate_matches(ledger, rate_cells).select("line_id", "rate_status", "standard_price"))
    else:
        off |= {"rate_status": F.lit(None).cast("string"), "standard_price": F.lit(None).cast("decimal(18,4)")}
    out = ledger
    if found:
        # Each match has every line once. The narrow results meet first, the wide ledger is joined once.
        out = ledger.join(reduce(lambda a, b: a.join(b, "line_id"), found), "line_id", "left")
    out = out.withColumns(off) if off else out
    out = out.select(*ledger.columns, *ENRICHED)
    return out if keep_all else out.select("line_id", "run_id", *ENRICHED)


def write_runs(df: DataFrame, path: str) -> None:
    """Write partitioned by run date and run id, replacing only the runs present.

    Rows are first rebalanced on the run columns, so each run is written by few tasks
    (a few files per run instead of one per task and run); adaptive execution still
    splits a run that holds a large share of the rows across several tasks.
    """
    (df.hint("rebalance", "run_date", "run_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date", "run_id").parquet(path))


def enrich_ledger(ledger: DataFrame, booking_cells: DataFrame | None,
                  rate_cells: DataFrame | None, path: str) -> DataFrame:
    """Enrich, write the new version once per run, and return it read back."""
    enriched = enrich(ledger, booking_cells, rate_cells)
    write_runs(enriched, path)
    # With the schema given, run ids made of digits stay text.
    return ledger.sparkSession.read.schema(enriched.schema).parquet(path)
