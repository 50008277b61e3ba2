"""Connected components of ledger lines linked by shared keys.

Lines sharing a booking number, OBL or HBL belong to one shipment, transitively. Each
key first links its lines to the key's smallest line (a star, built with a partial
``min`` aggregate, so a placeholder shared by a third of the ledger is one group-by, not
a quadratic set of pairs). The resulting line graph is then contracted with alternating
large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014), which converge in a logarithmic number of rounds. Every round is a
pair of aggregate-and-join steps; lineage is cut through the shared checkpoint folder so
a lost executor replays one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .analytics import shipment_keys


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())


def _with_lowest(edges: DataFrame, low: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m`` of their node u.

    The join key is computed on both sides, so each side gets a shuffle of its own and
    adaptive execution can split a hub; joined on ``u`` as it stands, the aggregate's own
    partitioning would be kept and a hub would stay in one task.
    """
    key = F.concat(F.col("u").cast("string"), F.lit("|"))
    return (edges.withColumn("k", key)
            .join(low.select(key.alias("k"), "m"), "k").drop("k"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"),
                                                           F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
    return (_with_lowest(both.where(F.col("v") > F.col("u")), low)
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = directed.groupBy("u").agg(F.min("v").alias("m"))
    return (_with_lowest(directed, low).select(F.col("v").alias("u"), "m")
            .unionByName(low.select("u", "m")).select("u", F.col("m").alias("v")))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node on an edge (u, v); root is the component's smallest node."""
    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    e = cut_lineage(_canonical(edges), "links")
    before = state(e)
    while True:
        e = cut_lineage(_canonical(_small_star(_canonical(_large_star(e)))), "links")
        after = state(e)
        if after == before:  # the edge set no longer changes
            break
        before = after
    # Every edge now joins a component's smallest node (u) to another member (v).
    parent = e.groupBy("v").agg(F.min("u").alias("root")).select(F.col("v").alias("node"), "root")
    roots = parent.select("root").distinct()
    return parent.unionByName(roots.select(F.col("root").alias("node"), "root"))


def shipment_link_groups(ledger: DataFrame) -> DataFrame:
    """Shipment group (smallest line_id of the component) and its size, per line."""
    keys = shipment_keys(ledger)
    rep = keys.groupBy("field", "value").agg(F.min("line_id").alias("rep"))
    star = keys.join(rep, ["field", "value"]).select(F.col("line_id").alias("u"),
                                                     F.col("rep").alias("v"))
    roots = components(star)
    lines = ledger.select("line_id").join(roots.withColumnRenamed("node", "line_id"),
                                          "line_id", "left")
    lines = lines.withColumn("group_id", F.coalesce("root", "line_id")).drop("root")
    sizes = lines.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lines.join(sizes, "group_id").select("line_id", "group_id", "group_size")
