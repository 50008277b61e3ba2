"""Global ordinals without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned on the order keys instead, numbered inside each partition,
and shifted by the row counts of the partitions before them (a table with one row per
partition). The numbered data is materialised in the shared checkpoint folder first,
so the counts and the numbering read the same partitioning even after a retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_ordinal(df: DataFrame, order: list[str], name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """``df`` plus a dense 1-based ordinal by ``order`` (keys must be unique)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = cut_lineage(ranged.withColumn("__part", F.shiftright(mid, _LOCAL_BITS))
                         .withColumn("__local", mid.bitwiseAND((1 << _LOCAL_BITS) - 1)))
    counts = tagged.groupBy("__part").agg(F.count("*").alias("__n"))
    # One row per partition: a proven, tiny bound, so broadcasting it is safe.
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return (numbered.withColumn(name, F.col("__offset") + F.col("__local") + 1)
            .drop("__part", "__local", "__offset"))


def with_running_total(df: DataFrame, order: list[str], size: str, name: str = "before",
                       partitions: int | None = None) -> DataFrame:
    """``df`` plus the sum of ``size`` over all rows before it by ``order`` (keys must be unique)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = cut_lineage(df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()), "running-total")

    def before(size: str, window) -> Column:
        return F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per partition, as in ``with_ordinal``.
    offsets = (tagged.groupBy("__part").agg(F.sum(size).alias("__size"))
               .select("__part", before("__size", Window.orderBy("__part")).alias("__offset")))
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__offset") + before(size, Window.partitionBy("__part").orderBy(*order)))
            .drop("__part", "__offset"))
