"""Ranking helpers that never funnel a whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.session import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", first: int = 1) -> DataFrame:
    """Keep the ``k`` best rows of each group, numbered from ``first``.

    ``order`` must make rows unique within a group (add a name or id as the
    last tie-break) so the result is deterministic. Spark plans this as a
    per-group limit before the shuffle, so only ``k`` rows per group and
    input partition are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    best = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))
    return best.withColumn(rank_col, F.col(rank_col) - F.lit(1 - first))


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without a single-partition window.

    Rows are range-partitioned on the order and sorted within partitions,
    given an id (partition number and position inside it), written once to
    the shared checkpoint folder, then numbered as the count of rows in
    earlier partitions plus the position inside the partition. The per-partition
    count table has one row per partition, so broadcasting it is bounded.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Row ids are stored with the rows, so both passes below agree on them.
    stable = stored(sorted_df.withColumn("_rid", F.monotonically_increasing_id()))
    stable = stable.withColumn("_part", F.shiftright(F.col("_rid"), _ROW_BITS))
    counts = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    numbered = stable.join(F.broadcast(offsets), "_part")
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (numbered.withColumn(rank_col, F.coalesce(F.col("_offset"), F.lit(0)) + local + F.lit(1))
            .drop("_rid", "_part", "_offset"))
