"""Seeded sampling with replacement, for replaying the play pool as a feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.operators.ranking import global_row_number


def resample(pool: DataFrame, n: int, seed: int, order: Sequence[Column]) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement, numbered ``draw`` 0..n-1.

    Every pool row, the last included, is eligible. The pool gets a dense
    index 1..N in ``order`` (computed range-partitioned, not in one task);
    draw ``i`` takes index ``1 + xxhash64(seed, i) mod N``, so a seed always
    gives the same rows. ``df.sample`` cannot promise an exact count.
    """
    indexed = global_row_number(pool, order, rank_col="_idx")
    size = indexed.count()
    spark = pool.sparkSession
    draws = spark.range(0, n).select(
        F.col("id").cast("int").alias("draw"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(size)) + F.lit(1)).alias("_idx") if size else
        F.lit(None).cast("long").alias("_idx"))
    return draws.join(indexed, "_idx").drop("_idx")
