"""Running totals and the score history of each player.

The running total of a player after each play is a prefix sum in
(play_ts, seq) order. One star player may hold a large share of all plays,
so the sum is never computed in one task per player: plays are split into
(player, time bucket) groups, each bucket is summed on its own, and every
row adds the totals of the player's earlier buckets, which form a small
table of one row per player and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions.scoring import play_units

# Width of the time buckets that split one player's plays, in seconds.
BUCKET_SECONDS = 60


def prefix_sum(df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column | str,
               out: str, time_col: str = "play_ts", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``key`` up to and
    including this one, in ``order`` (which must start with ``time_col`` and
    be unique within a key)."""
    value = F.col(value) if isinstance(value, str) else value
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    rows = df.withColumn("_v", value).withColumn("_bucket", bucket)
    within = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.sum("_v").over(within))
    # Bucket totals come from the same partitioned rows, so the input is
    # read and shuffled once; the offsets table has one row per bucket.
    totals = rows.groupBy(*key, "_bucket").agg(F.sum("_v").alias("_bucket_sum"))
    before = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, "_bucket", F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_offset"))
    joined = rows.join(offsets, [*key, "_bucket"])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_v", "_bucket", "_local", "_offset")


def running_units(plays: DataFrame, as_written: bool = False, opening: DataFrame | None = None) -> DataFrame:
    """Each play with ``units``: its player's running total after it.

    ``opening`` (player_id, units) holds stored totals to continue from;
    players without one start at 0. ``as_written`` applies the as-written
    scoring, where the yards are read in place of the touchdown: a play earns
    twice its yards and touchdowns are ignored, matching histories stored
    under that rule.
    """
    earned = (F.col("yards").cast("long") * 2) if as_written else play_units()
    ran = prefix_sum(plays, ["player_id"], ["play_ts", "seq"], earned, "units")
    if opening is None:
        return ran
    start = opening.select("player_id", F.col("units").alias("_opening"))
    return (ran.join(start, "player_id", "left")
            .withColumn("units", F.col("units") + F.coalesce("_opening", F.lit(0)))
            .drop("_opening"))


def last_per_key(df: DataFrame, key: Sequence[str], version: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (last write wins).

    Computed as a mergeable ``max`` over a struct, so it aggregates partially
    before the shuffle and no group is sorted whole.
    """
    names = list(dict.fromkeys(c for c in (*version, *keep) if c not in key))
    best = F.max(F.struct(*[F.col(c) for c in names])).alias("_best")
    cols = [F.col(f"_best.{c}").alias(c) for c in names]
    return df.groupBy(*key).agg(best).select(*key, *cols)


def newest_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    Each partition keeps its own best ``n`` before they are merged, so a
    group that is a large share of the table is not sorted in one task.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
