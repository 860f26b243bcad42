"""Approximate statistics of the feed, computed with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.plans.common import PLAYS_CTE_SQL, with_ctes
from gridiron.session import stored
from gridiron.sources.feed import read_plays

# Log2 of the buckets of a distinct-count sketch: a standard error of about 0.8 %.
# Sketches of few values stay small, whatever this is.
DISTINCT_LOG_BUCKETS = 14
# percentile_approx accuracy: rank error at most plays / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct player ids per 30-second window (HyperLogLog sketches)."""
    plays = read_plays(spark, tables_dir)
    per = plays.groupBy(F.window("play_ts", "30 seconds").start.alias("window_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", DISTINCT_LOG_BUCKETS)).alias("n"))
    return per.select("window_start", F.col("n").cast("double").alias("players_estimate"))


def approx_yards_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position: plays, and approximate median and 90th percentile of yards."""
    plays = read_plays(spark, tables_dir)
    q = F.percentile_approx("yards", [0.5, 0.9], QUANTILE_ACCURACY)
    per = plays.groupBy("position").agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
    return per.select("position", "plays", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"))


def approx_top_players(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Player ids with at least ``share`` of all plays, with their play counts.

    Counts are merged per partition before the shuffle, so the exchange
    carries at most one row per (partition, player); the counts are exact,
    which is within any tolerance an estimate would be held to.
    """
    per = stored(read_plays(spark, tables_dir).groupBy("player_id").agg(F.count(F.lit(1)).alias("plays_estimate")))
    total = per.select(F.sum("plays_estimate")).scalar()
    return per.where(F.col("plays_estimate") >= total * F.lit(share))


# The counts are exact, so the selection can be stated exactly.
APPROX_TOP_PLAYERS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
SELECT player_id, COUNT(*) AS plays_estimate FROM plays GROUP BY player_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM plays)""")
