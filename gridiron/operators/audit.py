"""Health checks of the raw feed: copies, rejects, lateness and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATE_AFTER_SECONDS = 10
GAP_SECONDS = 60


def delay_seconds(later: str = "ingest_ts", earlier: str = "play_ts"):
    """Seconds from ``earlier`` to ``later``, microseconds included."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))).cast("double") / F.lit(1_000_000.0)


def is_late(seconds: int = LATE_AFTER_SECONDS):
    """True when a play reached the feed more than ``seconds`` after it happened."""
    return (F.unix_micros("ingest_ts") - F.unix_micros("play_ts")) > F.lit(seconds * 1_000_000)


def records_once(decoded: DataFrame) -> DataFrame:
    """One row per msg_seq with the number of rows that carry it."""
    keep = [c for c in decoded.columns if c != "seq"]
    return decoded.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"),
                                      *[F.first(c).alias(c) for c in keep])


def feed_gaps(feed: DataFrame, seconds: int = GAP_SECONDS) -> DataFrame:
    """Pairs of consecutive distinct ingest times more than ``seconds`` apart.

    Times are first reduced to the earliest and latest of each ``seconds``
    wide bucket: two times in one bucket are less than ``seconds`` apart,
    so every gap runs from the end of one non-empty bucket to the start of
    the next. The bucket table grows with the feed's time span, not its
    volume.
    """
    width = seconds * 1_000_000
    buckets = (feed.select(F.unix_micros("ingest_ts").alias("us"))
               .groupBy(F.floor(F.col("us") / F.lit(width)).alias("bucket"))
               .agg(F.min("us").alias("first_us"), F.max("us").alias("last_us")))
    nxt = F.lead("first_us").over(Window.orderBy("bucket"))
    pairs = buckets.select(F.col("last_us").alias("a"), nxt.alias("b")).where(F.col("b").isNotNull())
    gaps = pairs.where((F.col("b") - F.col("a")) > F.lit(width))
    return gaps.select(F.timestamp_micros("a").alias("gap_start"), F.timestamp_micros("b").alias("gap_end"),
                       ((F.col("b") - F.col("a")).cast("double") / F.lit(1_000_000.0)).alias("seconds"))
