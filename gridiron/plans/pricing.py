"""The price job: next salaries from recent performance.

Each priced player's salary moves halfway toward the salary their recent
form earns: within a position, the player's points over the look-back are
ranked, and the rank maps linearly onto the salary range (the best player
of a position earns the top salary, the worst the bottom one). Players who
did not play in the look-back keep their price; unpriced players who played
at a priced position get the salary their form earns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions.scoring import to_points
from gridiron.operators import lineup as lu
from gridiron.session import stored
from gridiron.sources.feed import read_plays
from gridiron.sources.rosters import read_prices

MIN_PRICE = 35
MAX_PRICE = 200
LOOKBACK_SECONDS = 3600
WEIGHT = 0.5


def reprice(plays: DataFrame, prices: DataFrame, as_of, lookback_seconds: int = LOOKBACK_SECONDS,
            min_price: int = MIN_PRICE, max_price: int = MAX_PRICE, weight: float = WEIGHT) -> DataFrame:
    """player_name, position, old_price, recent_points, earned_price, new_price."""
    recent = lu.recent_plays(plays, as_of, lookback_seconds)
    scores = lu.position_units(recent)
    # A name seen at several positions is priced at the one it played most.
    per_name = scores.groupBy("player_name").agg(
        F.max(F.struct("plays", "units", "position")).alias("b"))
    form = per_name.select("player_name", F.col("b.position").alias("position"), F.col("b.units").alias("units"))
    # Counted from the top, so that the best player, even an only one, earns the highest salary.
    rank = 1 - F.percent_rank().over(Window.partitionBy("position").orderBy(F.desc("units")))
    earned = stored(form.withColumn(
        "earned_price", F.round(F.lit(min_price) + rank * F.lit(max_price - min_price)).cast("long")))
    joined = prices.join(earned, "player_name", "full_outer")
    priced_positions = prices.join(earned, "player_name").select("position").distinct()
    joined = joined.join(F.broadcast(priced_positions.withColumn("_priced", F.lit(True))), "position", "left")
    keep = F.col("price").isNotNull() | F.coalesce("_priced", F.lit(False))
    new_price = F.when(F.col("earned_price").isNull(), F.col("price")) \
        .when(F.col("price").isNull(), F.col("earned_price")) \
        .otherwise(F.round(F.col("price") * F.lit(1 - weight) + F.col("earned_price") * F.lit(weight)).cast("long"))
    return joined.where(keep).select(
        "player_name", "position", F.col("price").alias("old_price"),
        to_points(F.coalesce("units", F.lit(0))).alias("recent_points"), "earned_price",
        F.greatest(F.lit(min_price), F.least(F.lit(max_price), new_price)).cast("long").alias("new_price"))


def reprice_players(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                    lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Next salaries at ``as_of`` (default: the feed's latest play time)."""
    plays = read_plays(spark, tables_dir)
    if as_of is None:
        latest = plays.agg(F.max("play_ts")).first()[0]
        when = F.lit(latest).cast("timestamp") if latest is not None else F.current_timestamp()
    else:
        when = F.to_timestamp(F.lit(as_of))
    return reprice(plays, read_prices(spark, tables_dir), when, lookback_seconds)
