"""Forecast of the points that players will score next, to help users pick.

A player's rate is the average of all their points so far, in which a play counts
half as much for every ``half_life_hours`` of its age. A single hour of plays
varies too much to be repeated as a forecast; fading keeps the rate close to form.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.scoring import play_units, to_points
from gridiron.session import stored
from gridiron.sources.feed import read_plays

AS_OF = "2026-11-01 07:00:00"
HOUR = 3600


def project_points(plays: DataFrame, as_of: str, half_life_hours: float = 4.0) -> DataFrame:
    """player_id, projected_points and actual_points of the hour after ``as_of`` (UTC).

    One row per player with a play by then. Later plays count only in
    ``actual_points``. A feed that spans less than an hour is taken as an hour.
    """
    age = F.unix_seconds(F.to_timestamp(F.lit(as_of))) - F.unix_seconds("play_ts")
    fade = math.log(2) / (half_life_hours * HOUR)
    aged = plays.select("player_id", play_units().alias("units"), age.alias("age")).where(F.col("age") >= -HOUR)
    known = F.col("age") >= 0
    players = stored(aged.groupBy("player_id").agg(
        F.max("age").alias("oldest"),
        F.sum(F.when(known, F.col("units") * F.exp(-F.lit(fade) * F.col("age")))).alias("faded"),
        F.coalesce(F.sum(F.when(~known, F.col("units"))), F.lit(0)).alias("actual")).where("oldest >= 0"))
    span = max(HOUR, players.agg(F.max("oldest")).first()[0] or 0)
    hours = (1 - math.exp(-fade * span)) / (fade * HOUR)
    return players.select("player_id", F.round(to_points(F.col("faded") / F.lit(hours)), 4).alias("projected_points"),
                          to_points("actual").alias("actual_points"))


def project_player_points(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every player's projected points for the hour after ``as_of``, beside the true ones."""
    return project_points(read_plays(spark, tables_dir), as_of)
