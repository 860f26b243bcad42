"""League insight reports: how exposed users are to each scoring player, and
players' scoring streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions.scoring import play_units, to_points
from gridiron.operators import league as lg
from gridiron.plans.common import PLAYS_CTE_SQL, ROSTERS_CTE_SQL, with_ctes
from gridiron.sources.feed import read_plays
from gridiron.sources.rosters import read_rosters

WINDOW_SECONDS = 30


def roster_exposure_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-second window and scoring name: its points and how many users
    roster exactly that name, i.e. how many leagues' totals it moves."""
    units = lg.windowed_player_units(read_plays(spark, tables_dir))
    holders = read_rosters(spark, tables_dir).groupBy("player_name").agg(F.count(F.lit(1)).alias("rostered_by"))
    out = units.join(holders, "player_name", "left")
    return out.select("window_start", "player_name", to_points("units").alias("player_points"),
                      F.coalesce("rostered_by", F.lit(0)).alias("rostered_by"))


ROSTER_EXPOSURE_BY_WINDOW_SQL = with_ctes(PLAYS_CTE_SQL, ROSTERS_CTE_SQL, body="""
, pw AS (
    SELECT time_bucket(INTERVAL 30 SECOND, play_ts) AS window_start, player_name, SUM(yards + touchdown) AS units
    FROM plays GROUP BY 1, 2
), holders AS (SELECT player_name, COUNT(*) AS n FROM roster GROUP BY 1)
SELECT pw.window_start, pw.player_name, CAST(pw.units AS DOUBLE) / 100 AS player_points,
       COALESCE(h.n, 0) AS rostered_by
FROM pw LEFT JOIN holders h ON h.player_name = pw.player_name""")


def player_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player id: the longest run of consecutive 30-second windows in
    which the player scored more than 0 points (ties to the earliest run),
    with its first window and points, and the name of the player's newest play.

    Plays first shrink to one row per (player, window); runs are found by
    the gaps-and-islands rule (window number minus its rank within the
    player), so a player's group holds at most one row per window of the
    feed's span, however many plays they have.
    """
    plays = read_plays(spark, tables_dir)
    per = plays.groupBy("player_id", F.floor(F.unix_seconds("play_ts") / WINDOW_SECONDS).alias("w")).agg(
        F.sum(play_units()).alias("units"))
    scoring = per.where(F.col("units") > 0)
    island = F.col("w") - F.row_number().over(Window.partitionBy("player_id").orderBy("w"))
    runs = scoring.withColumn("island", island).groupBy("player_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("w").alias("first_w"), F.sum("units").alias("units"))
    best = runs.groupBy("player_id").agg(
        F.max(F.struct("length", (-F.col("first_w")).alias("neg_first"), "units")).alias("b"))
    names = plays.groupBy("player_id").agg(F.max(F.struct("play_ts", "seq", "player_name")).alias("n"))
    out = best.join(names, "player_id")
    return out.select("player_id", F.col("n.player_name").alias("player_name"),
                      F.col("b.length").alias("longest_streak"),
                      F.timestamp_seconds(-F.col("b.neg_first") * WINDOW_SECONDS).alias("streak_start"),
                      to_points("b.units").alias("streak_points"))


PLAYER_STREAKS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, per AS (
    SELECT player_id, CAST(floor(epoch(play_ts) / 30) AS BIGINT) AS w, SUM(yards + touchdown) AS units
    FROM plays GROUP BY 1, 2
), runs AS (
    SELECT player_id, w - row_number() OVER (PARTITION BY player_id ORDER BY w) AS island, w, units
    FROM per WHERE units > 0
), agg AS (
    SELECT player_id, island, COUNT(*) AS length, MIN(w) AS first_w, SUM(units) AS units FROM runs GROUP BY 1, 2
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY length DESC, first_w) AS k FROM agg
    ) WHERE k = 1
), names AS (SELECT player_id, arg_max(player_name, (play_ts, seq)) AS player_name FROM plays GROUP BY 1)
SELECT b.player_id, n.player_name, b.length AS longest_streak, make_timestamp(b.first_w * 30 * 1000000) AS streak_start,
       CAST(b.units AS DOUBLE) / 100 AS streak_points
FROM best b JOIN names n ON n.player_id = b.player_id""")
