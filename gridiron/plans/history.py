"""Score history queries: running totals after every play, the keyed
history view, current totals, the player page, lifetime totals and the
keyed merge of new plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.scoring import play_units, to_points
from gridiron.operators import history as hs
from gridiron.operators.ranking import top_k_per_group
from gridiron.plans.common import PLAYS_CTE_SQL, with_ctes
from gridiron.session import stored
from gridiron.sources.feed import read_plays

HISTORY_COLUMNS = ("seq", "play_ts", "player_id", "player_name", "position", "yards", "touchdown")


def _running(spark: SparkSession, tables_dir: str, as_written: bool) -> DataFrame:
    # The prefix sum reads its input twice (bucket totals, then rows), so the
    # decoded plays are written once rather than decoded twice.
    ran = hs.running_units(stored(read_plays(spark, tables_dir)), as_written=as_written)
    return ran.select(*HISTORY_COLUMNS, to_points("units").alias("player_points"))


def running_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play with its player's cumulative points after it, in (play_ts, seq) order per player_id."""
    return _running(spark, tables_dir, as_written=False)


def running_points_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running points under the as-written scoring: 2 x yards per play, touchdowns ignored,
    matching score histories stored under that rule."""
    return _running(spark, tables_dir, as_written=True)


_RUNNING_SQL = """
SELECT seq, play_ts, player_id, player_name, position, yards, touchdown,
       CAST(SUM({units}) OVER (PARTITION BY player_id ORDER BY play_ts, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS player_points
FROM plays"""

RUNNING_POINTS_SQL = with_ctes(PLAYS_CTE_SQL, body=_RUNNING_SQL.format(units="yards + touchdown"))
RUNNING_POINTS_AS_WRITTEN_SQL = with_ctes(PLAYS_CTE_SQL, body=_RUNNING_SQL.format(units="2 * yards"))


def score_history_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed score history: per (player_id, play_ts) the row of the highest seq, with its running points."""
    ran = running_points(spark, tables_dir)
    keep = ("seq", "player_name", "position", "yards", "touchdown", "player_points")
    view = hs.last_per_key(ran, ["player_id", "play_ts"], ["seq"], keep)
    return view.select("player_id", "play_ts", *keep)


SCORE_HISTORY_VIEW_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, ran AS (""" + _RUNNING_SQL.format(units="yards + touchdown") + """)
SELECT player_id, play_ts, seq, player_name, position, yards, touchdown, player_points FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, play_ts ORDER BY seq DESC) AS rn FROM ran
) WHERE rn = 1""")


def current_points(spark: SparkSession, tables_dir: str,
                   requested: Sequence[str] = ("no-such-player",)) -> DataFrame:
    """Each player's total points and newest play; requested ids without plays get 0 points."""
    plays = read_plays(spark, tables_dir)
    per_player = plays.groupBy("player_id").agg(
        F.sum(play_units()).alias("units"),
        F.max(F.struct("play_ts", "seq", "player_name")).alias("_last"))
    current = per_player.select("player_id", F.col("_last.player_name").alias("player_name"), "units",
                                F.col("_last.play_ts").alias("last_play_ts"))
    if requested:
        wanted = spark.createDataFrame([(r,) for r in requested], "player_id string")
        current = current.join(wanted, "player_id", "full_outer")
    return current.select("player_id", "player_name",
                          to_points(F.coalesce("units", F.lit(0))).alias("player_points"), "last_play_ts")


CURRENT_POINTS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, per AS (
    SELECT player_id, SUM(yards + touchdown) AS units, arg_max(player_name, (play_ts, seq)) AS player_name,
           MAX(play_ts) AS last_play_ts
    FROM plays GROUP BY player_id
)
SELECT player_id, player_name, CAST(units AS DOUBLE) / 100 AS player_points, last_play_ts FROM per
UNION ALL
SELECT 'no-such-player', NULL, 0.0, NULL
WHERE 'no-such-player' NOT IN (SELECT player_id FROM per)""")


def player_history_page(spark: SparkSession, tables_dir: str, player_name: str | None = None,
                        n: int = 25) -> DataFrame:
    """One player's page: the ``n`` newest score-history rows for an exact name.

    By default the name with the most plays (ties to the smallest name).
    """
    plays = stored(read_plays(spark, tables_dir))
    if player_name is None:
        counts = plays.groupBy("player_name").agg(F.count(F.lit(1)).alias("plays"))
        most = counts.agg(F.min(F.struct((-F.col("plays")).alias("neg"), "player_name")).alias("c")).first()["c"]
        player_name = most["player_name"] if most else None
    named = F.col("player_name") == F.lit(player_name)
    # Totals are summed only for the ids that carry the name.
    own = plays.join(plays.where(named).select("player_id").distinct(), "player_id", "left_semi")
    ran = hs.running_units(own).select(*HISTORY_COLUMNS, to_points("units").alias("player_points"))
    keep = ("seq", "player_name", "position", "yards", "touchdown", "player_points")
    rows = hs.last_per_key(ran, ["player_id", "play_ts"], ["seq"], keep).where(named)
    page = hs.newest_rows(rows, [F.desc("play_ts"), F.asc("player_id")], n)
    return page.select("rank", "player_id", "player_name", "position", "player_points", "yards", "touchdown",
                       F.col("play_ts").alias("time"))


PLAYER_HISTORY_PAGE_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, ran AS (""" + _RUNNING_SQL.format(units="yards + touchdown") + """)
, view AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, play_ts ORDER BY seq DESC) AS rn FROM ran)
    WHERE rn = 1
), chosen AS (
    SELECT player_name FROM plays GROUP BY player_name ORDER BY COUNT(*) DESC, player_name LIMIT 1
), page AS (
    SELECT *, row_number() OVER (ORDER BY play_ts DESC, player_id) AS rank
    FROM view WHERE player_name = (SELECT player_name FROM chosen)
)
SELECT CAST(rank AS INTEGER) AS rank, player_id, player_name, position, player_points, yards, touchdown,
       play_ts AS time
FROM page WHERE rank <= 25""")


def lifetime_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (player_id, player_name): plays, yards, touchdowns and points over the whole feed."""
    plays = read_plays(spark, tables_dir)
    totals = plays.groupBy("player_id", "player_name").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("yards").cast("long").alias("yards"),
        F.sum("touchdown").cast("long").alias("touchdowns"))
    return totals.select("player_id", "player_name", "plays", "yards", "touchdowns",
                         to_points(F.col("yards") + F.col("touchdowns")).alias("points"))


LIFETIME_TOTALS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
SELECT player_id, player_name, COUNT(*) AS plays, CAST(SUM(yards) AS BIGINT) AS yards,
       CAST(SUM(touchdown) AS BIGINT) AS touchdowns, CAST(SUM(yards + touchdown) AS DOUBLE) / 100 AS points
FROM plays GROUP BY 1, 2""")


def position_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best names by points at each position over the whole feed, ignoring price."""
    plays = read_plays(spark, tables_dir)
    per_name = plays.groupBy("position", "player_name").agg(F.sum(play_units()).alias("units"))
    top = top_k_per_group(per_name, ["position"], [F.desc("units"), F.asc("player_name")], k)
    return top.select("position", F.col("rank").cast("int").alias("rank"), "player_name",
                      to_points("units").alias("points"))


POSITION_LEADERS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, per AS (SELECT position, player_name, SUM(yards + touchdown) AS units FROM plays GROUP BY 1, 2)
SELECT position, CAST(rank AS INTEGER) AS rank, player_name, CAST(units AS DOUBLE) / 100 AS points FROM (
    SELECT *, row_number() OVER (PARTITION BY position ORDER BY units DESC, player_name) AS rank FROM per
) WHERE rank <= 10""")


MERGE_CUTOFF = "2026-11-01 06:00:00"
LATEST_PLAY_COLUMNS = ("player_id", "seq", "play_ts", "player_name", "position", "yards", "touchdown")


def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by player_id: the play with the greatest (play_ts, seq) wins;
    new players are inserted. Merging the same updates again changes nothing."""
    rows = stored.select(*LATEST_PLAY_COLUMNS).unionByName(updates.select(*LATEST_PLAY_COLUMNS))
    return hs.last_per_key(rows, ["player_id"], ["play_ts", "seq"],
                           ["player_name", "position", "yards", "touchdown"]).select(*LATEST_PLAY_COLUMNS)


def merge_latest_plays(spark: SparkSession, tables_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """The latest-play table after merging plays from ``cutoff`` on into the
    table built from earlier plays.

    Both sides come from one pass over the plays: per player, the newest
    play before the cutoff (the stored row) and the newest after it (the
    update) are kept by one aggregation, then merged.
    """
    plays = read_plays(spark, tables_dir)
    before = F.col("play_ts") < F.to_timestamp(F.lit(cutoff))
    row = F.struct("play_ts", "seq", "player_name", "position", "yards", "touchdown")
    sides = plays.groupBy("player_id").agg(F.max(F.when(before, row)).alias("stored"),
                                           F.max(F.when(~before, row)).alias("update"))
    merged = sides.select("player_id", F.greatest("stored", "update").alias("m"))
    return merged.select("player_id", "m.seq", "m.play_ts", "m.player_name", "m.position", "m.yards", "m.touchdown")


MERGE_LATEST_PLAYS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
SELECT player_id, seq, play_ts, player_name, position, yards, touchdown FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY play_ts DESC, seq DESC) AS rn FROM plays
) WHERE rn = 1""")
