"""Flattening nested game documents into the play pool.

A game document holds ``periods[].pbp[].events[].statistics[]``; each
statistic credits one player. The first ``pbp`` entry of every period is a
kickoff setup entry and never counts. A statistic becomes a play when it is
a rush, a completed pass (``complete`` present and not 0) or a reception,
and has yards and a player id, name and position. Every step is a
per-document explode, so extraction runs where the documents are read, with
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOL_COLUMNS = ("player_name", "player_id", "position", "yards", "touchdown")

KEPT = "kept"
SETUP_ENTRY = "setup_entry"
OTHER_TYPE = "other_type"
INCOMPLETE_PASS = "incomplete_pass"
MISSING_FIELD = "missing_field"


def flatten_games(games: DataFrame, skip_first: bool = True, keep: tuple[str, ...] = ("game_id",)) -> DataFrame:
    """One row per non-null statistic: ``keep`` columns, ``pbp_pos`` and the
    statistic's fields. Null arrays and null elements yield no rows.
    ``skip_first`` drops pbp entry 0 of every period."""
    periods = games.select(*keep, F.explode("periods").alias("period"))
    entries = periods.select(*keep, F.posexplode("period.pbp").alias("pbp_pos", "entry"))
    if skip_first:
        entries = entries.where(F.col("pbp_pos") >= 1)
    events = entries.select(*keep, "pbp_pos", F.explode("entry.events").alias("event"))
    stats = events.select(*keep, "pbp_pos", F.explode("event.statistics").alias("s")).where(F.col("s").isNotNull())
    return stats.select(
        *keep, "pbp_pos",
        F.col("s.stat_type").alias("stat_type"), F.col("s.yards").alias("yards"),
        F.col("s.touchdown").alias("touchdown_raw"), F.col("s.complete").alias("complete"),
        F.col("s.player").isNull().alias("no_player"),
        F.col("s.player.id").alias("player_id"), F.col("s.player.name").alias("player_name"),
        F.col("s.player.position").alias("position"))


def is_rush():
    return F.col("stat_type") == F.lit("rush")


def is_completed_pass():
    return (F.col("stat_type") == F.lit("pass")) & F.coalesce(F.col("complete") != F.lit(0), F.lit(False))


def is_reception(as_written: bool = False):
    """Receptions; ``as_written`` keeps only those without a touchdown value
    (the as-written pool rule, for comparison with pools built that way)."""
    cond = F.col("stat_type") == F.lit("receive")
    return cond & F.col("touchdown_raw").isNull() if as_written else cond


def has_required_fields():
    return (F.col("yards").isNotNull() & F.col("player_id").isNotNull() & F.col("player_name").isNotNull()
            & F.col("position").isNotNull())


def passes_and_catches(games: DataFrame) -> DataFrame:
    """Every completed pass with every reception of its event, as structs ``passed`` and
    ``caught``. An event is one moment of play, so it holds few statistics."""
    entries = games.select(F.explode("periods").alias("period")).select(F.posexplode("period.pbp").alias("pbp_pos", "entry"))
    events = entries.where(F.col("pbp_pos") >= 1).select(F.explode("entry.events").alias("event"))

    def complete_record(s):
        return s["yards"].isNotNull() & s["player"]["id"].isNotNull() & s["player"]["name"].isNotNull() & s["player"]["position"].isNotNull()

    passed = F.filter("event.statistics", lambda s: (s["stat_type"] == "pass") & (s["complete"] != 0) & complete_record(s))
    caught = F.filter("event.statistics", lambda s: (s["stat_type"] == "receive") & complete_record(s))
    return events.select(F.explode(passed).alias("passed"), caught.alias("_caught")).select("passed", F.explode("_caught").alias("caught"))


def extract_plays(games: DataFrame, as_written: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The play pool: player_name, player_id, position, yards, touchdown (null as 0)."""
    stats = flatten_games(games, keep=keep or ("game_id",))
    kept = stats.where((is_rush() | is_completed_pass() | is_reception(as_written)) & has_required_fields())
    return kept.select(*keep, "stat_type", *POOL_COLUMNS[:4],
                       F.coalesce("touchdown_raw", F.lit(0)).alias("touchdown"))


def statistic_reason():
    """Why a statistic is or is not in the pool: the first reason that applies."""
    known = F.col("stat_type").isin("rush", "pass", "receive")
    return (F.when(F.col("pbp_pos") == F.lit(0), F.lit(SETUP_ENTRY))
            .when(~F.coalesce(known, F.lit(False)), F.lit(OTHER_TYPE))
            .when((F.col("stat_type") == F.lit("pass")) & ~F.coalesce(F.col("complete") != F.lit(0), F.lit(False)),
                  F.lit(INCOMPLETE_PASS))
            .when(~has_required_fields(), F.lit(MISSING_FIELD))
            .otherwise(F.lit(KEPT)))


def game_ids_of_first_week(schedules: DataFrame, week_index: int = 0) -> DataFrame:
    """schedule_id and game_id of every game with an id in the first stored
    week; a schedule without weeks gives no rows."""
    games = schedules.select("schedule_id", F.explode(F.get("weeks", week_index)["games"]).alias("g"))
    return games.select("schedule_id", F.col("g.id").alias("game_id")).where(F.col("game_id").isNotNull())


def listed_games(schedules: DataFrame) -> DataFrame:
    """schedule_id and game_id of every listed game with an id, all weeks."""
    weeks = schedules.select("schedule_id", F.explode("weeks").alias("w"))
    games = weeks.select("schedule_id", F.explode("w.games").alias("g"))
    return games.select("schedule_id", F.col("g.id").alias("game_id")).where(F.col("game_id").isNotNull())
