"""Game document queries: the play pool, its rejects, box scores, schedule
coverage and replaying the pool as a live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.messages import encode_key
from gridiron.functions.timeutil import format_play_time
from gridiron.operators import extract as ex
from gridiron.operators.sampling import resample
from gridiron.sources.documents import read_games, read_schedules
from gridiron.sources.tables import read_table

REPLAY_STAMP = "2026-11-01 05:00:00"
REPLAY_SEED = 7


def extract_play_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rush, completed pass or reception in the game documents."""
    return ex.extract_plays(read_games(spark, tables_dir)).select(*ex.POOL_COLUMNS)


def extract_play_pool_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pool under the as-written rule: receptions that carry a touchdown value are dropped,
    so pools built that way can be compared."""
    return ex.extract_plays(read_games(spark, tables_dir), as_written=True).select(*ex.POOL_COLUMNS)


_FLAT_SQL = """
WITH per AS (SELECT game_id, unnest(periods) AS period FROM game_docs),
ent AS (SELECT game_id, unnest(period.pbp) AS entry, generate_subscripts(period.pbp, 1) - 1 AS pbp_pos FROM per),
ev AS (SELECT game_id, pbp_pos, unnest(entry.events) AS event FROM ent),
st AS (SELECT game_id, pbp_pos, unnest(event.statistics) AS s FROM ev),
flat AS (
    SELECT game_id, pbp_pos, s.stat_type AS stat_type, s.yards AS yards, s.touchdown AS td, s.complete AS complete,
           s.player.id AS player_id, s.player.name AS player_name, s.player.position AS position
    FROM st WHERE s IS NOT NULL
)"""

_KEEP_SQL = """pbp_pos >= 1
  AND (stat_type = 'rush' OR (stat_type = 'pass' AND complete IS NOT NULL AND complete <> 0) OR {receive})
  AND yards IS NOT NULL AND player_id IS NOT NULL AND player_name IS NOT NULL AND position IS NOT NULL"""

EXTRACT_PLAY_POOL_SQL = _FLAT_SQL + """
SELECT player_name, player_id, position, yards, COALESCE(td, 0) AS touchdown FROM flat
WHERE """ + _KEEP_SQL.format(receive="stat_type = 'receive'")

EXTRACT_PLAY_POOL_AS_WRITTEN_SQL = _FLAT_SQL + """
SELECT player_name, player_id, position, yards, COALESCE(td, 0) AS touchdown FROM flat
WHERE """ + _KEEP_SQL.format(receive="(stat_type = 'receive' AND td IS NULL)")


def extraction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statistic in the documents, counted by the first reason it is left
    out of the pool, or ``kept``."""
    stats = ex.flatten_games(read_games(spark, tables_dir), skip_first=False)
    return stats.groupBy(ex.statistic_reason().alias("reason")).agg(F.count(F.lit(1)).alias("statistics"))


EXTRACTION_REJECTS_SQL = _FLAT_SQL + """
SELECT CASE WHEN pbp_pos = 0 THEN 'setup_entry'
            WHEN stat_type IS NULL OR stat_type NOT IN ('rush', 'pass', 'receive') THEN 'other_type'
            WHEN stat_type = 'pass' AND (complete IS NULL OR complete = 0) THEN 'incomplete_pass'
            WHEN yards IS NULL OR player_id IS NULL OR player_name IS NULL OR position IS NULL THEN 'missing_field'
            ELSE 'kept' END AS reason,
       COUNT(*) AS statistics
FROM flat GROUP BY 1"""


def game_box_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (game_id, player_id): rushing, passing and receiving yards,
    touchdowns and points. A document fetched twice counts once."""
    games = read_games(spark, tables_dir).dropDuplicates()
    plays = ex.extract_plays(games, keep=("game_id",))

    def yards_of(kind: str):
        return F.sum(F.when(F.col("stat_type") == F.lit(kind), F.col("yards")).otherwise(F.lit(0))).cast("long")

    box = plays.groupBy("game_id", "player_id").agg(
        yards_of("rush").alias("rush_yards"), yards_of("pass").alias("pass_yards"),
        yards_of("receive").alias("receive_yards"), F.sum("touchdown").cast("long").alias("touchdowns"))
    total = F.col("rush_yards") + F.col("pass_yards") + F.col("receive_yards") + F.col("touchdowns")
    return box.withColumn("points", total.cast("double") / F.lit(100))


GAME_BOX_SCORES_SQL = _FLAT_SQL.replace("FROM game_docs", "FROM (SELECT DISTINCT * FROM game_docs)") + """
SELECT game_id, player_id,
       CAST(SUM(CASE WHEN stat_type = 'rush' THEN yards ELSE 0 END) AS BIGINT) AS rush_yards,
       CAST(SUM(CASE WHEN stat_type = 'pass' THEN yards ELSE 0 END) AS BIGINT) AS pass_yards,
       CAST(SUM(CASE WHEN stat_type = 'receive' THEN yards ELSE 0 END) AS BIGINT) AS receive_yards,
       CAST(SUM(COALESCE(td, 0)) AS BIGINT) AS touchdowns,
       CAST(SUM(yards + COALESCE(td, 0)) AS DOUBLE) / 100 AS points
FROM flat WHERE """ + _KEEP_SQL.format(receive="stat_type = 'receive'") + """
GROUP BY 1, 2"""


def first_week_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game ids of the first stored week of every schedule document."""
    return ex.game_ids_of_first_week(read_schedules(spark, tables_dir))


FIRST_WEEK_GAME_IDS_SQL = """
SELECT schedule_id, g.id AS game_id FROM (SELECT schedule_id, unnest(weeks[1].games) AS g FROM schedules)
WHERE g.id IS NOT NULL"""


def schedule_game_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schedule document: listed games, how many were fetched, how many are missing."""
    schedules = read_schedules(spark, tables_dir)
    fetched_ids = read_table(spark, tables_dir, "game_docs").select("game_id").distinct() \
        .withColumn("_fetched", F.lit(1))
    listed = ex.listed_games(schedules).join(fetched_ids, "game_id", "left")
    per = listed.groupBy("schedule_id").agg(F.count(F.lit(1)).alias("listed"), F.count("_fetched").alias("fetched"))
    out = schedules.select("schedule_id").join(per, "schedule_id", "left")
    listed_n = F.coalesce("listed", F.lit(0)).cast("long")
    fetched_n = F.coalesce("fetched", F.lit(0)).cast("long")
    return out.select("schedule_id", listed_n.alias("listed"), fetched_n.alias("fetched"),
                      (listed_n - fetched_n).alias("missing"))


SCHEDULE_GAME_COVERAGE_SQL = """
WITH lg AS (
    SELECT schedule_id, g.id AS game_id
    FROM (SELECT schedule_id, unnest(w.games) AS g FROM (SELECT schedule_id, unnest(weeks) AS w FROM schedules))
    WHERE g.id IS NOT NULL
), ids AS (SELECT DISTINCT game_id FROM game_docs)
SELECT s.schedule_id, COUNT(lg.game_id) AS listed, COUNT(ids.game_id) AS fetched,
       COUNT(lg.game_id) - COUNT(ids.game_id) AS missing
FROM schedules s LEFT JOIN lg ON lg.schedule_id = s.schedule_id LEFT JOIN ids ON ids.game_id = lg.game_id
GROUP BY s.schedule_id"""


def replay_messages(pool: DataFrame, n: int, seed: int, stamp: str) -> DataFrame:
    """Draw ``n`` pool rows with replacement and encode each as a feed message
    stamped with time ``stamp``: draw, key, value."""
    drawn = resample(pool, n, seed, [F.col(c) for c in ex.POOL_COLUMNS])
    ts = F.to_timestamp(F.lit(stamp))
    value = F.to_json(F.struct(
        format_play_time(ts).alias("timestamp"), F.unix_seconds(ts).alias("epoch_timestamp"),
        F.col("player_id"), F.col("player_name"), F.col("position"), F.col("yards"), F.col("touchdown")))
    return drawn.select("draw", encode_key("position").alias("key"), value.alias("value"))


def replay_feed(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = REPLAY_SEED,
                stamp: str = REPLAY_STAMP) -> DataFrame:
    """Replay the extracted pool as ``n`` keyed JSON messages drawn at random (seeded)."""
    return replay_messages(extract_play_pool(spark, tables_dir), n, seed, stamp)
