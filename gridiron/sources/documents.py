"""Game and schedule documents, and the flat play pool file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.sources.tables import read_table

# Nested schema of one game document, as the extraction reads it.
GAME_SCHEMA = (
    "game_id STRING, home STRING, away STRING, scheduled TIMESTAMP, "
    "periods ARRAY<STRUCT<number: INT, pbp: ARRAY<STRUCT<events: ARRAY<STRUCT<statistics: ARRAY<STRUCT<"
    "stat_type: STRING, yards: INT, touchdown: INT, complete: INT, "
    "player: STRUCT<id: STRING, name: STRING, position: STRING>>>>>>>>>"
)
SCHEDULE_SCHEMA = (
    "schedule_id BIGINT, season INT, season_type STRING, "
    "weeks ARRAY<STRUCT<sequence: INT, games: ARRAY<STRUCT<id: STRING, scheduled: TIMESTAMP, "
    "home: STRING, away: STRING, status: STRING>>>>"
)
POOL_SCHEMA = "player_name STRING, player_id STRING, position STRING, yards INT, touchdown INT"
# CSV options matching a common writer's quoting: quote with ", double an embedded quote.
# Names keep their outer spaces and may hold line breaks.
POOL_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game documents from the table folder, with the explicit nested schema."""
    return read_table(spark, tables_dir, "game_docs").select("game_id", "home", "away", "scheduled", "periods")


def read_game_files(spark: SparkSession, path: str) -> DataFrame:
    """Game documents stored one JSON document per file (``path`` may be a glob)."""
    return spark.read.schema(GAME_SCHEMA).option("multiLine", "true").json(path)


def read_schedule_files(spark: SparkSession, path: str) -> DataFrame:
    """Schedule documents stored one JSON document per file."""
    return spark.read.schema(SCHEDULE_SCHEMA).option("multiLine", "true").json(path)


def read_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "schedules")


def write_play_pool(pool: DataFrame, path: str) -> None:
    """Write the pool as headed CSV, five columns and no index column."""
    pool.select("player_name", "player_id", "position", "yards", "touchdown").write.mode("overwrite") \
        .options(**POOL_CSV_OPTIONS).csv(path)


def read_play_pool(spark: SparkSession, path: str) -> DataFrame:
    """Read a pool written by :func:`write_play_pool`."""
    return spark.read.schema(POOL_SCHEMA).options(**POOL_CSV_OPTIONS).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rosters, prices or plays stored as JSON lines, read with an explicit schema."""
    return spark.read.schema(schema).json(path)


def combine_plays(*pools: DataFrame) -> DataFrame:
    """Concatenate play pools, keeping duplicates (UNION ALL by column name)."""
    out = pools[0]
    for pool in pools[1:]:
        out = out.unionByName(pool)
    return out
