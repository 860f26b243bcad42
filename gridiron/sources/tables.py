"""Reading the input tables of a feed snapshot, one Parquet dataset per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridiron.session import prepare

TABLES = ("play_feed", "game_docs", "schedules", "rosters", "player_prices")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table. Column pruning and filters reach the Parquet scan."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
