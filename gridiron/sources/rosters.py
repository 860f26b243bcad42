"""User rosters and player prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.sources.tables import read_table


def clean_rosters(rosters: DataFrame) -> DataFrame:
    """One row per distinct (user_id, player_name); null names dropped.

    Names are kept exactly as uploaded: 'Ab', 'ab' and 'Ab ' are three players.
    The pairs are deduplicated under a partitioning by ``user_id`` (one
    shuffle either way), so per-user sums after a broadcast join with
    player scores need no further exchange. The partition count is fixed to
    the session's shuffle partitions: the table is small, but each roster
    row fans out to every window its player scored in, and that work must
    not collapse into the few partitions the table itself would fill.
    """
    partitions = int(rosters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rosters.select("user_id", "player_name")
            .where(F.col("player_name").isNotNull())
            .repartition(partitions, "user_id")
            .dropDuplicates(["user_id", "player_name"]))


def read_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster table: distinct (user_id, player_name) pairs."""
    return clean_rosters(read_table(spark, tables_dir, "rosters"))


def read_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary per player name (one row per name)."""
    return read_table(spark, tables_dir, "player_prices").select("player_name", "price")
