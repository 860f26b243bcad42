"""Jobs that store results: each computes a query and writes it where the
serving side reads it. Tables replaced as a whole are versioned snapshots
(see :mod:`gridiron.sources.sinks`), so readers never see them empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators import league as lg
from gridiron.operators.rosters import roster_periods
from gridiron.plans import archive, extract, feed, history, league, lineup, reports
from gridiron.plans.history import merge_latest
from gridiron.session import folder_exists, folder_names, state_path, stored
from gridiron.sources import sinks
from gridiron.sources.archive import read_archive
from gridiron.sources.documents import read_json_lines, read_play_pool, write_play_pool
from gridiron.sources.feed import read_plays
from gridiron.sources.rosters import clean_rosters
from gridiron.sources.slices import change_slices, hash_slice, read_slices
from gridiron.sources.tables import read_table

WINNER_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, user_id BIGINT, user_points DOUBLE, batch_id BIGINT"
HISTORY_SCHEMA = ("seq BIGINT, play_ts TIMESTAMP, player_id STRING, player_name STRING, position STRING, yards INT, "
                  "touchdown INT, player_points DOUBLE, batch_id BIGINT")
REJECT_SCHEMA = "seq BIGINT, reason STRING, value STRING, batch_id BIGINT"
PERIOD_SCHEMA = "user_id BIGINT, player_name STRING, valid_from TIMESTAMP, valid_to TIMESTAMP"
PRICE_SCHEMA = "player_name STRING, price BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP"
LATEST_PLAY_SCHEMA = ("player_id STRING, seq BIGINT, play_ts TIMESTAMP, player_name STRING, position STRING, "
                      "yards INT, touchdown INT")


def _next_version(spark: SparkSession, root: str) -> int:
    versions = sinks.snapshot_versions(spark, root)
    return (versions[-1] + 1) if versions else 0


def next_run(spark: SparkSession, root: str) -> int:
    """The number that adds a run to the log below ``root`` without replacing an earlier one."""
    names = folder_names(spark, root) if folder_exists(spark, root) else []
    return max((int(name.split("=")[1]) + 1 for name in names if name.startswith("batch_id=")), default=0)


def store_rosters(spark: SparkSession, tables_dir: str, root: str) -> int:
    """Replace the stored roster table as a whole (duplicate pairs dropped on load)."""
    version = _next_version(spark, root)
    sinks.write_snapshot(league.load_rosters(spark, tables_dir), root, version)
    return version


def store_uploaded_rosters(spark: SparkSession, path: str, root: str) -> int:
    """Replace the stored roster table with the JSON-lines files that users uploaded to ``path``."""
    uploaded = read_json_lines(spark, path, "user_id BIGINT, player_name STRING")
    version = _next_version(spark, root)
    sinks.write_snapshot(clean_rosters(uploaded), root, version)
    return version


def store_changed_rosters(spark: SparkSession, tables_dir: str, rosters_root: str, periods_root: str) -> None:
    """Apply users' adds and drops: store who had which player from when to when,
    and replace the roster table with the picks that are still held."""
    periods = roster_periods(read_table(spark, tables_dir, "rosters"), read_table(spark, tables_dir, "roster_changes"))
    sinks.write_snapshot(periods, periods_root, _next_version(spark, periods_root))
    held = sinks.read_snapshot(spark, periods_root, PERIOD_SCHEMA).where("valid_to IS NULL")
    sinks.write_snapshot(held.select("user_id", "player_name"), rosters_root, _next_version(spark, rosters_root))


def store_league_winners(spark: SparkSession, tables_dir: str, history_root: str, current_root: str,
                         run: int) -> None:
    """Log every window's winner in the winner history and replace the
    current-winner snapshot with the latest window's winner. Logs are kept by
    ``run``: repeating a run rewrites its own rows and adds none."""
    winners = league.league_winners(spark, tables_dir).persist()
    sinks.append_batch(winners, history_root, run)
    if not winners.isEmpty():
        sinks.write_snapshot(lg.current_winner(winners), current_root, _next_version(spark, current_root))
    winners.unpersist()


def store_running_points(spark: SparkSession, tables_dir: str, history_root: str, run: int) -> None:
    """Append every play with its running total to the score history log,
    laid out newest first within each file for fast page reads."""
    rows = history.running_points(spark, tables_dir).sortWithinPartitions("player_name", F.desc("play_ts"))
    sinks.append_batch(rows, history_root, run)


def store_quarantine(spark: SparkSession, tables_dir: str, root: str, run: int) -> None:
    """Write every record that is not a play, with its reason, to the quarantine table."""
    sinks.append_batch(feed.quarantine_bad_messages(spark, tables_dir), root, run)


def store_price_files(spark: SparkSession, tables_dir: str, history_root: str, current_root: str,
                      quarantine_root: str, run: int) -> None:
    """Replace the price history, and the current price table with the latest
    file's prices; write lines that set no price to the quarantine table.
    Without any file, the current prices stay."""
    sinks.append_batch(reports.price_line_rejects(spark, tables_dir), quarantine_root, run)
    sinks.write_snapshot(reports.load_price_files(spark, tables_dir), history_root, _next_version(spark, history_root))
    if not read_table(spark, tables_dir, "price_files").where("published_at IS NOT NULL").isEmpty():
        # Only prices of the latest file have no end yet.
        latest = sinks.read_snapshot(spark, history_root, PRICE_SCHEMA).where("valid_to IS NULL")
        sinks.write_snapshot(latest.select("player_name", "price"), current_root, _next_version(spark, current_root))


def store_play_pool(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the extracted play pool as headed CSV."""
    write_play_pool(extract.extract_play_pool(spark, tables_dir), path)


def store_lineup(spark: SparkSession, archive_root: str, prices_dir: str, as_of: str, root: str,
                 best: bool = False) -> int:
    """Pick the lineup from the archive folders the look-back touches and
    replace the stored lineup table with it."""
    picked = archive.lineup_from_archive(spark, archive_root, prices_dir, as_of, best=best)
    version = _next_version(spark, root)
    sinks.write_snapshot(picked.withColumn("as_of", F.to_timestamp(F.lit(as_of))), root, version)
    return version


def upsert_latest_plays(spark: SparkSession, root: str, updates: DataFrame) -> int:
    """Merge ``updates`` (plays) into the stored latest-play table keyed by
    player_id, rewriting only the slices that hold their players. Merging the
    same updates again changes nothing."""

    def merge(rows: DataFrame, latest: DataFrame) -> DataFrame:
        return merge_latest(rows, latest).withColumn("slice", hash_slice("player_id"))

    version = _next_version(spark, root)
    latest = stored(merge_latest(spark.createDataFrame([], LATEST_PLAY_SCHEMA), updates))
    change_slices(latest.withColumn("slice", hash_slice("player_id")), root, LATEST_PLAY_SCHEMA, version, merge)
    return version


def read_latest_plays(spark: SparkSession, root: str) -> DataFrame:
    """The stored latest play of every player."""
    return read_slices(spark, root, LATEST_PLAY_SCHEMA).drop("slice")


def store_latest_plays(spark: SparkSession, tables_dir: str, root: str, cutoff: str = history.MERGE_CUTOFF) -> int:
    """Keep the latest play per player: plays before ``cutoff`` seed the
    table, then later plays are merged into it in place."""
    plays = read_plays(spark, tables_dir)
    boundary = F.to_timestamp(F.lit(cutoff))
    if not sinks.snapshot_versions(spark, root):
        upsert_latest_plays(spark, root, plays.where(F.col("play_ts") < boundary))
    return upsert_latest_plays(spark, root, plays.where(F.col("play_ts") >= boundary))


def publish_replay(spark: SparkSession, tables_dir: str, target: str, n: int = 1000, seed: int = extract.REPLAY_SEED,
                   stamp: str = extract.REPLAY_STAMP, fmt: str = "parquet", **options: str) -> DataFrame:
    """Draw ``n`` plays from the pool, publish them as feed messages and return these with their draws."""
    messages = stored(extract.replay_feed(spark, tables_dir, n, seed, stamp))
    sinks.publish_messages(messages, target, fmt, **options)
    return messages


# Each query below runs its storing job and returns the stored rows. ``root`` is
# where the result is kept; without it, a new folder below the checkpoint root. Of a
# log, the rows of this run are returned.

def _results(spark: SparkSession, root: str | None) -> str:
    return root or state_path(spark, "results", uuid.uuid4().hex)


def stored_rosters(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The roster table, replaced as a whole."""
    root = _results(spark, root)
    store_rosters(spark, tables_dir, root)
    return sinks.read_snapshot(spark, root)


def stored_roster_periods(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Who had which player from when to when, as stored along with the current rosters."""
    root = _results(spark, root)
    store_changed_rosters(spark, tables_dir, f"{root}/rosters", f"{root}/periods")
    return sinks.read_snapshot(spark, f"{root}/periods", PERIOD_SCHEMA)


def stored_league_winners(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every window's winner, from the winner history."""
    root = _results(spark, root)
    run = next_run(spark, f"{root}/history")
    store_league_winners(spark, tables_dir, f"{root}/history", f"{root}/current", run)
    return sinks.read_log(spark, f"{root}/history", WINNER_SCHEMA).where(F.col("batch_id") == run).drop("batch_id")


def stored_running_points(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every play with its player's total after it, from the score history."""
    root = _results(spark, root)
    run = next_run(spark, root)
    store_running_points(spark, tables_dir, root, run)
    return sinks.read_log(spark, root, HISTORY_SCHEMA).where(F.col("batch_id") == run).drop("batch_id")


def stored_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Records that are not plays, from the quarantine table."""
    root = _results(spark, root)
    run = next_run(spark, root)
    store_quarantine(spark, tables_dir, root, run)
    return sinks.read_log(spark, root, REJECT_SCHEMA).where(F.col("batch_id") == run).drop("batch_id")


def stored_price_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What each player cost, and from when to when, from the stored price history."""
    root = _results(spark, root)
    # Every run reads all files again, so its rejects replace those of the run before.
    store_price_files(spark, tables_dir, f"{root}/history", f"{root}/current", f"{root}/quarantine", run=0)
    return sinks.read_snapshot(spark, f"{root}/history", PRICE_SCHEMA)


def published_replay(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Plays drawn from the pool, as published to a folder."""
    return publish_replay(spark, tables_dir, _results(spark, root))


def stored_latest_plays(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The latest play per player, from the table that later plays were merged into."""
    root = _results(spark, root)
    store_latest_plays(spark, tables_dir, root)
    return read_latest_plays(spark, root)


def stored_play_pool(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The play pool, from its CSV file."""
    root = _results(spark, root)
    store_play_pool(spark, tables_dir, root)
    return read_play_pool(spark, root)


def stored_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every play with its folder, from the archive."""
    return read_archive(spark, archive.build_archive(spark, tables_dir, _results(spark, root)))


def stored_lineup(spark: SparkSession, tables_dir: str, as_of: str = lineup.AS_OF, root: str | None = None) -> DataFrame:
    """The greedy lineup at ``as_of``, picked from the archive folders it needs."""
    root = _results(spark, root)
    store_lineup(spark, archive.build_archive(spark, tables_dir, f"{root}/archive"), tables_dir, as_of, f"{root}/lineup")
    return sinks.read_snapshot(spark, f"{root}/lineup").drop("as_of")
