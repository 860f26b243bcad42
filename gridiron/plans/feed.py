"""Feed queries: decoding, quarantine, encoding, time fields, routing and
health reports over the raw play feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.messages import PLAY_COLUMNS, encode_key, encode_value
from gridiron.functions.routing import position_code, routing_key
from gridiron.functions.timeutil import archive_path, epoch_seconds, to_league_time, window_start
from gridiron.operators import audit
from gridiron.plans.common import PLAYS_CTE_SQL, with_ctes
from gridiron.sources.feed import decode_feed, read_feed, read_plays, rejects_from_feed


def decode_play_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid plays of the feed, once per record, with parsed UTC time."""
    return read_plays(spark, tables_dir).select(*PLAY_COLUMNS)


DECODE_PLAY_MESSAGES_SQL = with_ctes(PLAYS_CTE_SQL, body="""
SELECT seq, play_ts, player_id, player_name, position, yards, touchdown FROM plays""")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that is not a play, once, with the first reason it fails and its raw value."""
    return rejects_from_feed(read_feed(spark, tables_dir))


def encode_play_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays re-encoded in the sender's wire format: seq, key bytes, JSON value."""
    plays = read_plays(spark, tables_dir)
    return plays.select("seq", encode_key("position").alias("key"), encode_value().alias("value"))


def epoch_skew_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sender's integer epoch field against the play's true Unix time."""
    plays = read_plays(spark, tables_dir, extra=("epoch_sent",)).where(F.col("epoch_sent").isNotNull())
    true_epoch = F.unix_seconds("play_ts")
    return plays.select("seq", "epoch_sent", true_epoch.alias("epoch_true"),
                        (F.col("epoch_sent") - true_epoch).alias("skew_seconds"))


EPOCH_SKEW_AUDIT_SQL = with_ctes(PLAYS_CTE_SQL, body="""
SELECT seq, epoch_sent, CAST(epoch(play_ts) AS BIGINT) AS epoch_true,
       epoch_sent - CAST(epoch(play_ts) AS BIGINT) AS skew_seconds
FROM plays WHERE epoch_sent IS NOT NULL""")


def league_time_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per play: New York wall time, true and as-written Unix seconds, archive
    folder, position code and routing key."""
    plays = read_plays(spark, tables_dir)
    return plays.select(
        "seq",
        to_league_time("play_ts").alias("league_ts"),
        epoch_seconds("play_ts").alias("epoch_seconds"),
        epoch_seconds("play_ts", as_written=True).alias("epoch_as_written"),
        archive_path("play_ts").alias("archive_path"),
        position_code("position").alias("position_code"),
        routing_key("position").alias("routing_key"),
    )


LEAGUE_TIME_FIELDS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, t AS (SELECT *, CAST(timezone('America/New_York', timezone('UTC', play_ts)) AS TIMESTAMP) AS league_ts FROM plays)
SELECT seq, league_ts, CAST(epoch(play_ts) AS BIGINT) AS epoch_seconds,
       CAST(epoch(league_ts) AS BIGINT) AS epoch_as_written,
       strftime(league_ts, '%Y/%m/%d/%H') AS archive_path,
       CAST(CASE position WHEN 'TE' THEN 0 WHEN 'QB' THEN 1 WHEN 'WR' THEN 2 WHEN 'RB' THEN 3 END AS INTEGER)
           AS position_code,
       CASE WHEN position = 'QB' THEN 'QA' ELSE position END AS routing_key
FROM t""")


def routing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per (position, routing key text, feed partition), flagging keys
    that do not match the position."""
    plays = read_plays(spark, tables_dir, extra=("feed_partition", "routing_key"))
    keyed = plays.select("position", F.decode("routing_key", "UTF-8").alias("key_text"), "feed_partition")
    counts = keyed.groupBy("position", "key_text", "feed_partition").agg(F.count(F.lit(1)).alias("plays"))
    key_ok = F.coalesce((F.col("key_text") == F.col("position"))
                        | ((F.col("position") == F.lit("QB")) & (F.col("key_text") == F.lit("QA"))), F.lit(False))
    return counts.select("position", "key_text", "feed_partition", "plays", key_ok.alias("key_ok"),
                         position_code("position").alias("expected_partition"))


ROUTING_SUMMARY_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, k AS (SELECT position, decode(routing_key) AS key_text, feed_partition FROM plays)
SELECT position, key_text, feed_partition, COUNT(*) AS plays,
       COALESCE(key_text = position OR (position = 'QB' AND key_text = 'QA'), false) AS key_ok,
       CAST(CASE position WHEN 'TE' THEN 0 WHEN 'QB' THEN 1 WHEN 'WR' THEN 2 WHEN 'RB' THEN 3 END AS INTEGER)
           AS expected_partition
FROM k GROUP BY 1, 2, 3""")


def namesake_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names carried by two or more player ids: distinct ids and plays."""
    plays = read_plays(spark, tables_dir)
    per = plays.groupBy("player_name").agg(F.count_distinct("player_id").alias("ids"),
                                            F.count(F.lit(1)).alias("plays"))
    return per.where(F.col("ids") >= 2)


NAMESAKE_PLAYERS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
SELECT player_name, COUNT(DISTINCT player_id) AS ids, COUNT(*) AS plays
FROM plays GROUP BY player_name HAVING COUNT(DISTINCT player_id) >= 2""")


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of over a minute in which the feed delivered nothing."""
    return audit.feed_gaps(read_feed(spark, tables_dir))


FEED_GAPS_SQL = """
WITH t AS (SELECT DISTINCT CAST(timezone('UTC', ingest_ts) AS TIMESTAMP) AS ts FROM play_feed),
p AS (SELECT ts AS gap_start, lead(ts) OVER (ORDER BY ts) AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS seconds
FROM p WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 60000000"""


def feed_quality_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of arrival: records, redelivered copies, plays, rejects and late plays."""
    decoded = decode_feed(read_feed(spark, tables_dir), keep=("ingest_ts",)).select(
        "seq", "ingest_ts", "reason", "play_ts")
    once = audit.records_once(decoded)
    is_play = F.col("reason").isNull()
    return (once.groupBy(F.date_trunc("hour", "ingest_ts").alias("hour_start"))
            .agg(F.sum("copies").alias("records"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("copies"),
                 F.count(F.when(is_play, 1)).alias("plays"),
                 F.count(F.when(~is_play, 1)).alias("rejects"),
                 F.count(F.when(is_play & audit.is_late(), 1)).alias("late")))


FEED_QUALITY_BY_HOUR_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, rec AS (
    SELECT msg_seq, COUNT(*) AS n, any_value(CAST(timezone('UTC', ingest_ts) AS TIMESTAMP)) AS ts
    FROM play_feed GROUP BY msg_seq
)
SELECT date_trunc('hour', rec.ts) AS hour_start, SUM(n) AS records, SUM(n) - COUNT(*) AS copies,
       COUNT(p.seq) AS plays, COUNT(*) - COUNT(p.seq) AS rejects,
       COUNT(CASE WHEN epoch_us(p.ingest_ts) - epoch_us(p.play_ts) > 10000000 THEN 1 END) AS late
FROM rec LEFT JOIN plays p ON p.seq = rec.msg_seq GROUP BY 1""")


def late_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays that reached the feed more than ten seconds after they happened."""
    plays = read_plays(spark, tables_dir, extra=("ingest_ts",)).where(audit.is_late())
    return plays.select("seq", "play_ts", "ingest_ts", audit.delay_seconds().alias("delay_seconds"),
                        window_start("play_ts", 30).alias("window_start"))


LATE_PLAYS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
SELECT seq, play_ts, ingest_ts, (epoch_us(ingest_ts) - epoch_us(play_ts)) / 1000000.0 AS delay_seconds,
       time_bucket(INTERVAL 30 SECOND, play_ts) AS window_start
FROM plays WHERE epoch_us(ingest_ts) - epoch_us(play_ts) > 10000000""")


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record numbers delivered more than once, with the number of copies."""
    feed = read_feed(spark, tables_dir)
    counts = feed.groupBy("msg_seq").agg(F.count(F.lit(1)).alias("copies"), F.first("ingest_ts").alias("ingest_ts"))
    return counts.where(F.col("copies") > 1)


REDELIVERED_RECORDS_SQL = """
SELECT msg_seq, COUNT(*) AS copies, any_value(CAST(timezone('UTC', ingest_ts) AS TIMESTAMP)) AS ingest_ts
FROM play_feed GROUP BY msg_seq HAVING COUNT(*) > 1"""
