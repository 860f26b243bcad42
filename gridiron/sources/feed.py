"""The play feed: raw records, their decoding, and the clean play table.

``play_feed`` holds the records as the consumer received them: ``msg_seq``
(log position, repeated by a redelivered copy), ``feed_partition``,
``routing_key``, ``value`` (the JSON message) and ``ingest_ts``. Copies of a
record share its ``msg_seq`` and are equal in every column, so a record is
identified by ``msg_seq`` alone and never by its content.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridiron.functions.messages import PLAIN_PLAY, PLAY_COLUMNS, decoded_fields, parse_either, plain_plays
from gridiron.sources.tables import read_table


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed records, copies included, hash-partitioned on the record number.

    Dropping copies needs this shuffle in any case. Done first, it also spreads
    the costly decoding evenly, however the feed is cut into files.
    """
    return read_table(spark, tables_dir, "play_feed").repartition("msg_seq")


def _with_plain_plays(batches: Iterator[pa.RecordBatch], keep_value: bool) -> Iterator[pa.RecordBatch]:
    """Add ``_play``, the fields of plays in the senders' own form. Only other messages are needed afterwards."""
    for batch in batches:
        value = batch.column("value")
        plays = plain_plays(value)
        left = value if keep_value else pc.if_else(pc.is_null(plays), value, None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], left, plays], [*batch.schema.names, "_play"])


def decode_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every record: ``seq``, ``reason`` (null for a play) and typed fields.

    ``keep`` lists raw feed columns to carry along (for example ``value``
    for quarantine, ``ingest_ts`` for lateness). Copies are not removed.
    """
    carried = [c for c in keep if c != "value"]
    feed = feed.select(F.col("msg_seq").alias("seq"), *[F.col(c) for c in carried], "value")
    read = StructType([*feed.schema.fields, StructField("_play", StructType.fromDDL(PLAIN_PLAY))])
    rows = feed.mapInArrow(partial(_with_plain_plays, keep_value="value" in keep), read)
    # The parsed message passes through a one-element generator: each value
    # is parsed once, and filters on decoded columns stay above the parse
    # instead of being pushed down and re-running it.
    is_play = F.col("_play").isNotNull()
    parsed = F.inline(F.array(F.struct(F.col("value").alias("_value"), F.when(~is_play, parse_either("value")).alias("_msg"))))
    staged = rows.select("seq", *carried, "_play", parsed)
    fields = decoded_fields(F.col("_value"), F.col("_msg"))
    out = staged.select("seq", *carried, *([F.col("_value").alias("value")] if "value" in keep else []), *[
        F.when(is_play, F.lit(None) if name.startswith("reason") else F.col("_play")[name]).otherwise(expr).alias(name)
        for name, expr in fields.items()])
    # A second one-element generator keeps filters on the decoded columns
    # (such as "is a play") from being inlined into the projection above,
    # which would evaluate the time parsing and type checks twice.
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def once_per_record(df: DataFrame) -> DataFrame:
    """Keep one copy of each record.

    Copies of a record share its number and are equal in every column, so
    their decoded rows are equal too, and a distinct over the decoded row
    (which includes the record number) keeps exactly one per record. Unlike
    keeping the first row per number, this aggregates in a hash table
    without sorting, and it reuses the partitioning on the record number,
    which is uniformly spread, so no task gets a hot key.
    """
    return df.distinct()


def plays_from_feed(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid plays, one row per record: seq, play_ts, player_id, player_name,
    position, yards, touchdown (missing as 0), plus any ``extra`` decoded or
    raw columns (``ingest_ts``, ``epoch_sent``, ``value``...)."""
    raw_keep = tuple(c for c in extra if c in feed.columns)
    decoded = decode_feed(feed, keep=raw_keep)
    plays = decoded.where(F.col("reason").isNull()).select(*PLAY_COLUMNS, *extra)
    # Decoded plays are smaller than their messages, so they are dealt out by record only now.
    return once_per_record(plays.repartition("seq"))


def read_plays(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded, deduplicated plays of the feed stored in ``tables_dir``."""
    return plays_from_feed(read_table(spark, tables_dir, "play_feed"), extra=extra)


def rejects_from_feed(feed: DataFrame) -> DataFrame:
    """Records that are not plays, once each: seq, reason, value as stored."""
    decoded = decode_feed(feed, keep=("value",))
    return once_per_record(decoded.where(F.col("reason").isNotNull()).select("seq", "reason", "value"))
