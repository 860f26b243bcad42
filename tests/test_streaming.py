"""Streams equal batch: feed files land in a folder one micro-batch each, and
every job runs twice on one checkpoint (a stop and a restart)."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from gridiron.sources import sinks
from tests.helpers import EXAMPLE_PLAYS, message, utc

FEED_ARROW = pa.schema([("msg_seq", pa.int64()), ("feed_partition", pa.int32()), ("routing_key", pa.binary()),
                        ("value", pa.string()), ("ingest_ts", pa.timestamp("us", tz="UTC"))])


def write_chunk(folder, index, rows):
    path = os.path.join(folder, f"chunk-{index:04d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=FEED_ARROW), path)
    os.utime(path, (1_700_000_000 + index * 10, 1_700_000_000 + index * 10))


def feed_chunks(spark, tables_dir, parts=6):
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(tables_dir, "play_feed.parquet")).orderBy("msg_seq").collect()]
    size = (len(rows) + parts - 1) // parts
    return [rows[i * size:(i + 1) * size] for i in range(parts)]


def example_chunks():
    ingest = utc("2016-09-11 17:05:00")
    rows = [{"msg_seq": s, "feed_partition": 0, "routing_key": b"RB", "value": message(t, i, n, p, y, d),
             "ingest_ts": ingest} for s, t, i, n, p, y, d in EXAMPLE_PLAYS if s != 9]
    late = {"msg_seq": 10, "feed_partition": 0, "routing_key": b"WR", "ingest_ts": ingest,
            "value": message("2016-09-11_17:00:05", "w1", "Wren", "WR", 99, 0)}
    return [rows[0:4], rows[4:7], rows[7:8], [late]]


@pytest.fixture(scope="module")
def small_chunks(spark, data_root):
    return feed_chunks(spark, os.path.join(data_root, "sf0.001"))


def test_unfinished_snapshot_stays_hidden(spark, scratch):
    root = os.path.join(scratch, "table")
    for version in range(6):
        sinks.write_snapshot(spark.range(version + 1), root, version, keep=2)
    assert sinks.snapshot_versions(spark, root) == [4, 5]
    os.makedirs(os.path.join(root, "version=000000000006"))  # being written
    assert sinks.read_snapshot(spark, root).count() == 6
