"""Building small feed tables inside tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "msg_seq BIGINT, feed_partition INT, routing_key BINARY, value STRING, ingest_ts TIMESTAMP"


def message(ts: str, player_id: str, name: str, position: str, yards, touchdown=0, **extra) -> str:
    body = {"timestamp": ts, "epoch_timestamp": 0, "player_id": player_id, "player_name": name,
            "position": position, "yards": yards}
    if touchdown is not None:
        body["touchdown"] = touchdown
    body.update(extra)
    return json.dumps(body)


def utc(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def feed_frame(spark: SparkSession, rows: list[tuple[int, str | None]], ingest: str = "2016-09-11 17:05:00") -> DataFrame:
    """A play_feed table from (msg_seq, value) pairs."""
    data = [(seq, 0, b"RB", value, utc(ingest)) for seq, value in rows]
    return spark.createDataFrame(data, FEED_SCHEMA)


# Plays of a small worked example (made up for the tests): seq, wire time, id, name, position, yards, touchdown.
EXAMPLE_PLAYS = [
    (1, "2016-09-11_17:00:00", "q1", "Quinn", "QB", 20, 0),
    (2, "2016-09-11_17:00:00", "w1", "Wren", "WR", 20, 0),
    (3, "2016-09-11_17:00:10", "r1", "Reese", "RB", -3, 0),
    (4, "2016-09-11_17:00:29", "q1", "Quinn", "QB", 9, 1),
    (5, "2016-09-11_17:00:29", "q1", "Quinn", "QB", 5, 0),
    (6, "2016-09-11_17:00:30", "t1", "Tate", "TE", 12, 1),
    (7, "2016-09-11_17:00:45", "w1", "Wren", "WR", 13, 0),
    (8, "2016-09-11_17:01:10", "x1", "Xen", "FB", 4, 0),
    (9, "", "r1", "Reese", "RB", 50, 1),
]
EXAMPLE_ROSTERS = [(1, "Quinn"), (1, "Reese"), (2, "Wren"), (2, "Reese"), (3, "Tate"), (4, "Nobody")]


def example_feed(spark: SparkSession) -> DataFrame:
    return feed_frame(spark, [(s, message(t, i, n, p, y, d)) for s, t, i, n, p, y, d in EXAMPLE_PLAYS])


def example_rosters(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EXAMPLE_ROSTERS, "user_id BIGINT, player_name STRING")
