"""The feed decoder against a plain-Python reading of the same rules, record
by record, and the encoder's round trip over a whole table."""

import json
import os
import re
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridiron.plans import feed as feed_plans
from gridiron.sources.feed import plays_from_feed

TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}")


def classify(value):
    """First reason a message is not a play, or None for a play."""
    if value is None or value == "":
        return "unparsed"
    try:
        msg = json.loads(value)
    except ValueError:
        return "unparsed"
    if not isinstance(msg, dict):
        return "unparsed"
    for key in ("player_id", "player_name", "position", "timestamp"):
        if not isinstance(msg.get(key), str):
            return "missing_field"
    if msg.get("yards") is None:
        return "missing_field"
    yards = msg["yards"]
    if isinstance(yards, bool) or not isinstance(yards, int) or not -2**31 <= yards < 2**31:
        return "bad_yards"
    stamp = msg["timestamp"]
    if not TIME.fullmatch(stamp):
        return "bad_time"
    try:
        datetime.strptime(stamp, "%Y-%m-%d_%H:%M:%S")
    except ValueError:
        return "bad_time"
    return None


def test_reasons_match_brute_force(spark, data_root):
    tables = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(tables, "play_feed.parquet"), columns=["msg_seq", "value"]).to_pylist()
    want = {}
    for row in table:
        want[row["msg_seq"]] = classify(row["value"])
    bad = {r["seq"]: r["reason"] for r in feed_plans.quarantine_bad_messages(spark, tables).collect()}
    good = {r["seq"] for r in feed_plans.decode_play_messages(spark, tables).select("seq").collect()}
    assert not (set(bad) & good)
    got = {**bad, **{seq: None for seq in good}}
    assert got == want


def test_encode_round_trip_over_table(spark, data_root):
    tables = os.path.join(data_root, "odd")
    plays = feed_plans.decode_play_messages(spark, tables)
    encoded = feed_plans.encode_play_messages(spark, tables)
    as_feed = encoded.select(F.col("seq").alias("msg_seq"), F.lit(0).alias("feed_partition"),
                             F.col("key").alias("routing_key"), "value",
                             F.current_timestamp().alias("ingest_ts"))
    back = plays_from_feed(as_feed)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in plays.collect())
    keys = {(r["position"], bytes(r["key"])) for r in plays.join(encoded, "seq").select("position", "key").collect()}
    assert all(key == (b"QA" if pos == "QB" else pos.encode()) for pos, key in keys)
