import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridiron.functions.messages import PLAIN_MESSAGE, PLAIN_PLAY, decoded_fields, encode_value, plain_plays
from gridiron.sources.feed import decode_feed, plays_from_feed, read_plays, rejects_from_feed
from tests.helpers import feed_frame, message

# A valid message with non-ASCII letters, made up for the test.
GOOD = message("2026-11-01_05:00:00", "p1", "Zoë Ñandú", "QB", 7, 1)


def reasons(spark, values):
    feed = feed_frame(spark, list(enumerate(values)))
    rows = decode_feed(feed).select("seq", "reason").collect()
    return [r["reason"] for r in sorted(rows, key=lambda r: r["seq"])]


def test_reasons_in_order(spark):
    # Each value is made up for the test to hit one rejection rule.
    values = [
        GOOD,
        None,
        "",
        "null",
        "ERROR: upstream timeout while reading play",
        GOOD[:40],
        "[1, 2]",
        message("2026-11-01_05:00:00", "p1", None, "QB", 7),
        message("2026-11-01_05:00:00", 5, "Name", "QB", 7),
        json.dumps({"timestamp": "2026-11-01_05:00:00", "player_id": "p1", "player_name": "n", "position": "QB"}),
        message("2026-11-01_05:00:00", "p1", "Name", "QB", 7.0),
        GOOD.replace('"yards": 7', '"yards": NaN'),
        message("2026-11-01_05:00:00", "p1", "Name", "QB", "7"),
        message("", "p1", "Name", "QB", 7),
        message("2026-11-01 05:00:00", "p1", "Name", "QB", 7),
        message("2026-11-1_5:00:00", "p1", "Name", "QB", 7),
        message("2026-13-01_05:00:00", "p1", "Name", "QB", 7),
        message("2026-11-01_05:00:00", "p1", "Name", "QB", 7, None),
        message("2026-11-01_05:00:00", "p1", "Name", "QB", -3, touchdown=None, producer="replay-2"),
        message("", "p1", None, "QB", 7.0),
        GOOD + " trailing text",
        GOOD + " \n",
    ]
    assert reasons(spark, values) == [
        None, "unparsed", "unparsed", "unparsed", "unparsed", "unparsed", "unparsed",
        "missing_field", "missing_field", "missing_field", "bad_yards", "bad_yards", "bad_yards",
        "bad_time", "bad_time", "bad_time", "bad_time", None, None, "missing_field", "unparsed", None,
    ]


def test_decoded_fields_kept_as_stored(spark):
    values = [GOOD, message("2026-11-01_05:00:01", " p2", "ab ", "wr", -4, None)]
    plays = plays_from_feed(feed_frame(spark, list(enumerate(values)))).orderBy("seq").collect()
    assert plays[0]["player_name"] == "Zoë Ñandú" and plays[0]["touchdown"] == 1 and plays[0]["yards"] == 7
    assert (plays[1]["player_id"], plays[1]["player_name"], plays[1]["position"]) == (" p2", "ab ", "wr")
    assert plays[1]["touchdown"] == 0 and plays[1]["yards"] == -4


def test_copies_count_once(spark):
    feed = feed_frame(spark, [(1, GOOD), (1, GOOD), (2, "junk"), (2, "junk")])
    assert plays_from_feed(feed).count() == 1
    assert rejects_from_feed(feed).count() == 1


names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=12)


@settings(max_examples=25, deadline=None)
@given(name=names, pid=names, yards=st.integers(-99, 200), td=st.integers(0, 1),
       second=st.integers(0, 86399))
def test_encode_then_decode_round_trip(spark, name, pid, yards, td, second):
    row = [(1, second, pid, name, "QB", yards, td)]
    plays = spark.createDataFrame(row, "seq BIGINT, s INT, player_id STRING, player_name STRING, position STRING, "
                                       "yards INT, touchdown INT") \
        .withColumn("play_ts", F.timestamp_seconds(F.col("s") + F.lit(1793491200)))
    encoded = plays.select(F.col("seq").alias("msg_seq"), F.lit(0).alias("feed_partition"),
                           F.lit(None).cast("binary").alias("routing_key"), encode_value().alias("value"),
                           F.col("play_ts").alias("ingest_ts"))
    back = plays_from_feed(encoded).collect()
    assert len(back) == 1
    got = back[0]
    assert (got["player_id"], got["player_name"], got["yards"], got["touchdown"]) == (pid, name, yards, td)
    assert got["play_ts"] == plays.first()["play_ts"]


def test_value_must_be_one_object_and_nothing_else(spark):
    good = message("2016-09-11_17:00:05", "p1", "A}{ b", "QB", 2147483647, 1)
    faulty = [f"{good} {good}", f"{good},{good}", f"{good}}}", f"{good}]}}", good.replace('"', "'")]
    assert reasons(spark, [good, f" {good}\n", *faulty]) == [None, None] + ["unparsed"] * 5


def test_plain_messages_decode_like_any_other(spark):
    """Made-up messages: the same fields in another order are read the general way."""
    texts = ["Ann", "", "Zo\\u00eb \\\"Z\\\"", "\\ud83c\\udfc8", "\\u00eb" * 30]
    fields = [["2026-11-01_04:00:00", "7", name, name, "QB", yards, touchdown] for name in texts for yards in ("0", "-12", "999999999", "1000000000000")
              for touchdown in ("1", None)] + [["2026-13-01_04:00:00", "7", "a", "Ann", "QB", "1", "0"]]
    names = ["timestamp", "epoch_timestamp", "player_id", "player_name", "position", "yards", "touchdown"]
    quoted = {"timestamp", "player_id", "player_name", "position"}
    rows = []
    for values in fields:
        parts = [f'"{name}": "{value}"' if name in quoted else f'"{name}": {value}' for name, value in zip(names, values) if value is not None]
        rows.append(("{" + ", ".join(parts) + "}", "{" + ", ".join(reversed(parts)) + "}"))
    frame = spark.createDataFrame(rows, "plain STRING, other STRING")
    assert frame.where(F.col("plain").rlike(PLAIN_MESSAGE)).count() == 25
    assert frame.where(F.col("other").rlike(PLAIN_MESSAGE)).count() == 0
    plain, other = ([tuple(r) for r in frame.select(*[c.alias(n) for n, c in decoded_fields(name).items()]).collect()] for name in ("plain", "other"))
    assert plain == other


def test_whole_columns_of_plain_plays_decode_like_single_messages(spark):
    """Made-up messages: those in the senders' own form are read as a column, with the result of the general way."""
    good = message("2026-11-01_05:00:00", "p1", "Zoë", "QB", 7, 1, producer="replay-2")
    other = [good.replace("11-01", "02-30"), good.replace("Zo", "\\q"), good.replace("Zo", "\\ud83c"), good.replace(": 7", ": 7.0"), good + "}", None, ""]
    values = [good, good.replace("Zo", "\\ud83c\\udfc8"), good.replace("11-01", "02-28"), *other]
    plays = plain_plays(pa.array(values))
    assert [play.is_valid for play in plays] == [True] * 3 + [False] * len(other)
    columns = [column.split()[0] for column in PLAIN_PLAY.split(", ")]
    frame = spark.createDataFrame([(value,) for value in values[:3]], "value STRING").coalesce(1)
    general = frame.select(*[decoded_fields()[name].alias(name) for name in columns]).toArrow().to_pylist()
    assert plays[:3].to_pylist() == general


def test_plays_are_dealt_out_after_decoding(spark, data_root):
    """Whole messages are several times larger than the plays in them."""
    plan = read_plays(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("MapInArrow", 1)
    assert "Repartition" in above and "Repartition" not in below
