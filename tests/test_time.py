from pyspark.sql import functions as F

from gridiron.functions.routing import position_code, routing_key
from gridiron.functions.timeutil import archive_path, epoch_seconds, parse_play_time, to_league_time


def test_league_time_and_epochs(spark):
    # UTC instants on a normal day and on both sides of the fall-back hour.
    df = spark.createDataFrame([("2016-09-11 17:00:00",), ("2016-11-06 05:30:00",), ("2016-11-06 06:30:00",)],
                               "t STRING").select(F.to_timestamp("t").alias("ts"))
    rows = df.select(to_league_time("ts").cast("string").alias("league"), archive_path("ts").alias("folder"),
                     epoch_seconds("ts").alias("e"), epoch_seconds("ts", as_written=True).alias("w")).collect()
    assert [r["league"] for r in rows] == ["2016-09-11 13:00:00", "2016-11-06 01:30:00", "2016-11-06 01:30:00"]
    assert [r["folder"] for r in rows] == ["2016/09/11/13", "2016/11/06/01", "2016/11/06/01"]
    assert [r["e"] for r in rows] == [1473613200, 1478410200, 1478413800]
    assert [r["w"] for r in rows] == [1473598800, 1478395800, 1478395800]


def test_wire_time_parsing(spark):
    texts = ["2016-09-11_17:00:00", "", "2016-09-11 17:00:00", "2016-9-11_17:00:00", "2016-09-11_17:00:60", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(parse_play_time("t").cast("string")).collect()]
    assert got == ["2016-09-11 17:00:00", None, None, None, None, None]


def test_routing(spark):
    df = spark.createDataFrame([(p,) for p in ["QB", "TE", "WR", "RB", "FB", None]], "p STRING")
    rows = df.select(routing_key("p").alias("k"), position_code("p").alias("c")).collect()
    assert [r["k"] for r in rows] == ["QA", "TE", "WR", "RB", "FB", None]
    assert [r["c"] for r in rows] == [1, 0, 2, 3, None, None]
