import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from gridiron.plans import extract, feed, jobs, reports
from gridiron.plans.pricing import reprice
from gridiron.sources import sinks
from gridiron.sources.feed import read_plays
from gridiron.sources.rosters import read_prices


def test_price_files_leave_current_prices_and_rejects(spark, scratch):
    """Made-up price files, some lines deliberately faulty."""
    early, late = datetime(2026, 11, 1, 5), datetime(2026, 11, 1, 6)
    rows = [(1, early, '{"player_name": "Ann", "price": 50}'), (2, early, '{"player_name": "Bob", "price": 70}'),
            (3, late, '{"player_name": "Ann", "price": 55}'), (4, late, '{"player_name": "Ann", "price": 60}'),
            (5, late, '{"player_na'), (6, late, '{"player_name": "Cy", "price": 7.0}'), (7, late, '{"player_name": "Cy", "price": null}'),
            (8, late, None), (9, None, '{"player_name": "Dee", "price": 40}'), (10, late, '{"player_name": 3, "price": 40}')]
    spark.createDataFrame(rows, "line_id BIGINT, published_at TIMESTAMP, line STRING").write.parquet(f"{scratch}/price_files.parquet")
    for _ in range(2):  # a second run adds nothing
        periods = jobs.stored_price_files(spark, scratch, root=f"{scratch}/out")
        assert sorted(map(str, periods.collect())) == sorted(map(str, reports.load_price_files(spark, scratch).collect()))
        assert [tuple(r) for r in sinks.read_snapshot(spark, f"{scratch}/out/current").collect()] == [("Ann", 60)]
        rejects = sinks.read_log(spark, f"{scratch}/out/quarantine").select("line_id", "reason").collect()
        assert sorted(map(tuple, rejects)) == [
            (3, "listed_again"), (5, "unparsed"), (6, "bad_price"), (7, "missing_field"), (8, "unparsed"), (9, "no_file"), (10, "missing_field")]


def test_replay_is_published(spark, small_tables, scratch):
    drawn = jobs.published_replay(spark, small_tables, root=f"{scratch}/feed")
    assert sorted(map(tuple, drawn.select("key", "value").collect())) == sorted(map(tuple, spark.read.parquet(f"{scratch}/feed").collect()))
    assert sorted(map(tuple, drawn.collect())) == sorted(map(tuple, extract.replay_feed(spark, small_tables).collect()))


def test_reprice_stays_in_range_and_follows_form(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    priced = reprice(read_plays(spark, tables), read_prices(spark, tables),
                     F.lit("2026-11-01 08:00:00").cast("timestamp"))
    rows = priced.collect()
    assert all(35 <= r["new_price"] <= 200 for r in rows)
    names = [r["player_name"] for r in rows]
    assert len(names) == len(set(names))
    for r in rows:
        if r["earned_price"] is None:
            assert r["new_price"] == r["old_price"]
        elif r["old_price"] is not None:
            assert min(r["old_price"], r["earned_price"]) <= r["new_price"] <= max(r["old_price"], r["earned_price"])


def test_uploaded_rosters_replace_the_table(spark, scratch):
    """Roster lines made up for the test."""
    names = ["Ann", "ann", " Ann ", "O\"Hara\\", "Zo\u00eb", "Zoe\u0308", "two\nlines"]
    lines = [json.dumps({"user_id": i % 2, "player_name": name}) for i, name in enumerate(names)] * 2
    lines += ['{"user_id": 5}', '{"user_id": 5, "player_name": null}']
    files = os.path.join(scratch, "files")
    spark.createDataFrame([(line,) for line in lines], "value string").repartition(3).write.text(files)
    root = os.path.join(scratch, "rosters")
    sinks.write_snapshot(spark.createDataFrame([(9, "Gone")], "user_id BIGINT, player_name STRING"), root, 0)
    jobs.store_uploaded_rosters(spark, files, root)
    assert sorted(map(tuple, sinks.read_snapshot(spark, root).collect())) == sorted((i % 2, name) for i, name in enumerate(names))


def test_changed_rosters_keep_what_is_held(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    rosters, periods = os.path.join(scratch, "rosters"), os.path.join(scratch, "periods")
    jobs.store_changed_rosters(spark, tables, rosters, periods)
    held = {tuple(r) for r in spark.read.parquet(os.path.join(tables, "rosters.parquet")).select("user_id", "player_name").collect() if r[1] is not None}
    for r in spark.read.parquet(os.path.join(tables, "roster_changes.parquet")).orderBy("changed_at", "change_id").collect():
        if r["player_name"] is not None and r["action"] in ("add", "drop"):
            (held.add if r["action"] == "add" else held.discard)((r["user_id"], r["player_name"]))
    found = [tuple(r) for r in sinks.read_snapshot(spark, rosters).collect()]
    assert len(found) == len(held) and set(found) == held
