"""Reports over several tables, against small cases and plain Python."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from gridiron.plans import extract, lineup, reports
from gridiron.sources.feed import read_plays


def test_price_periods(spark, scratch):
    """Made-up price files: a gap, a change, a double listing and faulty lines."""
    hours = [datetime(2026, 11, 1, h) for h in range(5, 9)]
    line = lambda name, price: json.dumps({"player_name": name, "price": price})
    rows = [(1, hours[0], line("Ann", 50)), (2, hours[0], line("Ann", 60)), (3, hours[1], line("Ann", 60)), (4, hours[2], '{"player_na'),
            (5, hours[3], line("Ann", 60)), (6, hours[3], line("Bob", 7.0)), (7, hours[3], line("Zoë", 40)), (8, hours[3], None)]
    spark.createDataFrame(rows, "line_id BIGINT, published_at TIMESTAMP, line STRING").write.parquet(f"{scratch}/price_files.parquet")
    found = reports.load_price_files(spark, scratch).select(
        "player_name", "price", F.hour("valid_from").alias("a"), F.hour("valid_to").alias("b")).collect()
    first = F.hour(F.lit(hours[0]))
    shift = spark.range(1).select(first).first()[0] - 5
    assert sorted((r[0], r[1], r[2] - shift, r[3] and r[3] - shift) for r in found) == [("Ann", 60, 5, 7), ("Ann", 60, 8, None), ("Zoë", 40, 8, None)]


def test_record_and_live_form_cover_both_pools(spark, data_root):
    tables = os.path.join(data_root, "odd")
    total = reports.player_live_vs_history(spark, tables).agg(F.sum("live_plays"), F.sum("history_plays")).first()
    assert total[0] == read_plays(spark, tables).count() and 0 < total[1] <= extract.extract_play_pool(spark, tables).count()
    assert spark.table("all_plays").count() == total[0] + total[1]


def test_weekly_winners_and_backtest_have_one_row_each(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    weeks = reports.weekly_league_winners(spark, tables)
    assert weeks.count() == weeks.select("schedule_id", "week").distinct().count() > 0
    tested = {r["window_start"]: r for r in reports.lineup_backtest(spark, tables).collect()}
    greedy = lineup.greedy_lineups_by_window(spark, tables).groupBy("window_start").agg(F.sum("player_points").alias("p")).collect()
    assert {r["window_start"]: round(r["p"], 2) for r in greedy} == {k: round(r["lineup_points"], 2) for k, r in tested.items()}
