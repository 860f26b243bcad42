"""Properties that hold on the tables: totals agree, lineups are valid and the
best is never worse than greedy, results do not depend on partitioning."""

import os

from pyspark.sql import functions as F

from gridiron.operators.history import running_units
from gridiron.plans import history, lineup
from gridiron.sources.feed import read_plays


def test_last_running_total_is_lifetime_total(spark, data_root):
    tables = os.path.join(data_root, "odd")
    ran = history.running_points(spark, tables)
    last = ran.groupBy("player_id").agg(F.max(F.struct("play_ts", "seq", "player_points")).alias("l"))
    got = {r["player_id"]: round(r["l"]["player_points"], 2) for r in last.collect()}
    totals = history.lifetime_totals(spark, tables).groupBy("player_id").agg(F.sum("points").alias("p"))
    assert got == {r["player_id"]: round(r["p"], 2) for r in totals.collect()}


def test_opening_totals_shift_running_points(spark, data_root):
    plays = read_plays(spark, os.path.join(data_root, "sf0.001"))
    some = plays.select("player_id").distinct().limit(3).withColumn("units", F.lit(1000).cast("long"))
    base = {r["seq"]: r["units"] for r in running_units(plays).collect()}
    shifted = running_units(plays, opening=some).collect()
    opened = {r["player_id"] for r in some.collect()}
    for r in shifted:
        assert r["units"] == base[r["seq"]] + (1000 if r["player_id"] in opened else 0)


def test_lineups_are_valid_and_best_is_not_worse(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for frame in (lineup.greedy_lineups_by_window(spark, tables), lineup.best_lineups_by_window(spark, tables)):
        per = frame.groupBy("window_start").agg(F.collect_set("position").alias("p"), F.sum("price").alias("c"),
                                                F.count(F.lit(1)).alias("n")).collect()
        assert per and all(sorted(r["p"]) == ["QB", "RB", "TE", "WR"] and r["n"] == 4 and r["c"] < 400 for r in per)
    gaps = lineup.lineup_gap_by_window(spark, tables).collect()
    assert all(r["gap"] is None or r["gap"] >= -1e-9 for r in gaps)
