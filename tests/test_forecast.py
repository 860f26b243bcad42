"""The points forecast: never fed by later plays, and better than repeating the last hour."""

import os

from pyspark.sql import functions as F

from gridiron.plans.forecast import AS_OF, project_points
from gridiron.sources.feed import plays_from_feed, read_plays
from tests.helpers import feed_frame, message


def rows_of(frame):
    return {r["player_id"]: (r["projected_points"], r["actual_points"]) for r in frame.collect()}


def test_steady_player_keeps_the_rate_and_later_plays_change_no_forecast(spark):
    steady = [(i, message(f"2026-11-01_{4 + i // 60:02d}:{i % 60:02d}:00", "s", "Steady", "QB", 10)) for i in range(240)]
    new = [(900, message("2026-11-01_07:30:00", "n", "New", "WR", 50))]
    found = rows_of(project_points(plays_from_feed(feed_frame(spark, steady + new)), AS_OF))
    assert set(found) == {"s"}  # a player without a play so far has no forecast
    assert abs(found["s"][0] - 6.0) < 0.1 and found["s"][1] == 5.9
    earlier = rows_of(project_points(plays_from_feed(feed_frame(spark, steady[:181])), AS_OF))
    assert earlier == {"s": (found["s"][0], 0.0)}
    assert project_points(plays_from_feed(feed_frame(spark, [(1, None)])), AS_OF).count() == 0


def test_forecast_beats_repeating_the_last_hour(spark, data_root):
    plays = read_plays(spark, os.path.join(data_root, "sf0.01"))
    forecast = project_points(plays, AS_OF)
    end = F.to_timestamp(F.lit(AS_OF))
    last = (plays.where((F.col("play_ts") <= end) & (F.col("play_ts") > end - F.expr("INTERVAL 1 HOUR")))
            .groupBy("player_id").agg((F.sum(F.col("yards") + F.col("touchdown")) / 100).alias("last")))
    errors = forecast.join(last, "player_id", "left").agg(
        F.sum(F.abs(F.col("projected_points") - F.col("actual_points"))),
        F.sum(F.abs(F.coalesce("last", F.lit(0.0)) - F.col("actual_points")))).first()
    assert errors[0] < 0.9 * errors[1]
