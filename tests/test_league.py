import random
from collections import defaultdict
from datetime import timedelta, timezone

from pyspark.sql import functions as F

from gridiron.operators import league as lg
from gridiron.operators.history import running_units
from gridiron.operators.ranking import global_row_number
from gridiron.sources.feed import plays_from_feed
from gridiron.sources.rosters import clean_rosters
from tests.helpers import example_feed, example_rosters, utc


def test_winners_of_worked_example(spark):
    plays = plays_from_feed(example_feed(spark))
    assert plays.count() == 8  # the untimed play is left out
    winners = lg.league_winners(plays, clean_rosters(example_rosters(spark))).orderBy("window_start").collect()
    got = [(r["window_start"], r["user_id"], round(r["user_points"], 2)) for r in winners]
    assert got == [(utc("2016-09-11 17:00:00").replace(tzinfo=None), 1, 0.32),
                   (utc("2016-09-11 17:00:30").replace(tzinfo=None), 2, 0.13)]


def test_user_points_and_absent_users(spark):
    plays = plays_from_feed(example_feed(spark))
    units = lg.user_units(lg.windowed_player_units(plays), clean_rosters(example_rosters(spark))).collect()
    got = sorted((str(r["window_start"])[11:], r["user_id"], r["units"]) for r in units)
    assert got == [("17:00:00", 1, 32), ("17:00:00", 2, 17), ("17:00:30", 2, 13), ("17:00:30", 3, 13)]


def test_winner_even_when_negative(spark):
    plays = spark.createDataFrame([(1, utc("2016-09-11 17:00:00"), "r1", "Reese", "RB", -3, 0)],
                                  "seq BIGINT, play_ts TIMESTAMP, player_id STRING, player_name STRING, "
                                  "position STRING, yards INT, touchdown INT")
    rosters = spark.createDataFrame([(5, "Reese"), (9, "Reese")], "user_id BIGINT, player_name STRING")
    rows = lg.league_winners(plays, rosters).collect()
    assert [(r["user_id"], r["user_points"]) for r in rows] == [(5, -0.03)]


def test_running_points_of_worked_example(spark):
    plays = plays_from_feed(example_feed(spark))
    for as_written, expected in [
        (False, {"q1": [20, 30, 35], "w1": [20, 33], "r1": [-3], "t1": [13], "x1": [4]}),
        (True, {"q1": [40, 58, 68], "w1": [40, 66], "r1": [-6], "t1": [24], "x1": [8]}),
    ]:
        rows = running_units(plays, as_written=as_written).orderBy("seq").collect()
        got = {}
        for r in rows:
            got.setdefault(r["player_id"], []).append(r["units"])
        assert got == expected


def test_clean_rosters_keeps_names_exactly(spark):
    raw = spark.createDataFrame([(1, "Ab"), (1, "Ab"), (1, "ab"), (1, "Ab "), (2, None), (2, "Ab")],
                                "user_id BIGINT, player_name STRING")
    got = sorted(tuple(r) for r in clean_rosters(raw).collect())
    assert got == [(1, "Ab"), (1, "Ab "), (1, "ab"), (2, "Ab")]


def test_global_row_number_matches_sort(spark):
    rows = [(i, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "user_id BIGINT, units BIGINT").repartition(7)
    ranked = global_row_number(df, [F.desc("units"), F.asc("user_id")], partitions=5).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 501))
    assert [(r["user_id"], r["units"]) for r in got] == expected


def test_winners_match_plain_sums(spark):
    """Ties, users without plays beside users below 0, and picks that count for some windows only."""
    rng = random.Random(5)
    start = utc("2026-11-01 04:00:00")
    windows = [(start + timedelta(seconds=30 * i), start + timedelta(seconds=30 * i + 30)) for i in range(600)]
    players = [(*w, f"p{p}", rng.randint(-3, 2)) for w in windows for p in range(12) if rng.random() < 0.2]
    rosters = [(user, f"p{p}", *rng.choice([(None, None), (windows[99][1], None), (None, windows[300][1])]))
               for user in (-2**63, *range(1, 400)) for p in rng.sample(range(14), rng.randint(1, 5))]
    units = spark.createDataFrame(players, "window_start TIMESTAMP, window_end TIMESTAMP, player_name STRING, units BIGINT")
    held = spark.createDataFrame(rosters, "user_id BIGINT, player_name STRING, valid_from TIMESTAMP, valid_to TIMESTAMP")

    def expected(periods: bool) -> set:
        holders = defaultdict(list)
        for user, name, since, until in rosters:
            holders[name].append((user, since, until))
        sums = defaultdict(lambda: defaultdict(int))
        for _, end, name, scored in players:
            for user, since, until in holders[name]:
                if not periods or ((since is None or since <= end) and (until is None or until > end)):
                    sums[end][user] += scored
        return {(end, *min((-total, user) for user, total in users.items())) for end, users in sums.items()}

    for periods, frame in ((False, held.select("user_id", "player_name")), (True, held)):
        won = lg.pick_winners(units, frame).collect()
        assert {(r.window_end.replace(tzinfo=timezone.utc), -r.units, r.user_id) for r in won} == expected(periods)
        assert len(won) == len(expected(periods))


def test_user_windows_match_plain_sums(spark):
    rng = random.Random(8)
    start = utc("2026-11-01 04:00:00")
    windows = [start + timedelta(seconds=30 * i) for i in range(40) if i % 9]
    players = [(w, f"p{p}", rng.randint(-3, 3)) for w in windows for p in range(6) if rng.random() < 0.3]
    rosters = [(user, f"p{p}") for user in range(30) for p in rng.sample(range(8), rng.randint(1, 3))]
    found = lg.user_windows(spark.createDataFrame(players, "window_start TIMESTAMP, player_name STRING, units BIGINT"),
                            spark.createDataFrame(rosters, "user_id BIGINT, player_name STRING"), running=True).collect()
    want, so_far = set(), defaultdict(int)
    for window in windows:
        for user in range(30):
            scored = [units for w, name, units in players if w == window and (user, name) in rosters]
            so_far[user] += sum(scored)
            if scored:
                want.add((window, user, sum(scored), so_far[user]))
    assert {(r[0].replace(tzinfo=timezone.utc), *r[1:]) for r in found} == want and len(found) == len(want)
