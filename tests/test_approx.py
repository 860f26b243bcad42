"""Approximate statistics stay within their stated tolerances of exact values."""

import math
import os
from collections import Counter, defaultdict

import pytest

from gridiron.plans import approx
from gridiron.sources.feed import read_plays


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def plays(spark, tables):
    return [r.asDict() for r in read_plays(spark, tables).select("play_ts", "player_id", "position", "yards").collect()]


def test_distinct_players_within_five_percent(spark, tables, plays):
    exact = defaultdict(set)
    for p in plays:
        ts = p["play_ts"]
        exact[ts.replace(second=ts.second - ts.second % 30, microsecond=0)].add(p["player_id"])
    got = {r["window_start"]: r["players_estimate"] for r in
           approx.approx_distinct_players_per_window(spark, tables).collect()}
    assert set(got) == set(exact)
    for window, ids in exact.items():
        assert abs(got[window] - len(ids)) <= 0.05 * len(ids)


def test_quantiles_within_one_percent_of_rank(spark, tables, plays):
    by_pos = defaultdict(list)
    for p in plays:
        by_pos[p["position"]].append(p["yards"])
    rows = {r["position"]: r for r in approx.approx_yards_quantiles(spark, tables).collect()}
    assert set(rows) == set(by_pos)
    for pos, values in by_pos.items():
        values.sort()
        n = len(values)
        assert rows[pos]["plays"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = rows[pos][col]
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = math.ceil(q * n)
            closest = min(max(target, first), last)
            assert abs(closest - target) <= 0.01 * n


def test_top_players_thresholds(spark, tables, plays):
    counts = Counter(p["player_id"] for p in plays)
    n = len(plays)
    got = {r["player_id"]: r["plays_estimate"] for r in approx.approx_top_players(spark, tables).collect()}
    for pid, c in counts.items():
        if c > 0.011 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.001 * n
