import itertools

import pytest

from gridiron.operators import lineup as lu

# Candidate table of a worked example (made up for the tests); Q0 has no price.
SCORES = [("QB", "Q0", 99), ("QB", "Q1", 90), ("QB", "Q2", 50), ("TE", "T1", 40), ("TE", "T2", 39),
          ("WR", "W1", 70), ("WR", "W2", 30), ("RB", "R1", 60), ("RB", "R2", 58)]
PRICES = [("Q1", 150), ("Q2", 100), ("T1", 100), ("T2", 60), ("W1", 100), ("W2", 90), ("R1", 100), ("R2", 60)]


def candidates(spark):
    scores = spark.createDataFrame(SCORES, "position STRING, player_name STRING, units BIGINT")
    prices = spark.createDataFrame(PRICES, "player_name STRING, price BIGINT")
    return lu.top_candidates(lu.join_prices(scores, prices))


def summary(rows):
    if not rows:
        return None
    by_pos = {r["position"]: r for r in rows}
    names = " ".join(by_pos[p]["player_name"] for p in lu.LINEUP_POSITIONS)
    return names, sum(r["price"] for r in rows), sum(r["units"] for r in rows)


@pytest.mark.parametrize("budget,greedy,best", [
    (451, ("Q1 T1 W1 R1", 450, 260), ("Q1 T1 W1 R1", 450, 260)),
    (400, ("Q2 T2 W1 R1", 360, 219), ("Q1 T2 W1 R2", 370, 257)),
    (311, ("Q2 T2 W2 R2", 310, 177), ("Q2 T2 W2 R2", 310, 177)),
    (310, None, None),
])
def test_budget_edges(spark, budget, greedy, best):
    cands = candidates(spark)
    assert summary(lu.greedy_lineup(cands, budget).collect()) == greedy
    assert summary(lu.best_lineup(cands, budget).collect()) == best


def test_greedy_steps_closed_form(spark):
    steps = lu.greedy_steps(candidates(spark)).collect()
    ranks = {}
    for r in steps:
        ranks.setdefault(r["step"], {})[r["position"]] = r["rank"]
    walk, qb, te, wr, rb = [], 0, 0, 0, 0
    for _ in range(10):
        walk.append((qb, te, wr, rb)); qb += 1
        walk.append((qb, te, wr, rb)); te += 1
        walk.append((qb, te, wr, rb)); wr += 1
        walk.append((qb, te, wr, rb)); rb += 1
    assert len(ranks) == 37
    for s in range(37):
        assert tuple(ranks[s][p] for p in lu.LINEUP_POSITIONS) == walk[s]


def brute_force(groups, budget):
    best, counts = {}, {}
    for g, cands in groups.items():
        per = [[c for c in cands if c[0] == p] for p in lu.LINEUP_POSITIONS]
        if not all(per):
            continue
        combos = [c for c in itertools.product(*per) if sum(x[3] for x in c) < budget]
        counts[g] = (len(per[0]) * len(per[1]) * len(per[2]) * len(per[3]), len(combos))
        if combos:
            best[g] = min(combos, key=lambda c: (-sum(x[2] for x in c), sum(x[3] for x in c),
                                                 tuple(x[1] for x in c)))
    return best, counts


def test_best_and_counts_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for g in range(12):
        for p in lu.LINEUP_POSITIONS:
            for i in range(rnd.randint(0 if g == 5 else 1, 6)):
                rows.append((g, p, f"{p}{rnd.randint(0, 4)}{i}", rnd.randint(-5, 40), rnd.choice([35, 60, 90, 100, 120])))
    cands = spark.createDataFrame(rows, "g INT, position STRING, player_name STRING, units BIGINT, price BIGINT")
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r[1:])
    want_best, want_counts = brute_force(groups, 300)
    got = {}
    for r in lu.best_lineup(cands, 300, by=["g"]).collect():
        got.setdefault(r["g"], {})[r["position"]] = r["player_name"]
    assert {g: tuple(v[p] for p in lu.LINEUP_POSITIONS) for g, v in got.items()} == \
        {g: tuple(x[1] for x in c) for g, c in want_best.items()}
    counts = {r["g"]: (r["combinations"], r["affordable"]) for r in lu.affordable_counts(cands, 300, by=["g"]).collect()}
    assert counts == want_counts
