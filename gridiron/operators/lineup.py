"""Budget lineups: one QB, TE, WR and RB whose prices sum strictly below a budget.

Players are scored over a look-back (or per five-minute window), joined to
prices by exact name, and cut to the ``k`` best per position. Two pickers:

* the greedy walk, which starts from the best player at each position and,
  while unaffordable, moves one rank down at QB, TE, WR and RB in turn. Its
  ranks at step ``s`` have a closed form (QB (s+3) div 4, TE (s+2) div 4,
  WR (s+1) div 4, RB s div 4), so all steps are tested at once with a join;
* the best lineup, found exactly by a dynamic program over the total price:
  for every reachable price below the budget only the best partial lineup
  is kept, so work per group is bounded by budget x k, never k^4.

Everything is grouped by ``by`` (for example the window start), so one job
picks a lineup for every group. Each picker reads the candidate table (at most
4 k rows per group) several times, so callers store it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions.scoring import play_units
from gridiron.operators.ranking import top_k_per_group

LINEUP_POSITIONS = ("QB", "TE", "WR", "RB")
BUDGET = 400
TOP_K = 10
LOOKBACK_SECONDS = 300
# Offsets of the greedy walk: at step s the rank at each position is (s + offset) div 4.
GREEDY_OFFSETS = {"QB": 3, "TE": 2, "WR": 1, "RB": 0}


def recent_plays(plays: DataFrame, as_of: Column, seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Plays with ``as_of - seconds < play_ts <= as_of``."""
    start = as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    return plays.where((F.col("play_ts") > start) & (F.col("play_ts") <= as_of))


def for_positions(plays: DataFrame, positions: Sequence[str] = LINEUP_POSITIONS) -> DataFrame:
    """Plays at the given positions only."""
    return plays.where(F.col("position").isin(*positions))


def position_units(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays and units per (by..., position, player_name); namesakes at one position merge."""
    return plays.groupBy(*by, "position", "player_name").agg(
        F.count(F.lit(1)).alias("plays"), F.sum(play_units()).alias("units"))


def join_prices(scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join on exact name: unpriced players drop out before ranking."""
    return scores.join(prices.select("player_name", "price"), "player_name")


def top_candidates(priced: DataFrame, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` best priced players per (by..., position), ranks 0..k-1
    (points descending, then name ascending)."""
    return top_k_per_group(priced, [*by, "position"], [F.desc("units"), F.asc("player_name")], k, first=0)


def greedy_steps(candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """The greedy walk's (step, position, rank) table, 4 (k - 1) + 1 steps."""
    spark = candidates.sparkSession
    steps = spark.range(0, 4 * (k - 1) + 1).withColumnRenamed("id", "step")
    pos = F.explode(F.array(*[F.struct(F.lit(p).alias("position"), F.lit(o).alias("offset"))
                              for p, o in GREEDY_OFFSETS.items()])).alias("p")
    return (steps.select(F.col("step").cast("int").alias("step"), pos)
            .select("step", F.col("p.position").alias("position"),
                    F.floor((F.col("step") + F.col("p.offset")) / 4).cast("int").alias("rank")))


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped input one constant group key, so joins stay equi-joins."""
    if by:
        return df, list(by)
    return df.withColumn("_group", F.lit(0)), ["_group"]


def _ungrouped(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.drop("_group")


def greedy_lineup(candidates: DataFrame, budget: int = BUDGET, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    """The first greedy step whose four ranks exist and cost strictly under
    ``budget``: four rows per group with ``step``; no rows if none qualifies."""
    candidates, keys = _grouped(candidates, by)
    return _ungrouped(_greedy(candidates, budget, k, keys), by)


def _greedy(candidates: DataFrame, budget: int, k: int, by: Sequence[str]) -> DataFrame:
    steps = F.broadcast(greedy_steps(candidates, k))
    picked = candidates.join(steps, ["position", "rank"])
    totals = picked.groupBy(*by, "step").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("cost"))
    first = (totals.where((F.col("n") == F.lit(4)) & (F.col("cost") < F.lit(budget)))
             .groupBy(*by).agg(F.min("step").alias("step")))
    return picked.join(first, [*by, "step"])


def _dp_step(states: DataFrame, cands: DataFrame, position: str, budget: int, by: Sequence[str],
             fields: list[str]) -> tuple[DataFrame, list[str]]:
    pre = position.lower()
    c = cands.where(F.col("position") == F.lit(position)).select(
        *by, F.col("player_name").alias(f"{pre}_name"), F.col("units").alias(f"{pre}_units"),
        F.col("price").alias(f"{pre}_price"))
    if states is None:
        nxt = c.select(*by, F.col(f"{pre}_price").alias("cost"), (-F.col(f"{pre}_units")).alias("neg_units"),
                       f"{pre}_name", f"{pre}_units", f"{pre}_price")
    else:
        nxt = states.join(c, list(by)).select(
            *by, (F.col("cost") + F.col(f"{pre}_price")).alias("cost"),
            (F.col("neg_units") - F.col(f"{pre}_units")).alias("neg_units"),
            *fields, f"{pre}_name", f"{pre}_units", f"{pre}_price")
    fields = fields + [f"{pre}_name", f"{pre}_units", f"{pre}_price"]
    nxt = nxt.where(F.col("cost") < F.lit(budget))
    best = nxt.groupBy(*by, "cost").agg(F.min(F.struct("neg_units", *fields)).alias("b"))
    return best.select(*by, "cost", "b.*"), fields


def best_lineup(candidates: DataFrame, budget: int = BUDGET, by: Sequence[str] = ()) -> DataFrame:
    """The highest-scoring affordable lineup per group, four rows; ties to the
    lower total price, then QB, TE, WR, RB names ascending. No rows when no
    combination is affordable."""
    candidates, keys = _grouped(candidates, by)
    return _ungrouped(_best(candidates, budget, keys), by)


def _best(candidates: DataFrame, budget: int, by: Sequence[str]) -> DataFrame:
    states, fields = None, []
    for position in LINEUP_POSITIONS:
        states, fields = _dp_step(states, candidates, position, budget, by, fields)
    best = states.groupBy(*by).agg(F.min(F.struct("neg_units", "cost", *fields)).alias("b"))
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("position"), F.col(f"b.{p.lower()}_name").alias("player_name"),
                 F.col(f"b.{p.lower()}_units").alias("units"), F.col(f"b.{p.lower()}_price").alias("price"))
        for p in LINEUP_POSITIONS])).alias("r")
    return best.select(*by, rows).select(*by, "r.*")


def affordable_counts(candidates: DataFrame, budget: int = BUDGET, by: Sequence[str] = ()) -> DataFrame:
    """Per group with candidates at all four positions: ``combinations`` (the
    product of the candidate counts) and ``affordable`` (combinations of one
    candidate per position costing strictly under ``budget``), counted by a
    dynamic program over the total price."""
    candidates, keys = _grouped(candidates, by)
    return _ungrouped(_affordable(candidates, budget, keys), by)


def _affordable(candidates: DataFrame, budget: int, by: Sequence[str]) -> DataFrame:
    counts = candidates.groupBy(*by).agg(*[
        F.count(F.when(F.col("position") == F.lit(p), 1)).alias(f"n_{p}") for p in LINEUP_POSITIONS])
    all_present = F.lit(True)
    for p in LINEUP_POSITIONS:
        all_present = all_present & (F.col(f"n_{p}") > F.lit(0))
    full = counts.where(all_present)
    combos = F.lit(1).cast("long")
    for p in LINEUP_POSITIONS:
        combos = combos * F.col(f"n_{p}")
    groups = full.select(*by, combos.alias("combinations"))

    ways = None
    for p in LINEUP_POSITIONS:
        c = candidates.where(F.col("position") == F.lit(p)).select(*by, F.col("price").alias("p"))
        if ways is None:
            nxt = c.select(*by, F.col("p").alias("cost"), F.lit(1).cast("long").alias("ways"))
        else:
            nxt = ways.join(c, list(by)).select(*by, (F.col("cost") + F.col("p")).alias("cost"), "ways")
        ways = nxt.where(F.col("cost") < F.lit(budget)).groupBy(*by, "cost").agg(F.sum("ways").alias("ways"))
    affordable = ways.groupBy(*by).agg(F.sum("ways").alias("affordable"))
    out = groups.join(affordable, list(by), "left")
    return out.select(*by, "combinations", F.coalesce("affordable", F.lit(0)).cast("long").alias("affordable"))
