"""Lineup queries: look-back scoring, candidates, greedy and best lineups
under the salary budget, for one moment or for every five-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.scoring import to_points
from gridiron.operators import lineup as lu
from gridiron.plans.common import PLAYS_CTE_SQL, with_ctes
from gridiron.session import stored
from gridiron.sources.feed import read_plays
from gridiron.sources.rosters import read_prices

AS_OF = "2026-11-01 06:02:00"
LINEUP_WINDOW = "300 seconds"
BY_WINDOW = ("window_start",)


def _as_of(as_of: str):
    return F.to_timestamp(F.lit(as_of))


def lookback_scores(plays: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per (position, player_name) at lineup positions over the look-back before ``as_of``."""
    return lu.position_units(lu.for_positions(lu.recent_plays(plays, _as_of(as_of))))


def position_points_lookback(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Plays and points per name at QB, TE, WR and RB over the five minutes up to ``as_of``."""
    scores = lookback_scores(read_plays(spark, tables_dir), as_of)
    return scores.select("position", "player_name", "plays", to_points("units").alias("player_points"))


POSITION_POINTS_LOOKBACK_SQL = with_ctes(PLAYS_CTE_SQL, body="""
SELECT position, player_name, COUNT(*) AS plays, CAST(SUM(yards + touchdown) AS DOUBLE) / 100 AS player_points
FROM plays
WHERE play_ts > TIMESTAMP '2026-11-01 06:02:00' - INTERVAL 300 SECOND AND play_ts <= TIMESTAMP '2026-11-01 06:02:00'
  AND position IN ('QB', 'TE', 'WR', 'RB')
GROUP BY 1, 2""")


def lookback_candidates(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, k: int = lu.TOP_K) -> DataFrame:
    """The ``k`` best priced players per position over the look-back."""
    priced = lu.join_prices(lookback_scores(read_plays(spark, tables_dir), as_of), read_prices(spark, tables_dir))
    return lu.top_candidates(priced, k)


def optimal_lineup(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, budget: int = lu.BUDGET) -> DataFrame:
    """The greedy lineup over the five minutes up to ``as_of``: position,
    player_name, player_points, price, step."""
    picked = lu.greedy_lineup(stored(lookback_candidates(spark, tables_dir, as_of)), budget)
    return picked.select("position", "player_name", to_points("units").alias("player_points"), "price", "step")


def best_lineup(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, budget: int = lu.BUDGET) -> DataFrame:
    """The highest-scoring affordable lineup among the look-back's top candidates."""
    best = lu.best_lineup(stored(lookback_candidates(spark, tables_dir, as_of)), budget)
    return best.select("position", "player_name", to_points("units").alias("player_points"), "price")


def window_candidates(spark: SparkSession, tables_dir: str, k: int = lu.TOP_K) -> DataFrame:
    """The ``k`` best priced players per position in every five-minute window."""
    plays = lu.for_positions(read_plays(spark, tables_dir))
    w = F.window("play_ts", LINEUP_WINDOW)
    scores = lu.position_units(plays.withColumn("window_start", w.start), by=BY_WINDOW)
    priced = lu.join_prices(scores, read_prices(spark, tables_dir))
    return lu.top_candidates(priced, k, by=BY_WINDOW)


def top_candidates_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates of every five-minute window with rank 0-9, points and price."""
    c = window_candidates(spark, tables_dir)
    return c.select("window_start", "position", F.col("rank").cast("int").alias("rank"), "player_name",
                    to_points("units").alias("player_points"), "price")


def _greedy_units(spark: SparkSession, tables_dir: str, budget: int = lu.BUDGET) -> DataFrame:
    return lu.greedy_lineup(stored(window_candidates(spark, tables_dir)), budget, by=BY_WINDOW)


def _best_units(spark: SparkSession, tables_dir: str, budget: int = lu.BUDGET) -> DataFrame:
    return lu.best_lineup(stored(window_candidates(spark, tables_dir)), budget, by=BY_WINDOW)


def greedy_lineups_by_window(spark: SparkSession, tables_dir: str, budget: int = lu.BUDGET) -> DataFrame:
    """The greedy lineup of every five-minute window, four rows each with the step found."""
    g = _greedy_units(spark, tables_dir, budget)
    return g.select("window_start", "position", "player_name", to_points("units").alias("player_points"),
                    "price", F.col("step").cast("int").alias("step"))


def best_lineups_by_window(spark: SparkSession, tables_dir: str, budget: int = lu.BUDGET) -> DataFrame:
    """The best affordable lineup of every five-minute window, four rows each."""
    b = _best_units(spark, tables_dir, budget)
    return b.select("window_start", "position", "player_name", to_points("units").alias("player_points"), "price")


def lineup_gap_by_window(spark: SparkSession, tables_dir: str, budget: int = lu.BUDGET) -> DataFrame:
    """Best against greedy lineup per window: points, costs and the gap."""
    cands = stored(window_candidates(spark, tables_dir))
    best = lu.best_lineup(cands, budget, by=BY_WINDOW).groupBy("window_start").agg(
        F.sum("units").alias("b_units"), F.sum("price").alias("best_cost"))
    greedy = lu.greedy_lineup(cands, budget, by=BY_WINDOW).groupBy("window_start").agg(
        F.sum("units").alias("g_units"), F.sum("price").alias("greedy_cost"))
    both = best.join(greedy, "window_start", "left")
    return both.select("window_start", to_points("b_units").alias("best_points"), "best_cost",
                       to_points("g_units").alias("greedy_points"), "greedy_cost",
                       to_points(F.col("b_units") - F.col("g_units")).alias("gap"))


def lineup_player_frequency(spark: SparkSession, tables_dir: str, budget: int = lu.BUDGET) -> DataFrame:
    """How many windows' greedy lineups picked each (position, name), and their points there."""
    g = _greedy_units(spark, tables_dir, budget)
    per = g.groupBy("position", "player_name").agg(F.count(F.lit(1)).alias("windows"), F.sum("units").alias("u"))
    return per.select("position", "player_name", "windows", to_points("u").alias("points"))


def affordable_lineup_counts(spark: SparkSession, tables_dir: str, budget: int = lu.BUDGET) -> DataFrame:
    """Per window with candidates at all four positions: combinations and affordable combinations."""
    return lu.affordable_counts(stored(window_candidates(spark, tables_dir)), budget, by=BY_WINDOW)


def unpriced_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names playing at lineup positions with no exact price row: plays and points."""
    scores = lu.position_units(lu.for_positions(read_plays(spark, tables_dir)))
    missing = scores.join(read_prices(spark, tables_dir).select("player_name"), "player_name", "left_anti")
    return missing.select("position", "player_name", "plays", to_points("units").alias("player_points"))


UNPRICED_PLAYERS_SQL = with_ctes(PLAYS_CTE_SQL, body="""
SELECT position, player_name, COUNT(*) AS plays, CAST(SUM(yards + touchdown) AS DOUBLE) / 100 AS player_points
FROM plays
WHERE position IN ('QB', 'TE', 'WR', 'RB') AND player_name NOT IN (SELECT player_name FROM player_prices)
GROUP BY 1, 2""")


_WINDOW_CANDIDATES_SQL = """
, pw AS (
    SELECT time_bucket(INTERVAL 300 SECOND, play_ts) AS window_start, position, player_name,
           SUM(yards + touchdown) AS units
    FROM plays WHERE position IN ('QB', 'TE', 'WR', 'RB') GROUP BY 1, 2, 3
), priced AS (
    SELECT pw.*, pr.price FROM pw JOIN player_prices pr ON pr.player_name = pw.player_name
), cand AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start, position ORDER BY units DESC, player_name) - 1 AS rank
        FROM priced
    ) WHERE rank < 10
), steps AS (
    SELECT s AS step, p.position, CAST((s + p.off) // 4 AS BIGINT) AS rank
    FROM range(37) t(s), (VALUES ('QB', 3), ('TE', 2), ('WR', 1), ('RB', 0)) p(position, off)
), picked AS (
    SELECT c.*, st.step FROM cand c JOIN steps st ON st.position = c.position AND st.rank = c.rank
), first_ok AS (
    SELECT window_start, MIN(step) AS step FROM (
        SELECT window_start, step FROM picked GROUP BY 1, 2 HAVING COUNT(*) = 4 AND SUM(price) < 400
    ) GROUP BY 1
), greedy AS (
    SELECT p.* FROM picked p JOIN first_ok f ON f.window_start = p.window_start AND f.step = p.step
), combos AS (
    SELECT q.window_start, q.player_name AS qn, t.player_name AS tn, w.player_name AS wn, r.player_name AS rn,
           q.units + t.units + w.units + r.units AS units, q.price + t.price + w.price + r.price AS cost
    FROM cand q
    JOIN cand t ON t.window_start = q.window_start AND t.position = 'TE'
    JOIN cand w ON w.window_start = q.window_start AND w.position = 'WR'
    JOIN cand r ON r.window_start = q.window_start AND r.position = 'RB'
    WHERE q.position = 'QB' AND q.price + t.price + w.price + r.price < 400
), best_combo AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY units DESC, cost, qn, tn, wn, rn) AS k
        FROM combos
    ) WHERE k = 1
), best AS (
    SELECT c.* FROM best_combo b JOIN cand c ON c.window_start = b.window_start
       AND ((c.position = 'QB' AND c.player_name = b.qn) OR (c.position = 'TE' AND c.player_name = b.tn)
         OR (c.position = 'WR' AND c.player_name = b.wn) OR (c.position = 'RB' AND c.player_name = b.rn))
)"""

TOP_CANDIDATES_BY_WINDOW_SQL = with_ctes(PLAYS_CTE_SQL, body=_WINDOW_CANDIDATES_SQL + """
SELECT window_start, position, CAST(rank AS INTEGER) AS rank, player_name,
       CAST(units AS DOUBLE) / 100 AS player_points, price FROM cand""")

GREEDY_LINEUPS_BY_WINDOW_SQL = with_ctes(PLAYS_CTE_SQL, body=_WINDOW_CANDIDATES_SQL + """
SELECT window_start, position, player_name, CAST(units AS DOUBLE) / 100 AS player_points, price,
       CAST(step AS INTEGER) AS step FROM greedy""")

BEST_LINEUPS_BY_WINDOW_SQL = with_ctes(PLAYS_CTE_SQL, body=_WINDOW_CANDIDATES_SQL + """
SELECT window_start, position, player_name, CAST(units AS DOUBLE) / 100 AS player_points, price FROM best""")

LINEUP_GAP_BY_WINDOW_SQL = with_ctes(PLAYS_CTE_SQL, body=_WINDOW_CANDIDATES_SQL + """
, b AS (SELECT window_start, SUM(units) AS u, SUM(price) AS cost FROM best GROUP BY 1)
, g AS (SELECT window_start, SUM(units) AS u, SUM(price) AS cost FROM greedy GROUP BY 1)
SELECT b.window_start, CAST(b.u AS DOUBLE) / 100 AS best_points, CAST(b.cost AS BIGINT) AS best_cost,
       CAST(g.u AS DOUBLE) / 100 AS greedy_points, CAST(g.cost AS BIGINT) AS greedy_cost,
       CAST(b.u - g.u AS DOUBLE) / 100 AS gap
FROM b LEFT JOIN g ON g.window_start = b.window_start""")

LINEUP_PLAYER_FREQUENCY_SQL = with_ctes(PLAYS_CTE_SQL, body=_WINDOW_CANDIDATES_SQL + """
SELECT position, player_name, COUNT(*) AS windows, CAST(SUM(units) AS DOUBLE) / 100 AS points
FROM greedy GROUP BY 1, 2""")

AFFORDABLE_LINEUP_COUNTS_SQL = with_ctes(PLAYS_CTE_SQL, body=_WINDOW_CANDIDATES_SQL + """
, n AS (
    SELECT window_start,
           COUNT(*) FILTER (WHERE position = 'QB') AS nq, COUNT(*) FILTER (WHERE position = 'TE') AS nt,
           COUNT(*) FILTER (WHERE position = 'WR') AS nw, COUNT(*) FILTER (WHERE position = 'RB') AS nr
    FROM cand GROUP BY 1
), a AS (SELECT window_start, COUNT(*) AS affordable FROM combos GROUP BY 1)
SELECT n.window_start, CAST(nq * nt * nw * nr AS BIGINT) AS combinations,
       CAST(COALESCE(a.affordable, 0) AS BIGINT) AS affordable
FROM n LEFT JOIN a ON a.window_start = n.window_start
WHERE nq > 0 AND nt > 0 AND nw > 0 AND nr > 0""")

_LOOKBACK_SQL = _WINDOW_CANDIDATES_SQL.replace(
    "time_bucket(INTERVAL 300 SECOND, play_ts)", "TIMESTAMP '2026-11-01 06:02:00'").replace(
    "FROM plays WHERE position IN ('QB', 'TE', 'WR', 'RB')",
    "FROM plays WHERE position IN ('QB', 'TE', 'WR', 'RB') AND play_ts <= TIMESTAMP '2026-11-01 06:02:00' "
    "AND play_ts > TIMESTAMP '2026-11-01 06:02:00' - INTERVAL 300 SECOND")

OPTIMAL_LINEUP_SQL = with_ctes(PLAYS_CTE_SQL, body=_LOOKBACK_SQL + """
SELECT position, player_name, CAST(units AS DOUBLE) / 100 AS player_points, price,
       CAST(step AS INTEGER) AS step FROM greedy""")

BEST_LINEUP_SQL = with_ctes(PLAYS_CTE_SQL, body=_LOOKBACK_SQL + """
SELECT position, player_name, CAST(units AS DOUBLE) / 100 AS player_points, price FROM best""")
