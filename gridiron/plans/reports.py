"""Reports over several tables: form against salary, picks made together, record
against live form, season winners, lineup forecasts and the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions.messages import decoded_price
from gridiron.functions.scoring import play_units, to_points
from gridiron.operators import extract as ex
from gridiron.operators import league as lg
from gridiron.operators import lineup as lu
from gridiron.plans import lineup
from gridiron.plans.common import PLAYS_CTE_SQL, ROSTERS_CTE_SQL, with_ctes
from gridiron.session import stored
from gridiron.sources.documents import combine_plays, read_games, read_schedules
from gridiron.sources.feed import read_plays
from gridiron.sources.rosters import read_prices, read_rosters
from gridiron.sources.tables import read_table, register_views

FORM_SECONDS = 3600


def player_form_vs_price(spark: SparkSession, tables_dir: str, as_of: str = lineup.AS_OF) -> DataFrame:
    """Points per salary unit over the hour before ``as_of``, for every priced player."""
    recent = lu.recent_plays(read_plays(spark, tables_dir), F.to_timestamp(F.lit(as_of)), FORM_SECONDS)
    form = recent.groupBy("player_name").agg(F.count(F.lit(1)).alias("plays"), F.sum(play_units()).alias("units"))
    points = to_points(F.coalesce("units", F.lit(0)))
    return read_prices(spark, tables_dir).join(form, "player_name", "left").select(
        "player_name", "price", F.coalesce("plays", F.lit(0)).alias("plays"), points.alias("player_points"),
        F.when(F.col("price") != 0, points / F.col("price")).alias("points_per_salary"))


PLAYER_FORM_VS_PRICE_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, form AS (
    SELECT player_name, COUNT(*) AS plays, SUM(yards::BIGINT + touchdown) AS units FROM plays
    WHERE play_ts > TIMESTAMP '2026-11-01 05:02:00' AND play_ts <= TIMESTAMP '2026-11-01 06:02:00' GROUP BY 1)
SELECT player_name, price, COALESCE(plays, 0) AS plays, CAST(COALESCE(units, 0) AS DOUBLE) / 100 AS player_points,
       CASE WHEN price <> 0 THEN CAST(COALESCE(units, 0) AS DOUBLE) / 100 / price END AS points_per_salary
FROM player_prices LEFT JOIN form USING (player_name)""")


def players_picked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of players that users pick together, and how much more often than by chance."""
    picks = stored(read_rosters(spark, tables_dir))
    users = picks.select("user_id").distinct().count()
    first = picks.select("user_id", F.col("player_name").alias("player_a"))
    second = picks.select("user_id", F.col("player_name").alias("player_b"))
    pairs = (first.join(second, "user_id").where("player_a < player_b")
             .groupBy("player_a", "player_b").agg(F.count(F.lit(1)).alias("users")))
    holders = picks.groupBy("player_name").agg(F.count(F.lit(1)).cast("double").alias("n"))
    return (pairs.join(holders.select(F.col("player_name").alias("player_a"), F.col("n").alias("_a")), "player_a")
            .join(holders.select(F.col("player_name").alias("player_b"), F.col("n").alias("_b")), "player_b")
            .select("player_a", "player_b", "users", (F.col("users") * F.lit(float(users)) / (F.col("_a") * F.col("_b"))).alias("lift")))


PLAYERS_PICKED_TOGETHER_SQL = with_ctes(ROSTERS_CTE_SQL, body="""
, n AS (SELECT player_name, COUNT(*)::DOUBLE AS n FROM roster GROUP BY 1)
SELECT a.player_name AS player_a, b.player_name AS player_b, COUNT(*) AS users,
       COUNT(*) * (SELECT COUNT(DISTINCT user_id) FROM roster)::DOUBLE / (any_value(na.n) * any_value(nb.n)) AS lift
FROM roster a JOIN roster b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.user_id IS NOT NULL AND a.player_name < b.player_name
JOIN n na ON na.player_name = a.player_name JOIN n nb ON nb.player_name = b.player_name GROUP BY 1, 2""")


def player_live_vs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's points per play in past games and in the live feed.

    Both pools are combined into one, which SQL also sees as ``all_plays``.
    """
    columns = ["player_id", play_units().alias("units")]
    past = ex.extract_plays(read_games(spark, tables_dir).distinct()).select(F.lit("history").alias("pool"), *columns)
    live = read_plays(spark, tables_dir).select(F.lit("live").alias("pool"), *columns)
    register_views(spark, all_plays=combine_plays(past, live))
    sums = spark.table("all_plays").groupBy("player_id").agg(*[
        column for pool in ("history", "live") for column in (
            F.count_if(F.col("pool") == pool).alias(f"{pool}_plays"),
            F.coalesce(F.sum(F.when(F.col("pool") == pool, F.col("units"))), F.lit(0)).alias(f"{pool}_units"))])
    average = {pool: F.when(F.col(f"{pool}_plays") > 0, to_points(f"{pool}_units") / F.col(f"{pool}_plays")).alias(f"{pool}_average")
               for pool in ("history", "live")}
    return sums.select("player_id", "history_plays", to_points("history_units").alias("history_points"),
                       "live_plays", to_points("live_units").alias("live_points"), average["history"], average["live"])


def weekly_league_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every week of each schedule, the user whose players scored most in that week's games."""
    weeks = read_schedules(spark, tables_dir).distinct().select(
        "schedule_id", "season", "season_type", F.posexplode("weeks").alias("_at", "_week"))
    listed = weeks.select("schedule_id", "season", "season_type", (F.col("_at") + 1).cast("int").alias("week"),
                          F.explode("_week.games.id").alias("game_id")).where("game_id IS NOT NULL").distinct()
    week = ["schedule_id", "week", "season", "season_type"]
    plays = ex.extract_plays(read_games(spark, tables_dir).distinct(), keep=("game_id",))
    scores = listed.join(plays, "game_id").groupBy(*week, "player_name").agg(F.sum(play_units()).alias("units"))
    return lg.pick_winners(scores, read_rosters(spark, tables_dir), by=week).select(*week, "user_id", to_points("units").alias("user_points"))


def lineup_backtest(spark: SparkSession, tables_dir: str, budget: int = lu.BUDGET) -> DataFrame:
    """What each window's greedy lineup went on to score in the next window."""
    candidates = stored(lineup.window_candidates(spark, tables_dir))
    picked = lu.greedy_lineup(candidates, budget, by=lineup.BY_WINDOW)
    best = lu.best_lineup(candidates, budget, by=lineup.BY_WINDOW).groupBy("window_start").agg(F.sum("units").alias("_best"))
    plays = lu.for_positions(read_plays(spark, tables_dir))
    window = F.window("play_ts", lineup.LINEUP_WINDOW)
    scores = lu.position_units(plays.withColumn("window_start", window.start), by=lineup.BY_WINDOW)
    # Each window's scores and best lineup, seen from the window before.
    before = F.col("window_start") - F.expr(f"INTERVAL {lineup.LINEUP_WINDOW}")
    onward = scores.select(before.alias("window_start"), "position", "player_name", F.col("units").alias("_next"))
    outcome = picked.join(onward, ["window_start", "position", "player_name"], "left").groupBy("window_start").agg(
        F.sum("units").alias("_own"), F.coalesce(F.sum("_next"), F.lit(0)).alias("_next"))
    return outcome.join(best.select(before.alias("window_start"), "_best"), "window_start", "left").select(
        "window_start", to_points("_own").alias("lineup_points"), to_points("_next").alias("next_points"),
        to_points("_best").alias("next_best_points"))


def price_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the price files that set no price, with the reason and the line itself.

    Besides faulty lines these are lines of no file (``no_file``) and those whose
    name a later line of the same file lists again (``listed_again``).
    """
    lines = read_table(spark, tables_dir, "price_files")
    fields = decoded_price("line")
    read = lines.select("line_id", "published_at", "line", fields["player_name"].alias("player_name"), F.coalesce(
        fields["reason"], F.when(F.col("published_at").isNull(), F.lit("no_file"))).alias("reason"))
    last = (read.where("reason IS NULL").groupBy("published_at", "player_name").agg(F.max("line_id").alias("line_id"))
            .select("line_id", F.lit(True).alias("_last")))
    reason = F.coalesce("reason", F.when(F.col("_last").isNull(), F.lit("listed_again")))
    return read.join(last, "line_id", "left").select("line_id", reason.alias("reason"), "line").where("reason IS NOT NULL")


def load_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each player cost, and from when to when, from the published price files."""
    lines = read_table(spark, tables_dir, "price_files")
    # One row per file; a file without a usable line still ends the prices before it.
    files = lines.select("published_at").where("published_at IS NOT NULL").distinct().select(
        "published_at", F.row_number().over(Window.orderBy("published_at")).alias("file"))
    fields = decoded_price("line")
    listed = (lines.select("line_id", "published_at", fields["player_name"].alias("player_name"), fields["price"].alias("price"))
              .where("player_name IS NOT NULL AND price IS NOT NULL")
              .groupBy("published_at", "player_name").agg(F.max_by("price", "line_id").alias("price"))
              .join(F.broadcast(files), "published_at"))  # one row per published file
    run = F.col("file") - F.row_number().over(Window.partitionBy("player_name", "price").orderBy("file"))
    periods = listed.withColumn("_run", run).groupBy("player_name", "price", "_run").agg(
        F.min("published_at").alias("valid_from"), (F.max("file") + 1).alias("file"))
    return periods.join(F.broadcast(files.withColumnRenamed("published_at", "valid_to")), "file", "left").select(
        "player_name", "price", "valid_from", "valid_to")


def passing_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which passers and catchers score together in past games, and what a user with both earns."""

    def units(side: str):
        return F.col(f"{side}.yards") + F.coalesce(f"{side}.touchdown", F.lit(0))

    pairs = ex.passes_and_catches(read_games(spark, tables_dir).distinct())
    return pairs.groupBy(F.col("passed.player.name").alias("passer"), F.col("caught.player.name").alias("receiver")).agg(
        F.count(F.lit(1)).alias("completions"), F.sum("caught.yards").cast("long").alias("yards"),
        F.sum(F.coalesce("caught.touchdown", F.lit(0))).cast("long").alias("touchdowns"),
        to_points(F.sum(units("passed") + units("caught"))).alias("points"))


PASSING_PARTNERS_SQL = """
WITH docs AS (SELECT DISTINCT * FROM game_docs),
per AS (SELECT unnest(periods) AS period FROM docs),
ent AS (SELECT unnest(period.pbp) AS entry, generate_subscripts(period.pbp, 1) AS place FROM per),
ev AS (SELECT unnest(entry.events) AS event FROM ent WHERE place > 1),
numbered AS (SELECT row_number() OVER () AS n, event FROM ev),
st AS (SELECT n, unnest(event.statistics) AS s FROM numbered),
kept AS (SELECT n, s.stat_type AS kind, s.player.name AS name, s.yards AS yards, COALESCE(s.touchdown, 0) AS td FROM st
         WHERE s.yards IS NOT NULL AND s.player.id IS NOT NULL AND s.player.name IS NOT NULL AND s.player.position IS NOT NULL
           AND (s.stat_type = 'receive' OR (s.stat_type = 'pass' AND s.complete <> 0)))
SELECT p.name AS passer, r.name AS receiver, COUNT(*) AS completions, SUM(r.yards)::BIGINT AS yards, SUM(r.td)::BIGINT AS touchdowns,
       SUM(p.yards + p.td + r.yards + r.td)::DOUBLE / 100 AS points
FROM kept p JOIN kept r ON p.n = r.n AND p.kind = 'pass' AND r.kind = 'receive' GROUP BY 1, 2"""


def points_allowed_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each team lets its opponents score at every position, also per game."""
    tags = read_table(spark, tables_dir, "play_games").select("msg_seq", "game_id", "team").dropDuplicates(["msg_seq"])
    sides = stored(tags.select("game_id", "team").distinct())
    # Plays shrink to one row per game, team and position before they meet the other teams.
    scored = (read_plays(spark, tables_dir).join(tags.withColumnRenamed("msg_seq", "seq"), "seq").groupBy("game_id", "team", "position")
              .agg(F.count(F.lit(1)).alias("plays"), F.sum("touchdown").alias("touchdowns"), F.sum(play_units()).alias("units")))
    against = scored.join(sides.withColumnRenamed("team", "_other"), "game_id").where("team != _other")
    allowed = against.groupBy(F.col("_other").alias("team"), "position").agg(
        F.sum("plays").alias("plays"), F.sum("touchdowns").cast("long").alias("touchdowns"), F.sum("units").alias("units"))
    games = sides.groupBy("team").agg(F.count(F.lit(1)).alias("games"))
    return allowed.join(games, "team").select("team", "position", "plays", "touchdowns", to_points("units").alias("points"), "games",
                                              (to_points("units") / F.col("games")).alias("points_per_game"))


POINTS_ALLOWED_BY_TEAM_SQL = with_ctes(PLAYS_CTE_SQL, body="""
, tags AS (SELECT DISTINCT msg_seq, game_id, team FROM play_games),
sides AS (SELECT DISTINCT game_id, team FROM tags),
games AS (SELECT team, COUNT(*) AS games FROM sides GROUP BY 1)
SELECT o.team, p.position, COUNT(*) AS plays, SUM(p.touchdown)::BIGINT AS touchdowns,
       SUM(p.yards::BIGINT + p.touchdown)::DOUBLE / 100 AS points, any_value(g.games) AS games,
       SUM(p.yards::BIGINT + p.touchdown)::DOUBLE / 100 / any_value(g.games) AS points_per_game
FROM plays p JOIN tags t ON t.msg_seq = p.seq JOIN sides o ON o.game_id = t.game_id AND o.team <> t.team
JOIN games g ON g.team = o.team GROUP BY 1, 2""")


def audit_announced_winners(spark: SparkSession, tables_dir: str, patience_seconds: int = 10) -> DataFrame:
    """Every window's final winner beside the one announced from the plays that had
    arrived ``patience_seconds`` after the window's end."""
    window = F.window("play_ts", lg.LEAGUE_WINDOW)
    plays = read_plays(spark, tables_dir, extra=("ingest_ts",)).select(
        window.start.alias("window_start"), window.end.alias("window_end"), "player_name", play_units().alias("units"), "ingest_ts")
    in_time = F.col("ingest_ts") <= F.col("window_end") + F.make_dt_interval(secs=F.lit(patience_seconds))
    players = stored(plays.groupBy(*lg.WINDOW_COLS, "player_name").agg(
        F.sum("units").alias("units"), F.sum(F.when(in_time, F.col("units"))).alias("_early"), F.count_if(~in_time).alias("_late")))
    rosters = read_rosters(spark, tables_dir)
    final = lg.pick_winners(players, rosters).select("window_start", "user_id", to_points("units").alias("_points"))
    # Only windows with late plays can have had another winner, so only they are worked out twice.
    late = players.groupBy("window_start").agg(F.sum("_late").alias("_late")).where("_late > 0").select("window_start", F.lit(True).alias("_redone"))
    early = players.join(late, "window_start").where("_early IS NOT NULL").select(*lg.WINDOW_COLS, "player_name", F.col("_early").alias("units"))
    first = lg.pick_winners(early, rosters).select(
        "window_start", F.col("user_id").alias("_first"), to_points("units").alias("_first_points"))

    def announced(first_column: str, final_column: str):
        return F.when(F.col("_redone"), F.col(first_column)).otherwise(F.col(final_column))

    return final.join(late, "window_start", "left").join(first, "window_start", "left").select(
        "window_start", announced("_first", "user_id").alias("announced_user_id"), announced("_first_points", "_points").alias("announced_points"),
        F.col("user_id").alias("final_user_id"), F.col("_points").alias("final_points"),
        (~announced("_first", "user_id").eqNullSafe(F.col("user_id"))).alias("changed"))


AUDIT_ANNOUNCED_WINNERS_SQL = with_ctes(PLAYS_CTE_SQL, ROSTERS_CTE_SQL, body="""
, timed AS (SELECT *, time_bucket(INTERVAL 30 SECOND, play_ts) AS window_start, yards::BIGINT + touchdown AS units FROM plays),
users AS (
    SELECT window_start, user_id, SUM(units) AS units,
           SUM(units) FILTER (WHERE ingest_ts <= window_start + INTERVAL 40 SECOND) AS early
    FROM timed JOIN roster USING (player_name) GROUP BY 1, 2),
final AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY units DESC, user_id) = 1),
announced AS (SELECT * FROM users WHERE early IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY early DESC, user_id) = 1)
SELECT f.window_start, a.user_id AS announced_user_id, a.early::DOUBLE / 100 AS announced_points,
       f.user_id AS final_user_id, f.units::DOUBLE / 100 AS final_points, a.user_id IS DISTINCT FROM f.user_id AS changed
FROM final f LEFT JOIN announced a USING (window_start)""")
