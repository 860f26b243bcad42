"""The micro-league: player and user points per time window, and winners.

Plays shrink to one row per (window, player name) before they meet the rosters.
Winners need no row per window and user: each task takes some of the users and
some of the windows, adds up whole rows of windows per player, and passes on only
its best user of every window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions.scoring import play_units, to_points
from gridiron.session import stored

LEAGUE_WINDOW = "30 seconds"
WINDOW_COLS = ("window_start", "window_end")
WINDOWS_PER_TASK = 2048
SIDE_BY_SIDE = 16
WIDTH, USERS_AT_ONCE = 512, 256  # so much of the sums fits a core's cache


def windowed_player_units(plays: DataFrame, duration: str = LEAGUE_WINDOW, slide: str | None = None,
                          key: str = "player_name", time_col: str = "play_ts") -> DataFrame:
    """Units per (window, ``key``); windows are epoch-aligned ``[start, end)``.

    With ``slide`` shorter than ``duration`` each play counts in every window
    that covers it.
    """
    window = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    return (plays.groupBy(window.alias("window"), key)
            .agg(F.sum(play_units()).alias("units"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), key, "units"))


def sliding_player_units(plays: DataFrame, step_seconds: int, steps: int) -> DataFrame:
    """Units per name over windows of ``steps`` steps that advance by one step.

    Plays are summed per step first, so only those sums are copied into every
    window that covers them.
    """
    per_step = windowed_player_units(plays, f"{step_seconds} seconds").select(
        "player_name", "units", F.col("window_start").alias("_step"), F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_back"))
    start = F.timestamp_seconds(F.unix_seconds("_step") - F.col("_back") * F.lit(step_seconds))
    end = F.timestamp_seconds(F.unix_seconds("window_start") + F.lit(step_seconds * steps))
    return (per_step.groupBy(start.alias("window_start"), "player_name").agg(F.sum("units").alias("units"))
            .select("window_start", end.alias("window_end"), "player_name", "units"))


def user_units(player_units: DataFrame, rosters: DataFrame, by: Sequence[str] = WINDOW_COLS) -> DataFrame:
    """Sum each user's rostered names' units within each ``by`` group.

    An inner join: a user with no rostered name in a group is absent, not 0.
    Adaptive execution picks broadcast or sort-merge from measured sizes and
    splits partitions made hot by popular players.
    """
    joined = rosters.join(player_units, "player_name")
    return joined.groupBy(*by, "user_id").agg(F.sum("units").alias("units"))


def _summed_picks(units: np.ndarray, picks: np.ndarray, first: np.ndarray, held: np.ndarray, counts=None) -> np.ndarray:
    """Sums of the rows of ``units`` that each user picked. Users come by their number of picks, most first.

    ``counts`` tells for picks in which columns they count, if not in all.
    """

    def rows(at: np.ndarray) -> np.ndarray:
        return units[picks[at]] if counts is None else units[picks[at]] * counts(at)

    total = rows(first)
    for nth in range(1, held[0]):
        more = np.searchsorted(-held, -nth)
        total[:more] += rows(first[:more] + nth)
    return total


def _best_users(rosters: pa.Table, players: pa.Table) -> pa.Table:
    """The best of these users in each group of plays: most units, then the lowest user_id.

    ``players`` has a row per name with its groups and the units in each. Only users
    with a name that has units in the group, even 0 or less, take part.
    """
    picks = pc.fill_null(pc.index_in(rosters["player_name"], value_set=players["player_name"]), -1).to_numpy()
    known = np.flatnonzero(picks >= 0)
    users = rosters["user_id"].to_numpy()[known]
    by_user = np.argsort(users, kind="stable")
    known = known[by_user]
    picks = picks[known]
    ids, first, held = np.unique(users[by_user], return_index=True, return_counts=True)
    most_first = np.argsort(-held, kind="stable")
    ids, first, held = ids[most_first], first[most_first], held[most_first]
    periods = [rosters[name].to_numpy()[known] for name in ("_since", "_until") if name in rosters.column_names]

    scores = players["scores"].combine_chunks()
    name = np.repeat(np.arange(len(players)), pc.list_value_length(scores).to_numpy())
    group, units, time = (scores.flatten().field(i).to_numpy() for i in range(3))
    groups, example, place = np.unique(group, return_index=True, return_inverse=True)
    small = len(held) and int(np.abs(units).max()) * int(held[0]) < 2**31 - 1
    kind = np.int32 if small else np.int64
    absent = np.iinfo(kind).min
    best, winner = np.full(len(groups), absent, np.int64), np.zeros(len(groups), np.int64)
    for left in range(0, len(groups), WIDTH):
        here = np.flatnonzero((place >= left) & (place < left + WIDTH))
        times = time[example[left:left + WIDTH]]
        table, played = np.zeros((len(players), len(times)), kind), np.zeros((len(players), len(times)), np.int32)
        table[name[here], place[here] - left] = units[here]
        played[name[here], place[here] - left] = 1
        best_here, winner_here = best[left:left + WIDTH], winner[left:left + WIDTH]  # views

        def counts(at: np.ndarray, columns=slice(None), times=times) -> np.ndarray:
            return (periods[0][at, None] <= times[columns]) & (periods[1][at, None] > times[columns])

        for start in range(0, len(ids), USERS_AT_ONCE):
            some = slice(start, start + USERS_AT_ONCE)
            total = _summed_picks(table, picks, first[some], held[some], counts if periods else None)
            top = total.max(axis=0)
            low = np.flatnonzero(top <= 0)
            if len(low):  # here a user without plays must not pass for one with 0 units
                plays = _summed_picks(played[:, low], picks, first[some], held[some], partial(counts, columns=low) if periods else None)
                total[:, low] = np.where(plays > 0, total[:, low], absent)
                top[low] = total[:, low].max(axis=0)
            up = np.flatnonzero((top >= best_here) & (top > absent))
            lowest = np.where(total[:, up] == top[up], ids[some, None], np.iinfo(np.int64).max).min(axis=0)
            winner_here[up] = np.where(top[up] > best_here[up], lowest, np.minimum(lowest, winner_here[up]))
            best_here[up] = top[up]
    won = best > absent
    return pa.table({"_group": groups[won], "user_id": winner[won], "units": best[won]})


def pick_winners(player_units: DataFrame, rosters: DataFrame, by: Sequence[str] = WINDOW_COLS) -> DataFrame:
    """The user whose rostered names have most units in each ``by`` group, ties to the lowest user_id.

    ``player_units`` has one row per group and name. A group in which no rostered name
    played has no row. If ``rosters`` has ``valid_from`` and ``valid_to``, a pick counts
    in the windows that end between them. The work is dealt out by users and by groups.
    """
    players = stored(player_units.select(F.struct(*by).alias("_by"), "player_name", "units"))
    groups = stored(players.select("_by").distinct().withColumn("_group", F.monotonically_increasing_id()))
    partitions = int(players.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = groups.count() // WINDOWS_PER_TASK + 1
    shares = 2 * partitions // blocks + 1

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    changing = "valid_from" in rosters.columns
    time = F.unix_micros("_by.window_end") if changing else F.lit(0).cast("long")
    periods = [F.coalesce(F.unix_micros("valid_from"), F.lit(-2**63)).alias("_since"),
               F.coalesce(F.unix_micros("valid_to"), F.lit(2**63 - 1)).alias("_until")] if changing else []
    scores = (players.join(groups, "_by").groupBy(F.pmod(F.xxhash64("_group"), F.lit(blocks)).cast("int").alias("_block"), "player_name")
              .agg(F.collect_list(F.struct("_group", "units", time.alias("_time"))).alias("scores")).select("*", each(shares).alias("_share")))
    picks = rosters.where("user_id IS NOT NULL").select(
        "user_id", "player_name", *periods, F.pmod(F.xxhash64("user_id"), F.lit(shares)).cast("int").alias("_share"), each(blocks).alias("_block"))
    # Fixed numbers of partitions, as these are little data but much work.
    task = ["_share", "_block"]
    best = (picks.repartition(partitions, *task).groupBy(*task).cogroup(scores.repartition(partitions, *task).groupBy(*task))
            .applyInArrow(_best_users, "_group BIGINT, user_id BIGINT, units BIGINT"))
    # The complement of an id orders the other way round.
    return (best.groupBy("_group").agg(F.max(F.struct("units", F.bitwise_not("user_id").alias("_id"))).alias("_best")).join(groups, "_group")
            .select("_by.*", F.bitwise_not("_best._id").alias("user_id"), F.col("_best.units").alias("units")))


def league_winner_units(plays: DataFrame, rosters: DataFrame, duration: str = LEAGUE_WINDOW,
                        time_col: str = "play_ts") -> DataFrame:
    """Winner of every window with a rostered play: window_start, window_end, user_id, units."""
    return pick_winners(windowed_player_units(plays, duration, time_col=time_col), rosters)


def league_winners(plays: DataFrame, rosters: DataFrame, duration: str = LEAGUE_WINDOW,
                   time_col: str = "play_ts") -> DataFrame:
    """Winner of every window with a rostered play: window_start, window_end, user_id, user_points."""
    winners = league_winner_units(plays, rosters, duration, time_col)
    return winners.select(*WINDOW_COLS, "user_id", to_points("units").alias("user_points"))


def current_winner(winners: DataFrame) -> DataFrame:
    """The winner of the latest window that has one (zero rows if none)."""
    latest = winners.agg(F.max(F.struct(*[F.col(c) for c in winners.columns])).alias("w"))
    return latest.where(F.col("w").isNotNull()).select("w.window_start", "w.user_id", "w.user_points")


def winner_history(winners: DataFrame, user_id: int | None = None) -> DataFrame:
    """Winners in time order, optionally of one user."""
    rows = winners if user_id is None else winners.where(F.col("user_id") == F.lit(user_id))
    return rows.orderBy("window_start")


def win_counts(winner_units: DataFrame) -> DataFrame:
    """Per winning user: wins, points won (exact) and first win."""
    return winner_units.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("wins"),
        F.sum("units").alias("_units"),
        F.min("window_start").alias("first_win"),
    ).select("user_id", "wins", to_points("_units").alias("points_won"), "first_win")


def most_frequent_winner(winners: DataFrame) -> DataFrame:
    """The user with most wins (ties to the lowest id), as one row with ``user_id``."""
    counts = winners.groupBy("user_id").agg(F.count(F.lit(1)).alias("wins"))
    best = counts.agg(F.max(F.struct("wins", (-F.col("user_id")).alias("neg_user"))).alias("b"))
    return best.select((-F.col("b.neg_user")).alias("user_id"))


def user_windows(player_units: DataFrame, rosters: DataFrame, running: bool = False, seconds: int = 30) -> DataFrame:
    """Each user's units in every window with a rostered play: window_start, user_id, units.

    With ``running`` also ``cumulative_units``, those of the user's windows so far. A
    user's sum so far is the sum of their players' sums so far, so no user's windows are
    sorted. A player's windows lie side by side in rows of ``SIDE_BY_SIDE``; such a row
    meets each pick once and is summed as a whole.
    """
    number = (F.unix_seconds("window_start") / F.lit(seconds)).cast("long")
    rows, values = player_units.select("window_start", "player_name", "units"), ["units"]
    if running:
        # Players count with what they had before also in windows without a play of theirs.
        rows = stored(rows)
        every = rows.select("window_start").distinct().crossJoin(rows.select("player_name").distinct())
        so_far = Window.partitionBy("player_name").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
        rows = (every.join(rows, ["window_start", "player_name"], "left")
                .withColumn("cumulative_units", F.coalesce(F.sum("units").over(so_far), F.lit(0))))
        values.append("cumulative_units")
    place, stretch = F.pmod(number, F.lit(SIDE_BY_SIDE)), F.floor(number / F.lit(SIDE_BY_SIDE)).alias("_stretch")
    columns = {f"{value}_{i}": F.when(place == i, F.col(value)) for i in range(SIDE_BY_SIDE) for value in values}
    wide = rows.groupBy(stretch, "player_name").agg(*[F.sum(column).alias(name) for name, column in columns.items()])
    # A row per player and stretch of time, however many users there are.
    sums = rosters.join(F.broadcast(wide), "player_name").groupBy("user_id", "_stretch").agg(*[F.sum(name).alias(name) for name in columns])
    start = F.col("_stretch") * F.lit(SIDE_BY_SIDE)
    windows = F.array(*[F.struct(F.timestamp_seconds((start + i) * F.lit(seconds)).alias("window_start"), *[F.col(f"{value}_{i}").alias(value) for value in values])
                        for i in range(SIDE_BY_SIDE)])
    return sums.select("user_id", F.inline(windows)).where("units IS NOT NULL").select("window_start", "user_id", *values)
