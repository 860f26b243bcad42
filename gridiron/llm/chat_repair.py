"""Chat formatting with minimum-cost repair of roles.

A legal chat may open with one system turn; then user and assistant alternate,
user first, and an assistant turn comes last. Dynamic programming over this
automaton finds the cheapest way to make a conversation legal: keep a turn, merge
it into the turn before, give it another role, or insert an empty turn first.

The cost of a stretch of turns is a small matrix, from the state before it to the
state after, and matrices of consecutive stretches combine by a (min, +) product.
So a conversation of any length may be spread over many tasks: turns are sorted
by conversation, each task sums up its own stretches, and the few states at the
borders between tasks settle where each stretch begins and ends.

Defined results: null or unknown roles count as a turn that fits neither role, so
they are relabelled or merged; null text is empty. Turns with equal numbers are
ordered by role and text. Turns without conversation id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.session import stored

ROLES = ("system", "user", "assistant")
# States: nothing yet, then the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 2.0, 3.0, 5.0
FAR = 1e15


def moves(role: str | None) -> list[tuple[int, int, float, str, int]]:
    """What a turn of ``role`` may do: (state before, state after, cost, action, inserted state)."""
    own = ROLES.index(role) + 1 if role in ROLES else -1
    found = []
    for before in range(4):
        for after in LEGAL[before]:
            found.append((before, after, 0.0 if after == own else RELABEL, "keep" if after == own else "relabel", 0))
        if before != START:
            found.append((before, before, MERGE + (0.0 if before == own else RELABEL), "merge", 0))
        for between in LEGAL[before]:
            for after in LEGAL[between]:
                if after == own:
                    found.append((before, after, INSERT, "insert", between))
    return found


MOVES = {role: moves(role) for role in (*ROLES, None)}


def step_matrix(role: str | None) -> np.ndarray:
    matrix = np.full((4, 4), FAR)
    for before, after, cost, _, _ in MOVES[role]:
        matrix[before, after] = min(matrix[before, after], cost)
    return matrix


STEPS = {role: step_matrix(role) for role in (*ROLES, None)}


def known(role: object) -> str | None:
    text = role.strip().lower() if isinstance(role, str) else None
    return text if text in ROLES else None


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """(min, +) product: the cost of one stretch followed by another."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), FAR)


def stretch_cost(roles: list[str | None]) -> np.ndarray:
    total = np.where(np.eye(4, dtype=bool), 0.0, FAR)
    for role in roles:
        total = combine(total, STEPS[role])
    return total


def path_costs(roles: list[str | None], begin: int) -> np.ndarray:
    """Least cost of reaching each state from ``begin``."""
    cost = [FAR] * 4
    cost[begin] = 0.0
    for role in roles:
        after = [FAR] * 4
        for source, target, price, _, _ in MOVES[role]:
            after[target] = min(after[target], cost[source] + price)
        cost = after
    return np.array(cost)


def ending(costs: np.ndarray) -> np.ndarray:
    """Costs by last state, with the empty answer that a conversation without one gets."""
    closing = np.array([FAR, 2 * INSERT, INSERT, 0.0])
    return costs + closing


def cheapest_path(roles: list[str | None], begin: int, end: int) -> list[tuple[int, str, int]]:
    """(state after, action, inserted state) for each turn, from state ``begin`` to ``end``."""
    cost = [FAR] * 4
    cost[begin] = 0.0
    back = []
    for role in roles:
        best, how = [FAR] * 4, [None] * 4
        for move in MOVES[role]:
            before, after, price = move[:3]
            if cost[before] + price < best[after]:
                best[after], how[after] = cost[before] + price, move
        cost = best
        back.append(how)
    path = []
    for how in reversed(back):
        before, after, _, action, inserted = how[end]
        path.append((after, action, inserted))
        end = before
    return path[::-1]


def repair_chats(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "\n<|end|>\n",
                 joint: str = "\n") -> DataFrame:
    """Repair (conv_id, turn, role, text) and render it.

    Returns one row per piece of the repaired chat: conv_id, turn (of the turn
    it comes from, or is inserted for), ``piece`` (order within the turn), role,
    action (keep, relabel, merge, insert, close), text, ``rendered`` and
    ``place``. The rendered pieces of a conversation, in order of ``place``, are
    its formatted text.
    """
    ordered = [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text")]
    laid = stored(turns.select("conv_id", "turn", "role", "text").repartitionByRange(*ordered).sortWithinPartitions(*ordered))

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cost matrices of this task's first and last conversation, which may go on elsewhere."""
        first = last = None
        for last in conversations(batches):
            first = first or last
        edges = [e for e in (first, last if last is not first else None) if e is not None]
        yield pd.DataFrame([(TaskContext.get().partitionId(), i, conv is None, conv or 0,
                             stretch_cost([known(t[2]) for t in part]).ravel().tolist())
                            for i, (conv, part) in enumerate(edges)], columns=["part", "place", "none", "conv", "cost"])

    borders = laid.mapInPandas(sum_up, "part int, place int, none boolean, conv long, cost array<double>").collect()
    entries, exits = border_states(sorted(borders, key=lambda r: (r["part"], r["place"])))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        me = TaskContext.get().partitionId()

        def settle(conv: int | None, part: list[tuple], first: bool, last: bool) -> list[tuple]:
            begin = entries.get((me, conv), START) if first else START
            roles = [known(t[2]) for t in part]
            goes_on = last and (me, conv) in exits
            end = exits[me, conv] if goes_on else int(ending(path_costs(roles, begin)).argmin())
            return pieces(part, cheapest_path(roles, begin, end), not goes_on, opening, closing, joint, begin)

        rows: list[tuple] = []
        held, count, done = None, 0, me << 40
        for conversation in conversations(batches):
            if held:
                rows += settle(*held, count == 1, False)
            held, count = conversation, count + 1
            if len(rows) >= 5000:
                yield frame(rows, done)
                rows, done = [], done + len(rows)
        if held:
            rows += settle(*held, count == 1, True)
        yield frame(rows, done)

    return laid.mapInPandas(render, "conv_id long, turn long, piece int, role string, action string, text string, "
                                    "rendered string, place long")


def border_states(borders: list) -> tuple[dict, dict]:
    """States in which conversations that span tasks enter and leave each of them."""
    entries: dict = {}
    exits: dict = {}
    chains: list[list] = []
    for row in borders:
        key = None if row["none"] else row["conv"]
        if chains and chains[-1][-1][1] == key:
            chains[-1].append((row["part"], key, np.array(row["cost"]).reshape(4, 4)))
        else:
            chains.append([(row["part"], key, np.array(row["cost"]).reshape(4, 4))])
    for chain in chains:
        costs = [np.where(np.arange(4) == START, 0.0, FAR)]
        for _, _, matrix in chain:
            costs.append((costs[-1][:, None] + matrix).min(axis=0))
        state = int(ending(costs[-1]).argmin())
        for i in range(len(chain) - 1, -1, -1):
            part, key, matrix = chain[i]
            if i < len(chain) - 1:
                exits[part, key] = state
            state = int((costs[i] + matrix[:, state]).argmin())
            if i:
                entries[part, key] = state
    return entries, exits


def conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, list[tuple]]]:
    """Consecutive turns (conv_id, turn, role, text) of one conversation, as they lie in a task."""

    def whole(column: pd.Series) -> list[int | None]:
        return [None if pd.isna(v) else int(v) for v in column]

    turns = (turn for batch in batches
             for turn in zip(whole(batch["conv_id"]), whole(batch["turn"]), batch["role"], batch["text"]))
    for conv, part in groupby(turns, key=lambda turn: turn[0]):
        yield conv, list(part)


def frame(rows: list[tuple], begin: int) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["conv_id", "turn", "piece", "role", "action", "text", "rendered"])
    return out.astype({"conv_id": "Int64", "turn": "Int64"}).assign(place=range(begin, begin + len(rows)))


def pieces(part: list[tuple], path: list[tuple[int, str, int]], ends: bool, opening: str, closing: str,
           joint: str, begin: int) -> list[tuple]:
    """Rendered rows. A turn is closed where the next one opens, as a merge may still extend it."""
    rows, before = [], begin

    def add(piece: int, state: int, action: str, text: str, rendered: str) -> None:
        rows.append((conv, turn, piece, ROLES[state - 1], action, text, rendered))

    for (conv, turn, _, text), (state, action, inserted) in zip(part, path):
        text = text if isinstance(text, str) else ""
        ended = closing if before != START else ""
        if action == "merge":
            add(1, state, action, text, joint + text)
        else:
            if action == "insert":
                add(0, inserted, action, "", ended + opening.format(role=ROLES[inserted - 1]))
                action, ended = "keep", closing
            add(1, state, action, text, ended + opening.format(role=ROLES[state - 1]) + text)
        before = state
    if ends:
        piece = 2
        while before != ASSISTANT:
            before = USER if before == SYSTEM else ASSISTANT
            add(piece, before, "close", "", closing + opening.format(role=ROLES[before - 1]))
            piece += 1
        rows[-1] = (*rows[-1][:6], rows[-1][6] + closing)
    return rows
