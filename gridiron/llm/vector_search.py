"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are spread over shards by hash. A shard's tree splits at the median of its
widest axis, and each node keeps the tight bounding box of its vectors, which
bounds the inner product with a query from above. A query visits leaves from the
best bound down until no bound reaches its k-th best score. Queries first search
one shard; the k-th score found there then prunes the search of all others.

Defined results: null vectors, and vectors with null, NaN or infinite components,
take no part; vectors of another length than the query's are no candidates. Ties
go to the smaller id. Repeated rows are candidates of their own; a query skips
only its own row. A query with fewer than k candidates returns them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.session import stored

LEAF_ROWS = 128
SHARD_ROWS = 16_384
QUERY_ROWS = 2_048


class Tree:
    """KD-tree over the rows of ``points``; its leaves are slices of ``order``."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.leaves: list[tuple[int, int]] = []
        low, high = [], []
        todo = [(0, len(points))]
        while todo:
            begin, end = todo.pop()
            rows = points[self.order[begin:end]]
            box = rows.min(axis=0), rows.max(axis=0)
            axis = int((box[1] - box[0]).argmax())
            if end - begin <= LEAF_ROWS or box[0][axis] == box[1][axis]:
                self.leaves.append((begin, end))
                low.append(box[0])
                high.append(box[1])
                continue
            middle = (end - begin) // 2
            part = np.argpartition(rows[:, axis], middle)
            self.order[begin:end] = self.order[begin:end][part]
            todo += [(begin, begin + middle), (begin + middle, end)]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product that each leaf's box allows each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def best_scores(points: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, own: np.ndarray,
                reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (query number, id, score), best first; scores under ``reach`` may be left out.

    ``rows`` and ``own`` number the rows of candidates and queries, to skip a query's own row.
    """
    tree = Tree(points)
    bounds = tree.bounds(queries)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    reach = reach.astype(float).copy()
    number, found, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    active = np.arange(len(queries))
    for turn in range(len(tree.leaves)):
        leaf = visits[active, turn]
        active, leaf = (a[bounds[active, leaf] >= reach[active]] for a in (active, leaf))
        if not len(active):
            break
        new = [(number, found, score)]
        for at in np.unique(leaf):
            members = tree.order[slice(*tree.leaves[at])]
            asking = active[leaf == at]
            for part in np.split(members, range(4096, len(members), 4096)):
                products = queries[asking] @ points[part].T
                q, c = np.nonzero((products >= reach[asking, None]) & (rows[part][None, :] != own[asking, None]))
                new.append((asking[q], ids[part][c], products[q, c]))
        number, found, score = (np.concatenate(parts) for parts in zip(*new))
        order = np.lexsort((found, -score, number))
        number, found, score = number[order], found[order], score[order]
        rank = np.arange(len(number)) - np.searchsorted(number, number)
        full = number[rank == k - 1]
        reach[full] = np.maximum(reach[full], score[rank == k - 1])
        number, found, score = number[rank < k], found[rank < k], score[rank < k]
    return number, found, score


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Best ``k`` rows for each query among ``vectors`` (id, vector of doubles).

    Returns query_row, query_id, rank (from 1), id and score. Scores are exact
    for whole-numbered components whose products sum to less than 2**53.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = stored(vectors.where(usable & F.col("id").isNotNull()).where(F.size("vector") > 0)
                   .select(F.monotonically_increasing_id().alias("row"), "id", "vector", is_query.alias("asks")))
    n = whole.count()
    shards, parts = max(1, -(-n // SHARD_ROWS)), max(1, -(-whole.where("asks").count() // QUERY_ROWS))
    placed = whole.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    queries = placed.where("asks").withColumn("part", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(parts)).cast("int"))
    near = stored(search(placed, queries.withColumn("reach", F.lit(float("-inf"))), parts, k))
    # The k-th score of the first shard bounds what the other shards have to find.
    kth = near.groupBy("query_row").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    onward = (queries.join(kth, queries["row"] == kth["query_row"], "left").drop("query_row")
              .withColumn("reach", F.coalesce("kth", F.lit(float("-inf")))).drop("kth")
              .withColumn("_to", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .where(F.col("_to") != F.col("shard")).drop("shard").withColumnRenamed("_to", "shard"))
    found = near.unionAll(search(placed, onward, parts, k))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(placed: DataFrame, queries: DataFrame, parts: int, k: int) -> DataFrame:
    """Search each shard for the queries sent to it, ``parts`` groups of them at a time."""

    def find(points: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        asking = asking.rename(columns=lambda name: name.removeprefix("q_"))
        out = []
        lengths, wanted = points["vector"].map(len), asking["vector"].map(len)
        for length in sorted(set(lengths) & set(wanted)):
            p, q = points[lengths == length], asking[wanted == length]
            number, found, score = best_scores(
                np.stack(p["vector"]).astype(float), p["id"].to_numpy(), p["row"].to_numpy(),
                np.stack(q["vector"]).astype(float), q["row"].to_numpy(), q["reach"].to_numpy(float), k)
            out.append(pd.DataFrame({"query_row": q["row"].to_numpy()[number], "query_id": q["id"].to_numpy()[number],
                                     "id": found, "score": score}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query_row", "query_id", "id", "score"])

    copies = placed.select("row", "id", "vector", "shard", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    # New names keep the two sides apart, as both come from the same table.
    asking = queries.select(*[F.col(c).alias(f"q_{c}") for c in ("row", "id", "vector", "reach", "shard", "part")])
    return (copies.groupBy("shard", "part").cogroup(asking.groupBy("q_shard", "q_part"))
            .applyInPandas(find, "query_row long, query_id long, id long, score double"))
