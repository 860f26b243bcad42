"""Reproducible global shuffle into shards by a keyed permutation of row numbers.

Rows are numbered 0..n-1 in the order of a hash of their values. A four-round
Feistel network permutes the numbers, walking along its cycle while a result
falls outside 0..n-1. The permuted number alone gives shard and slot, so the place of
any row can be computed, and the order reversed, without looking at the others.

Defined results: the order covers all columns given, so only rows equal in all
of them can swap places, which changes nothing. Nulls are values like any other.
An empty table stays empty. Further columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 4


def mix(values: np.ndarray, key: int) -> np.ndarray:
    """64-bit finaliser used as the round function."""
    with np.errstate(over="ignore"):
        h = values + np.uint64((key * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Permutation of 0..n-1 applied to ``numbers`` (or undone)."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [seed * ROUNDS + r for r in range(ROUNDS)]
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ (mix(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (mix(right, key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def shuffled_number(number: Column, n: int, seed: int) -> Column:
    """Permuted place of each 0-based row ``number`` among ``n`` rows."""

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy(), n, seed))

    return place(number)


def number_rows(rows: DataFrame, order: Sequence[str | Column], name: str, cells: int) -> tuple[DataFrame, int]:
    """Number rows from 0 by the hash of ``order``; returns them and their count.

    High bits of the hash cut the rows into ``cells`` even ranges. Their counts
    give each range its first number, so no sort spans more than one range and
    the numbers depend neither on ``cells`` nor on how the input is split.
    """
    columns = [F.col(c) if isinstance(c, str) else c for c in order]
    high = F.shiftright("_hash", 48) + F.lit(32768)
    celled = (rows.withColumn("_hash", F.xxhash64(*columns))
              .withColumn("_cell", F.floor(high * F.lit(cells) / F.lit(65536)).cast("int")))
    counts = {r["_cell"]: r["count"] for r in celled.groupBy("_cell").count().collect()}  # at most ``cells`` rows
    first, total = [], 0
    for cell in sorted(counts):
        first.append((cell, total))
        total += counts[cell]
    starts = rows.sparkSession.createDataFrame(first, "_cell int, _first long")
    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_hash", *columns))
    numbered = (celled.withColumn("_place", place).join(F.broadcast(starts), "_cell")
                .withColumn(name, F.col("_first") + F.col("_place") - 1)
                .drop("_hash", "_cell", "_place", "_first"))
    return numbered, total


def shard_rows(rows: DataFrame, shards: int, order: Sequence[str | Column], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. ``order`` must tell apart all rows
    that differ, for the shuffle to be the same on every run.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    parallel = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered, n = number_rows(rows, order, "_row", min(65536, 4 * parallel))
    placed = numbered.withColumn("_to", shuffled_number(F.col("_row"), max(1, n), seed))
    return (placed.withColumn("shard", F.pmod("_to", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_to") / F.lit(shards)).cast("long"))
            .drop("_row", "_to"))
