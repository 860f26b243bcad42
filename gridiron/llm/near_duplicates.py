"""Near-duplicate documents by SetSketch registers, confirmed on full sets.

1. A document's set of word shingles is summed up in SetSketch registers: the
   minimum of exponentially distributed hashes, truncated to a power of a base
   close to 1. Registers of a union are the maxima of the parts', and equal
   registers are as likely as the sets are similar.
2. Documents with equal sets become one node. Nodes that agree on a band of
   registers are compared by their registers alone, with a joint likelihood:
   first all with the band's smallest node, then those not close to it with each
   other. Only what may be similar enough is linked, so texts that merely share
   a template never meet again.
3. Within each group so linked, all full sets are compared in blocks. A group
   larger than a block is first compared with one block of its own members, then
   what that leaves outside the group's largest component with all members. Only
   each block's components leave a task, never its pairs.

Two sets are linked if 100 * |intersection| >= percent * |union|.

Defined results: a null or empty text, or one of white space only, has an empty
set and stays alone. Equal texts belong together, whatever their number. A text
with fewer words than a shingle is one shingle. Repeated ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.session import stored

BANDS, BAND_ROWS = 32, 6
BASE, RATE, LARGEST = 1.001, 20.0, 2**16 - 1
BLOCK, BLOCK_SHINGLES = 512, 4_000_000  # full sets compared in one task
SKETCH_BLOCK = 1024
LINKS = 2_000_000  # links that one task joins into components
LEAST = 0.68  # four standard errors below a similarity of 0.8
CLOSE, FAR = 0.9, 0.55  # what is 0.8 like a node CLOSE to a third is at least FAR like that third
CHUNK_BYTES = 2_000_000

_BYTES = np.arange(256, dtype=np.uint64)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + np.uint64(32), _BYTES)
_SPACE = np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_RANDOM = np.random.default_rng(7)
_MULTIPLY = _RANDOM.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RANDOM.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``width`` words.

    Texts are joined into chunks of bytes; running sums of byte powers then give
    the hash of every word of a chunk at once.
    """
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "replace"))
        size += len(chunk[-1]) + 1
        if size >= CHUNK_BYTES:
            yield from _chunk_sets(chunk, width)
            chunk, size = [], 0
    if chunk:
        yield from _chunk_sets(chunk, width)


def _chunk_sets(chunk: list[bytes], width: int) -> Iterator[np.ndarray]:
    raw = np.frombuffer(b" " + b" ".join(chunk) + b" ", dtype=np.uint8)
    space = _SPACE[raw]
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER[raw] + np.uint64(1)) * powers(_FACTOR, len(raw)),
                                                             dtype=np.uint64)])
    words = scramble((sums[end] - sums[first]) * powers(_INVERSE, len(raw))[first])
    offsets = np.cumsum([1] + [len(t) + 1 for t in chunk])
    bounds = np.searchsorted(first, offsets)
    shingles = words
    for step in range(1, width):
        shingles = scramble(shingles[:-1] * np.uint64(3) + words[step:]) if len(shingles) > 1 else shingles[:0]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            yield np.unique(shingles[a:b - width + 1])
        elif b > a:
            yield np.array([xxhash.xxh64_intdigest(words[a:b].tobytes(), seed=int(b - a))], dtype=np.uint64)
        else:
            yield np.empty(0, np.uint64)


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    least = np.full(len(_MULTIPLY), 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(hashes), 1024):
        np.minimum(least, (hashes[i:i + 1024, None] * _MULTIPLY + _ADD).min(axis=0), out=least)
    exponential = -np.log1p(-np.minimum((least.astype(float) + 0.5) / 2.0**64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def band_keys(sketches: np.ndarray, band_rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of registers, for rows of registers."""
    bands = sketches.reshape(len(sketches), -1, band_rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for row in range(band_rows):
        keys = scramble(keys * np.uint64(65599) + bands[:, :, row] + np.uint64(1))
    return keys.astype(np.int64)


def _log_likelihood(above: np.ndarray, below: np.ndarray, u: np.ndarray, similarity: np.ndarray | float) -> np.ndarray:
    """Of so many larger and smaller registers, where ``u`` is the first set's share of both sizes."""
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    larger, smaller = chance(u - (1 - u) * similarity), chance((1 - u) - u * similarity)
    equal = len(_MULTIPLY) - above - below
    return above * np.log(larger) + below * np.log(smaller) + equal * np.log(np.clip(1 - larger - smaller, 1e-9, 1))


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity, given which registers are larger, smaller or equal."""
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    return grid[0, _log_likelihood(above, below, (size_a / (size_a + size_b))[:, None], grid).argmax(axis=1)]


def maybe_alike(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float = LEAST) -> np.ndarray:
    """Whether the most likely similarity of each row of ``a`` to each of ``b`` is ``least`` or more.

    The likelihood has one peak, so its slope at ``least`` tells on which side that lies.
    """
    above, below = np.zeros((2, len(a), len(b)), dtype=np.int16)
    for left, right in zip(a.T, b.T):
        above += left[:, None] > right[None, :]
        below += left[:, None] < right[None, :]
    u = size_a[:, None] / (size_a[:, None] + size_b[None, :])
    return _log_likelihood(above, below, u, least + 0.005) >= _log_likelihood(above, below, u, least - 0.005)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links (a, b), and the smallest node of its component."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[:len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(root, np.maximum(root[left], root[right]), np.minimum(root[left], root[right]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def block_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component among all of them."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    hashes, where = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count > 1
    where, column = where[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    where, column = where[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    for begin in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [begin, begin + 4096])
        held = np.zeros((n, 4096), dtype=np.float32)
        held[where[a:b], column[a:b] - begin] = 1
        common += held @ held.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    root = np.full(n, -1)
    for i in range(n):
        edge = np.array([i]) if root[i] < 0 else np.empty(0, int)
        while len(edge):
            root[edge] = i
            edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
    return root


def components(links: DataFrame) -> DataFrame:
    """Connected components of (a, b): returns (node, root), root the smallest node.

    Every partition of up to ``LINKS`` links is contracted to trees of one level on
    its own. Where there are more partitions, large-star and small-star steps
    alternate with that until the links form stars. Minima are pre-aggregated, and
    every step is stored, so neither a node with very many links nor a lost
    executor holds the loop up.
    """

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch.to_numpy(np.int64) for batch in batches]
        nodes, roots = forest(*np.concatenate([np.empty((0, 2), np.int64), *found]).T)
        yield pd.DataFrame({"a": nodes, "b": roots})[nodes != roots]

    def star(edges: DataFrame, large: bool) -> DataFrame:
        if large:
            edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        near = edges.join(low, "a")
        out = (near.where("b > a") if large else near).select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not large:
            out = out.unionAll(low.select("a", F.col("low").alias("b")))
        return out.where("a <> b").distinct()

    edges, before = stored(links.where("a <> b").select("a", "b")), None
    while True:
        tasks = -(-edges.count() // LINKS)
        edges = stored(edges.coalesce(max(1, tasks)).mapInPandas(contract, "a long, b long"))
        if tasks <= 1:
            break
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        edges = stored(star(star(edges, True), False))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))


def dealt(rows: DataFrame, key: str, block: int, weight: Column | None = None) -> DataFrame:
    """Deal rows (key, node, outside, ...) to tasks in which each row outside meets all others of its key.

    A key of up to ``block`` rows is one task. Of a larger one, blocks of all rows
    meet blocks of the rows outside. ``weight`` says for how many rows a large row counts.
    """
    weight = F.lit(1) if weight is None else weight
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.sum(weight).alias("_all"),
                                   F.sum(F.when(F.col("outside"), weight)).alias("_outside"))
    counts = counts.where("_rows > 1 AND _outside > 0").select(
        key, F.ceil(F.col("_all") / F.lit(block)).alias("_blocks"), F.ceil(F.col("_outside") / F.lit(block)).alias("_parts"))

    def task(number, part, outside):
        return F.struct(F.xxhash64(key, number, part).alias("task"), outside.alias("outside"))

    def every(count: str):
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    number, part = F.pmod(F.xxhash64("node"), F.col("_blocks")), F.pmod(F.xxhash64("node", F.lit(1)), F.col("_parts"))
    many = F.concat(F.transform(every("_parts"), lambda p: task(number, p, F.lit(False))),
                    F.transform(F.filter(every("_blocks"), lambda _: F.col("outside")), lambda b: task(b, part, F.lit(True))))
    zero = F.lit(0).cast("long")
    tasks = F.when(F.col("_blocks") == 1, F.array(task(zero, zero, F.col("outside")))).otherwise(many)
    kept = [c for c in rows.columns if c not in (key, "outside")]
    return rows.join(counts, key).select(*kept, F.inline(tasks))


def compare_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each ``task`` of (task, node, hashes): every row to the first of its component."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, nodes, sets = None, [], []

        def links() -> pd.DataFrame:
            root = block_components(sets, percent) if len(sets) > 1 else np.zeros(len(sets), int)
            ids = np.array(nodes, dtype=np.int64)
            return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(root))]

        for batch in batches:
            for key, node, hashes in zip(batch["task"], batch["node"], batch["hashes"]):
                if key != task:
                    yield links()
                    task, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(np.frombuffer(hashes, dtype=np.uint64))
        yield links()

    return rows.repartition("task").sortWithinPartitions("task").mapInPandas(compare, "a long, b long")


def row_key() -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def grouped_rows(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, row, size, first) for every row: ``first`` is (no_id, doc_id, row) of the first row of its component."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text").to_pylist(), width))
            keys = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                 pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "row", "size", "node", "sketch"])

    sketches = stored(documents.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text")
                      .mapInArrow(sketch, "doc_id long, row long, size long, node long, sketch binary"))
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    nodes = stored(sketches.where("size > 0").groupBy("node")
                   .agg(F.min(own).alias("first"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    groups = candidate_groups(nodes)
    firsts = nodes.select("node", "first")
    members = nodes.select("node", "size", F.col("first.row").alias("row")).join(groups, "node")
    joined = components(confirmed_links(documents, members, width, percent))
    lowest = joined.join(firsts, "node").groupBy("root").agg(F.min("first").alias("lowest"))
    final = (firsts.join(joined.join(lowest, "root").select("node", "lowest"), "node", "left")
             .select("node", F.coalesce("lowest", "first").alias("first")))
    return (sketches.join(final, "node", "left")
            .select("doc_id", "row", "size", F.when(F.col("size") > 0, F.col("first")).otherwise(own).alias("first")))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links.
    """
    return grouped_rows(documents, width, percent).select(
        "doc_id", F.col("size").alias("n_shingles"), F.col("first.doc_id").alias("component_id"))


def keep_first(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id.

    Groups hold rows, not ids: different texts with one id all stay, and copies
    without an id leave one. Rows equal in id and text count as one row.
    """
    first = grouped_rows(documents, width, percent).where("row = first.row").select(F.col("row").alias("_row"))
    return documents.withColumn("_row", row_key()).join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def candidate_groups(nodes: DataFrame, band_rows: int = BAND_ROWS) -> DataFrame:
    """Groups (node, group) of nodes that agree on a band and may be similar.

    All nodes of a band are compared with its smallest node, the leader. Those
    that are not ``CLOSE`` to it are compared with each other. The distance
    1 - similarity obeys the triangle inequality: what is similar to a node close
    to the leader is at least ``FAR`` like the leader, so only such nodes are
    compared with the nodes close to it.
    """

    @F.pandas_udf("array<long>")
    def bands(sketches: pd.Series) -> pd.Series:
        rows = np.frombuffer(b"".join(sketches), dtype=np.uint16).reshape(len(sketches), -1)
        return pd.Series(list(band_keys(rows, band_rows)))

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(s), dtype=np.uint16).reshape(len(s), -1) for s in (a, b))
        return pd.Series(joint_similarity(left, right, size_a.to_numpy(float), size_b.to_numpy(float)))

    left = nodes.select("node", "size", "sketch")
    right = left.select(F.col("node").alias("leader"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    rows = nodes.select("node", F.explode(bands("sketch")).alias("band"))
    leaders = (rows.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where("leader < last").drop("last"))
    pairs = stored(rows.join(leaders, "band").where("node <> leader"))
    scores = stored(pairs.select("node", "leader").distinct().join(left, "node").join(right, "leader")
                    .select("node", "leader", similarity("sketch", "sketch_b", "size", "size_b").alias("alike")))
    close = F.col("alike") >= CLOSE
    in_band = pairs.join(scores.where(~close), ["node", "leader"]).select(
        F.xxhash64("band").alias("key"), "node", F.lit(True).alias("outside"))
    by_leader = scores.where(F.col("alike") >= FAR).select(F.xxhash64("leader", F.lit(1)).alias("key"), "node", (~close).alias("outside"))
    # A band's rows are all outside; those of a leader count only if nodes close to it are among them.
    useful = by_leader.groupBy("key").agg(F.every("outside").alias("_alone")).where("NOT _alone").select("key")
    tasks = dealt(in_band.unionAll(by_leader.join(useful, "key", "left_semi")), "key", SKETCH_BLOCK)
    found = compare_sketches(tasks.join(left, "node"))
    return components(scores.where(F.col("alike") >= LEAST).select(F.col("node").alias("a"), F.col("leader").alias("b"))
                      .unionAll(found)).withColumnRenamed("root", "group")


def compare_sketches(rows: DataFrame) -> DataFrame:
    """Links (a, b) between nodes of one ``task`` that may be similar: (task, node, outside, size, sketch)."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, held = None, []

        def links() -> pd.DataFrame:
            if len(held) < 2:
                return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
            nodes, outside, size = (np.array(c) for c in list(zip(*held))[:3])
            sketches = np.frombuffer(b"".join(row[3] for row in held), dtype=np.uint16).reshape(len(held), -1)
            alike = maybe_alike(sketches[outside], sketches, size[outside].astype(float), size.astype(float))
            a, b = np.nonzero(alike)
            node, root = forest(nodes[outside][a], nodes[b])
            return pd.DataFrame({"a": node, "b": root})[node != root]

        for batch in batches:
            for key, *row in zip(batch["task"], batch["node"], batch["outside"], batch["size"], batch["sketch"]):
                if key != task:
                    yield links()
                    task, held = key, []
                held.append(row)
        yield links()

    return (rows.select("task", "node", "outside", "size", "sketch").repartition("task").sortWithinPartitions("task")
            .mapInPandas(compare, "a long, b long"))


def confirmed_links(documents: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between members (node, row, size, group) whose full sets are similar enough."""

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["node", "group", "blocks"]].assign(hashes=[s.tobytes() for s in shingle_sets(batch["text"], width)])

    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)), F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)))
    members = members.join(members.groupBy("group").agg(blocks.alias("blocks")), "group").drop("size")
    texts = documents.select(row_key().alias("row"), "text").join(members, "row").select("node", "group", "blocks", "text")
    sets = stored(texts.mapInPandas(full_sets, "node long, group long, blocks long, hashes binary")
                  .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))
    # Block 0 of a group is compared with each of its blocks.
    tasks = F.when(F.col("block") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = stored(compare_blocks(
        sets.withColumn("_with", F.explode(tasks)).select(F.xxhash64("group", "_with").alias("task"), "node", "hashes"), percent))
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return links
    rooted = (large.select("group", "node", "blocks", "hashes").join(components(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    counts = rooted.groupBy("group", "root").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("group").agg(F.max(F.struct("n", "root"))["root"].alias("main"))
    marked = rooted.join(main, "group").select("group", "node", (F.col("root") != F.col("main")).alias("outside"), "hashes")
    weight = F.greatest(F.lit(1), F.octet_length("hashes") / F.lit(8 * BLOCK_SHINGLES // BLOCK))
    return links.unionAll(compare_blocks(dealt(marked, "group", BLOCK, weight), percent))
