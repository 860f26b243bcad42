"""Merkle manifest of a dataset, with a proof for every row.

Leaves of each part stand in order and are hashed in pairs, level by level, up to
the part's root; the parts' roots are hashed likewise up to the manifest's root. A
node that is left alone at the end of a level is hashed by itself.

1. Trees are built in blocks of ``2 ** BLOCK_LEVELS`` nodes, many levels at once.
2. Every node then points to its parent and holds its sibling's digest as a
   segment. Joining the table of pointers with itself doubles the distance to the
   ancestor and appends that ancestor's segment, so after as many rounds as the
   tree's height has binary digits every leaf reaches the root with its whole proof.

Defined results: a part of one leaf has that leaf as its root; repeated and null
ids are leaves of their own, in the order of their digests; an empty table has no
root and no proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.operators.ranking import global_row_number
from gridiron.session import stored

BLOCK_LEVELS = 10
SMALL_ROWS = 10_000  # tables of so few rows are sent to every task
TOP, SUBROOT = -1, -1  # the tree above the parts, and the level by which it knows a part's root

_NODE = "tree long, height int, level int, pos long, digest binary, id long, changed binary"
_BUILT = _NODE + ", side string, sibling binary"


def row_digest(fields: Sequence[Column]) -> Column:
    """Hex SHA-256 of fields, each as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def joined_digest(*parts: bytes) -> bytes:
    """Digest of digests, which are concatenated as hexadecimal text."""
    return hashlib.sha256(b"".join(parts).hex().encode()).digest()


def tree_height(leaves: Column) -> Column:
    """Levels above so many leaves until one node remains."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0).cast("int")


def send_if_small(table: DataFrame) -> DataFrame:
    """``table`` for a join: broadcast up to ``SMALL_ROWS`` rows, else left to the planner."""
    return F.broadcast(table) if len(table.select(F.lit(1)).head(SMALL_ROWS + 1)) <= SMALL_ROWS else table


def build_trees(leaves: DataFrame, tallest: int) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots with their siblings, and the roots, of trees over (tree, height, pos, digest, id, changed)."""

    def climb(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in _BUILT.split(", ")]
        key, held = None, []

        def nodes() -> pd.DataFrame:
            out = []
            if held:
                (tree, height, base), rows = key[:3], held
                for level in range(base, min(base + BLOCK_LEVELS, height)):
                    above = []
                    for i in range(0, len(rows), 2):
                        pair = rows[i:i + 2]
                        for (pos, digest, *own), side, other in zip(pair, "RL" if len(pair) > 1 else "-", reversed(pair)):
                            out.append((tree, height, level, pos, digest, *own, side, other[1] if len(pair) > 1 else None))
                        above.append((pair[0][0] // 2, joined_digest(*[row[1] for row in pair]), None, None))
                    rows = above
                top = min(base + BLOCK_LEVELS, height)
                out += [(tree, height, top, *row, None, None) for row in rows]
            frame = pd.DataFrame(out, columns=columns)
            return frame.assign(id=frame["id"].astype("Int64"))

        for batch in batches:
            for tree, height, level, pos, digest, own, changed in batch.itertuples(index=False, name=None):
                at = (tree, height, level, pos >> BLOCK_LEVELS)
                if at != key:
                    yield nodes()
                    key, held = at, []
                held.append((pos, digest, None if pd.isna(own) else int(own), changed))
        yield nodes()

    level, built, nodes = 0, [], leaves.select(*[F.lit(0).alias("level") if c == "level" else c for c in
                                                 (part.split()[0] for part in _NODE.split(", "))])
    while True:
        block = F.shiftright("pos", BLOCK_LEVELS)
        found = stored(nodes.repartition("tree", block).sortWithinPartitions("tree", "pos").mapInPandas(climb, _BUILT))
        built.append(found)
        level += BLOCK_LEVELS
        if level >= tallest:
            break
        nodes = found.where("side IS NULL AND level < height").drop("side", "sibling")
    every = built[0]
    for found in built[1:]:
        every = every.unionAll(found)
    return every.where("side IS NOT NULL"), every.where("side IS NULL AND level = height")


def pointers(nodes: DataFrame) -> DataFrame:
    """Every node with its parent as the ancestor, and its sibling as the segment towards it."""
    last = F.col("level") + 1 == F.col("height")
    top = F.col("tree") == TOP
    return nodes.select(
        F.when(top & (F.col("level") == 0), F.col("id")).otherwise(F.col("tree")).alias("tree"),
        F.when(top & (F.col("level") == 0), SUBROOT).otherwise(F.col("level")).alias("level"),
        F.when(top & (F.col("level") == 0), 0).otherwise(F.col("pos")).alias("pos"),
        F.when(~(top & last), F.col("tree")).alias("to_tree"),
        F.when(last, SUBROOT).otherwise(F.col("level") + 1).alias("to_level"),
        F.shiftright("pos", 1).alias("to_pos"), "side", F.coalesce("sibling", F.lit(b"")).alias("siblings"),
        "digest", "id", "changed")


def jump(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Move every row's ancestor on to that ancestor's own, and append its segment."""
    ahead = table.select(F.col("tree").alias("to_tree"), F.col("level").alias("to_level"), F.col("pos").alias("to_pos"),
                         F.struct("to_tree", "to_level", "to_pos", "side", "siblings").alias("_next"))
    moved = rows.join(send_if_small(ahead), ["to_tree", "to_level", "to_pos"], "left")
    kept = [c for c in rows.columns if c not in ("to_tree", "to_level", "to_pos", "side", "siblings")]
    return moved.select(*kept, "_next.to_tree", "_next.to_level", "_next.to_pos",
                        F.concat("side", F.coalesce("_next.side", F.lit(""))).alias("side"),
                        F.concat("siblings", F.coalesce("_next.siblings", F.lit(b""))).alias("siblings"))


def fold(leaf: pd.Series, sides: pd.Series, siblings: pd.Series) -> pd.DataFrame:
    """Digest of each proof, and the root that leaf and proof lead to."""
    out = []
    for node, path, held in zip(leaf, sides, siblings):
        at = 0
        for side in path:
            other = held[at:at + 32] if side != "-" else b""
            node = joined_digest(other, node) if side == "L" else joined_digest(node, other)
            at += len(other)
        out.append((joined_digest(held).hex(), node.hex()))
    return pd.DataFrame(out, columns=["proof_sha256", "folded_root"])


def prove_rows(rows: DataFrame) -> DataFrame:
    """Proofs for (id, part, leaf, changed): hex digests, ``changed`` that of a row altered later, or null.

    Leaves stand in order of ``id`` within their part, parts in their own order, null
    first. Returns id, leaf, subroot, root, proof_sha256, folded_root (from the changed
    leaf, where there is one) and verified.
    """
    spark = rows.sparkSession
    rows = stored(rows.select(F.col("id").cast("long"), "part", F.unhex("leaf").alias("digest"), F.unhex("changed").alias("changed")))
    ranked = global_row_number(rows, [F.asc("part"), F.asc("id"), F.asc("digest")])
    parts = stored(ranked.groupBy("part").agg(F.min("rank").alias("tree"), tree_height(F.count(F.lit(1))).alias("height")))
    tallest = parts.agg(F.max("height")).first()[0]
    if tallest is None:
        return spark.createDataFrame([], "id long, leaf string, subroot string, root string, proof_sha256 string, "
                                         "folded_root string, verified boolean")
    # A part's tree is known by the rank of its first leaf.
    leaves = (ranked.join(send_if_small(parts.withColumnRenamed("part", "_part")), F.col("part").eqNullSafe(F.col("_part")))
              .withColumn("pos", F.col("rank") - F.col("tree")))
    nodes, subroots = build_trees(leaves, tallest)
    several = parts.count()
    tops = global_row_number(subroots.select(F.col("tree").alias("id"), "digest"), [F.asc("id")]).select(
        F.lit(TOP).cast("long").alias("tree"), tree_height(F.lit(several)).alias("height"), (F.col("rank") - 1).alias("pos"),
        "digest", "id", F.lit(None).cast("binary").alias("changed"))
    above = (several - 1).bit_length()
    top_nodes, root = build_trees(tops, above)
    root = root.first()["digest"].hex()

    table = pointers(nodes.unionAll(top_nodes))
    # The leaf of a part of one is the part's root.
    alone = subroots.where("height = 0").select(
        "tree", F.lit(0).alias("level"), "pos", F.col("tree").alias("to_tree"), F.lit(SUBROOT).alias("to_level"),
        F.lit(0).cast("long").alias("to_pos"), F.lit("").alias("side"), F.lit(b"").alias("siblings"), "digest", "id", "changed")
    found = table.where("level = 0").where(F.col("tree") != TOP).unionAll(alone).drop("level", "pos")
    table = table.drop("digest", "id", "changed")
    distance = 1
    while distance < tallest + above + 1:
        # Leaves stand a multiple of the distance below the ancestors that they meet from now on.
        table = stored(table.where((F.col("level") % distance == 0) | (F.col("tree") == TOP) | (F.col("level") == SUBROOT)))
        found = jump(found, table)
        table = jump(table, table)
        distance *= 2
    proven = found.select("id", F.lower(F.hex("digest")).alias("leaf"), "tree",
                          F.pandas_udf(fold, "proof_sha256 string, folded_root string")(F.coalesce("changed", "digest"), "side", "siblings").alias("_fold"))
    roots = subroots.select("tree", F.lower(F.hex("digest")).alias("subroot"))
    return proven.join(send_if_small(roots), "tree").select(
        "id", "leaf", "subroot", F.lit(root).alias("root"), "_fold.proof_sha256", "_fold.folded_root",
        (F.col("_fold.folded_root") == root).alias("verified"))
