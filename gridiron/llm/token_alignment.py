"""Alignment of two tokenizers' tokens on the same texts, with how typical each link is.

1. A text is encoded in full by a byte-level BPE and by a piece model. Words recur,
   and neither tokenizer has a token that goes on from a word into the space after
   it, so each worker encodes a word once.
2. The byte offsets at which tokens of both end are shared ends. Those before
   tokens that start with a space are anchors: they cut the text into windows of
   about a word, told apart by their token ids alone.
3. Links are pairs of tokens that share bytes. They are worked out once for each pair
   of id tuples that forms a window anywhere in the corpus, and counted by how often
   it does. Every text then adds up the figures of its own windows. The most frequent
   windows and links are looked up in every task, the others by a shuffle.

Defined results: null and empty texts have no tokens, nor have texts whose tokens
do not give back the text with a space before it. Special tokens' names in a text
are plain text. Rows with equal ids are rows of their own.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gridiron.session import delete_made, state_path, stored

CHUNK_CHARS = 4_000_000
HELD_CHARS = 10_000_000  # of words that a worker remembers
FREQUENT = 200_000  # rows of a table that are sent to every task

# How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where white space stands before a space or at the end, words can't be encoded on their own.
_WHITE = r"[\t-\r \x1c-\x1f\x{85}\p{Z}]"
_GAP = f"(^|{_WHITE}) |{_WHITE}$"


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of runs of the given lengths, one run after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def joined(values: pa.Array, bounds: np.ndarray, by: str) -> pa.Array:
    """Strings joined between ``bounds``, which start with 0."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values), by)


class Vocabulary:
    """The bytes of one tokenizer's tokens, and the ids of every word encoded so far."""

    def __init__(self, tokens: list[bytes], encode):
        self.tokens, self.encode = tokens, encode
        self.lengths = np.array([len(token) for token in tokens])
        self.spaced = np.array([token.startswith(b" ") for token in tokens])
        self.forget()

    def forget(self) -> None:
        self.ids, self.counts = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        self.exact = np.zeros(0, dtype=bool)

    def learn(self, words: list[str]) -> None:
        found = self.encode(words)
        data = [(" " + word).encode("utf-8", "replace") for word in words]
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], dtype=np.int32)])
        self.counts = np.concatenate([self.counts, [len(ids) for ids in found]]).astype(np.int64)
        self.exact = np.append(self.exact, [b"".join([self.tokens[i] for i in ids]) == want for ids, want in zip(found, data)]).astype(bool)

    def of(self, words: np.ndarray) -> np.ndarray:
        """Ids of words, given by their numbers."""
        return self.ids[ragged((np.cumsum(self.counts) - self.counts)[words], self.counts[words])]


class Aligner:
    """Both tokenizers, with the words met so far."""

    def __init__(self, rank_file: str, piece_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        pieces = SentencePieceProcessor(model_file=piece_file)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.a = Vocabulary(sorted(ranks, key=ranks.get), lambda words: [plain.encode_ordinary(" " + word) for word in words])
        self.b = Vocabulary([bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                             for i, name in enumerate(names)], lambda words: pieces.encode(words, num_threads=1))
        self.words_apart = not any(b" " in token.lstrip(b" ") for token in self.b.tokens)
        self.decimals = pa.array([str(i) for i in range(max(len(self.a.tokens), len(self.b.tokens)))])
        self.words: dict[str, int] = {}
        self.held = 0

    def numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words, and how many each text has."""
        if self.held > HELD_CHARS:
            self.words, self.held = {}, 0
            self.a.forget()
            self.b.forget()
        whole = pc.match_substring_regex(texts, _GAP) if self.words_apart else pa.array([True] * len(texts))
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        distinct = split.flatten().dictionary_encode()
        known, own = distinct.dictionary.to_pylist(), texts.filter(whole).to_pylist()
        new = list(dict.fromkeys(word for word in known + own if word not in self.words))
        if new:
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            self.held += sum(map(len, new))
            self.a.learn(new)
            self.b.learn(new)
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        numbers = np.array([self.words[word] for word in known], dtype=np.int64)[distinct.indices.to_numpy()]
        numbers[(np.cumsum(counts) - counts)[whole.to_numpy(zero_copy_only=False)]] = [self.words[text] for text in own]
        return numbers, counts

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray | pa.Array], pa.Table]:
        """Token counts, groups and distinct windows of every text; and all distinct windows with their uses.

        A window is written as its groups, a1,a2|b1;a3|b2,b3 in ids of both tokenizers.
        """
        words, counts = self.numbered(texts.fill_null(""))
        text = np.repeat(np.arange(len(texts)), counts)
        exact = np.bincount(text, ~(self.a.exact & self.b.exact)[words], len(texts)) == 0
        exact &= pc.greater(pc.binary_length(texts.fill_null("")), 0).to_numpy(zero_copy_only=False)
        words, text = words[exact[text]], text[exact[text]]
        n_a, n_b = (np.bincount(text, v.counts[words], len(texts)).astype(np.int64) for v in (self.a, self.b))
        a, b = self.a.of(words), self.b.of(words)
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        shared, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        sides = [joined(self.decimals.take(pa.array(ids)), np.append(0, at + 1), ",") for ids, at in ((a, at_a), (b, at_b))]
        groups = pc.binary_join_element_wise(*sides, "|")
        anchors = np.flatnonzero(np.append(self.a.spaced[a], True)[at_a + 1])  # every text starts with a space
        windows = joined(groups, np.append(0, anchors + 1), ";")
        text_ends = np.append(0, ends_a)[np.cumsum(n_a)]
        bounds = np.append(0, np.searchsorted(shared[anchors], text_ends, "right"))
        digests = [hashlib.sha256(whole.encode()).hexdigest() if whole else "" for whole in joined(windows, bounds, ";").to_pylist()]

        distinct = windows.dictionary_encode()
        names = distinct.dictionary
        keys = np.array([xxhash.xxh64_intdigest(name) for name in names.to_pylist()], dtype=np.uint64).astype(np.int64)
        numbers = distinct.indices.to_numpy().astype(np.int64)
        span = max(1, len(names))
        codes, times = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) * span + numbers, return_counts=True)
        held = pa.StructArray.from_arrays([pa.array(keys[codes % span], pa.int64()), pa.array(times, pa.int32())], ["window", "times"])
        offsets = np.searchsorted(codes, np.arange(len(texts) + 1) * span)
        figures = {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(np.searchsorted(shared, text_ends, "right"), prepend=0),
                   "groups_sha256": digests, "windows": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), held)}
        return figures, pa.table({"window": keys, "groups": names, "uses": np.bincount(numbers, minlength=len(names))})

    def links(self, windows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the window, and ids of both tokens, for every pair of tokens that share bytes.

        Every offset at which a token of either side ends belongs to one such pair.
        """
        groups = pc.split_pattern(windows, ";")
        sides = pc.split_pattern(groups.flatten(), "|").flatten()
        (a, ends_a, bounds), (b, ends_b, _) = (self._side(sides[k::2], v) for k, v in ((0, self.a), (1, self.b)))
        ends = np.union1d(ends_a, ends_b)
        last = bounds[np.cumsum(pc.list_value_length(groups).to_numpy(zero_copy_only=False)) - 1]
        return np.searchsorted(last, ends), a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]

    @staticmethod
    def _side(groups: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, their ends in bytes and the ends of the groups."""
        split = pc.split_pattern(groups, ",")
        ids = split.flatten().cast(pa.int32()).to_numpy()
        ends = np.cumsum(vocabulary.lengths[ids])
        return ids, ends, ends[np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)) - 1]


@lru_cache(maxsize=1)
def aligner(rank_file: str, piece_file: str) -> Aligner:
    """The worker's own, kept from task to task."""
    return Aligner(rank_file, piece_file)


_ROWS = ("row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
         "windows array<struct<window: long, times: int>>, window long, groups string, uses long")
_ARROW = pa.schema([*((name, pa.int64()) for name in ("row", "doc_id", "n_a", "n_b", "n_groups")), ("groups_sha256", pa.string()),
                    ("windows", pa.list_(pa.struct([("window", pa.int64()), ("times", pa.int32())]))),
                    ("window", pa.int64()), ("groups", pa.string()), ("uses", pa.int64())])


def aligned_texts(documents: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """One row per text with its distinct windows, and per task one row for each window with its uses."""

    def rows(n: int, **columns) -> pa.RecordBatch:
        arrays = [columns.get(field.name, pa.nulls(n, field.type)) for field in _ARROW]
        return pa.RecordBatch.from_arrays([held if isinstance(held, pa.Array) else pa.array(held, field.type)
                                           for held, field in zip(arrays, _ARROW)], schema=_ARROW)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(rank_file, piece_file)
        seen = pa.table({"window": pa.array([], pa.int64()), "groups": pa.array([], pa.string()), "uses": pa.array([], pa.int64())})
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            cuts = np.append(np.flatnonzero(np.diff(sizes // CHUNK_CHARS)) + 1, batch.num_rows).tolist()
            for start, end in zip([0, *cuts], cuts):
                part = batch.slice(start, end - start)
                figures, windows = model.align(part.column("text"))
                yield rows(part.num_rows, row=part.column("row"), doc_id=part.column("doc_id"), **figures)
                seen = (pa.concat_tables([seen, windows]).group_by(["window", "groups"]).aggregate([("uses", "sum")])
                        .rename_columns({"uses_sum": "uses"}))
        for batch in seen.select(["window", "groups", "uses"]).to_batches(max_chunksize=100_000):
            yield rows(batch.num_rows, window=batch.column(0), groups=batch.column(1), uses=batch.column(2))

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(align, _ROWS)


def looked_up(rows: DataFrame, table: DataFrame, key: Sequence[str], uses: str) -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per ``key``.

    Its ``FREQUENT`` most used rows go to every task, so neither a hot key nor the
    bulk of the rows is shuffled; the others meet by a shuffle join.
    """
    top = stored(table.orderBy(F.desc(uses), *key).limit(FREQUENT))
    others = rows.join(F.broadcast(top.select(*key)), list(key), "left_anti")
    return rows.join(F.broadcast(top), list(key)).unionByName(others.join(table, list(key)))


def align_tokens(documents: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Alignment figures for every row of (doc_id, text).

    Returns doc_id, n_a, n_b (tokens), n_groups (smallest runs of tokens that cover
    the same bytes), n_links (pairs of tokens that share bytes), n_best (links whose
    pair of ids is the most frequent one of its piece in the corpus), count_sum (how
    often the corpus links each of them, summed) and groups_sha256.
    """
    spark = documents.sparkSession
    path = state_path(spark, "token-alignment", uuid.uuid4().hex)
    aligned_texts(documents, rank_file, piece_file).write.parquet(f"{path}/texts", compression="zstd")
    texts = spark.read.parquet(f"{path}/texts")
    windows = texts.where("window IS NOT NULL").groupBy("window", "groups").agg(F.sum("uses").alias("uses"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(rank_file, piece_file)
        for batch in batches:
            if batch.num_rows:
                window, a, b = model.links(batch.column("groups"))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(window)) for c in ("window", "uses")), pa.array(a), pa.array(b)],
                                                 names=["window", "uses", "a", "b"])

    windows.mapInArrow(expand, "window long, uses long, a int, b int").write.parquet(f"{path}/links", compression="zstd")
    links = spark.read.parquet(f"{path}/links")
    pairs = stored(links.groupBy("a", "b").agg(F.sum("uses").alias("count")))
    best = pairs.groupBy("b").agg(F.max("count").alias("highest"))  # at most one row per piece
    pairs = stored(pairs.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("int").alias("best")))
    scores = (looked_up(links, pairs, ["a", "b"], "count").groupBy("window")
              .agg(F.sum("count").alias("count_sum"), F.sum("best").alias("n_best"), F.first("uses").alias("uses")))
    scores.write.parquet(f"{path}/scores", compression="zstd")
    rows = texts.where("window IS NULL").drop("window", "groups", "uses")
    used = rows.select("row", F.inline("windows"))
    sums = (looked_up(used, spark.read.parquet(f"{path}/scores"), ["window"], "uses").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("n_best")).alias("n_best"), F.sum(F.col("times") * F.col("count_sum")).alias("count_sum")))
    zero = F.lit(0).cast("long")
    result = stored(rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"))
    delete_made(spark, path)
    return result
