"""Benchmark decontamination by BM25 retrieval and overlap checks.

Test items form an inverted index with BM25 impacts, relative to the least score
of any passage that counts as a leak of the item. Every training text is read as
overlapping passages, each long enough to hold any item of its index whole, and
every passage is a query: block-max WAND returns all items that score at least 1,
so retrieval leaves out no leak. Passages with fewer of the items' triples than
any leak has are not searched. A retrieved item counts as leaked when the
passage holds enough of the word triples of its question, or of question and answer.
A question or answer of one or two words is looked for as a run of that length.

An item's answer is its ``answer`` column where there is one; otherwise its last
line, if it has several lines.

Words are compared in lower case and without punctuation.

Defined results: null or empty texts and items match nothing, nor do those of
punctuation alone or rows without an id. Repeated items are reported under each of their ids, repeated documents
once per row. Extra columns are ignored.
"""

from __future__ import annotations

import math
import string
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
BLOCKS = 256
PUNCTUATION = dict.fromkeys([*map(ord, string.punctuation), *(c for c in range(0x20000) if unicodedata.category(chr(c))[0] == "P")])


def words_of(text: str) -> list[str]:
    """Words in lower case, without punctuation."""
    words = (word if word.isalnum() else word.translate(PUNCTUATION) for word in text.lower().split())
    return [word for word in words if word]


def triples(words: Sequence[str]) -> set[tuple[str, ...]]:
    """Runs of three words; of a shorter text, the text itself."""
    return runs_of(words, min(3, len(words))) if words else set()


def runs_of(words: Sequence[str], length: int) -> set[tuple[str, ...]]:
    """All runs of ``length`` words."""
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def run_keys(terms: np.ndarray, length: int) -> np.ndarray:
    """A number for each run of ``length`` terms; equal runs have equal numbers."""
    numbers = terms.astype(np.uint64)
    keys = np.zeros(max(0, len(terms) - length + 1), np.uint64)
    for at in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + numbers[at:at + len(keys)]
    return keys


def accepted_shares(overlap: float) -> tuple[tuple[float, float], ...]:
    """Shares of question and answer that make a leak: the question alone, or less of both."""
    return (overlap, 0.0), (overlap * 0.6, overlap * 0.6)


def least_count(runs: set, share: float) -> int:
    """How many of ``runs`` make up ``share`` of them."""
    return max(1, math.ceil(share * len(runs) - 1e-9))


@dataclass
class Item:
    number: int
    question: set
    answer: set
    words: list[str]

    def least_score(self, weights: dict[str, float], overlap: float) -> float:
        """What any passage with a leak of the item scores at least, given the words' ``weights``.

        Each word's weight is split evenly among the triples that hold it. The
        triples in a passage then never add up to more than their words score.
        """
        found = []
        for shares in accepted_shares(overlap):
            parts = [(part, share) for part, share in zip((self.question, self.answer), shares) if share]
            if not all(part for part, _ in parts):
                continue
            holders = Counter(word for part, _ in parts for triple in part for word in set(triple))
            found.append(sum(
                sum(sorted(sum(weights[word] / holders[word] for word in set(triple)) for triple in part)
                    [:least_count(part, share)]) for part, share in parts))
        return min(found)


@dataclass
class ItemIndex:
    """Inverted index of test items. ``postings`` and ``block_most`` are by term number.

    ``runs`` has, by length in words, the sorted keys of all runs in questions and
    how many of them a leak holds at least.
    """

    items: list[Item]
    terms: dict[str, int]
    postings: list[tuple[list[int], list[float]]]
    block_most: np.ndarray
    block_items: int
    passage: int
    runs: dict[int, tuple[np.ndarray, int]]

    @classmethod
    def build(cls, rows: Sequence[tuple[int, str, str | None]], overlap: float = 0.8) -> ItemIndex:
        items = []
        for question, answer, number in ((*split_item(text, given), number) for number, text, given in rows):
            if question:
                items.append(Item(number, triples(question), triples(answer), question + answer))
        mean = sum(len(i.words) for i in items) / max(1, len(items))
        holders: dict[str, dict[int, int]] = defaultdict(dict)
        for at, item in enumerate(items):
            for word in item.words:
                holders[word][at] = holders[word].get(at, 0) + 1
        idf = {w: math.log(1 + (len(items) - len(h) + 0.5) / (len(h) + 0.5)) for w, h in holders.items()}
        norm = [K1 * (1 - B + B * len(i.words) / mean) for i in items]
        impacts: list[dict[str, float]] = [{} for _ in items]
        for word, held in holders.items():
            for at, count in held.items():
                impacts[at][word] = idf[word] * count * (K1 + 1) / (count + norm[at])
        least = [item.least_score(weights, overlap) for item, weights in zip(items, impacts)]
        terms, postings = {}, []
        for word, held in holders.items():
            terms[word] = len(postings)
            postings.append((list(held), [impacts[at][word] / least[at] for at in held]))
        block_items = max(4, -(-len(items) // BLOCKS))
        block_most = np.zeros((len(terms), -(-len(items) // block_items)), dtype=np.float32)
        for term, (held, weights) in enumerate(postings):
            np.maximum.at(block_most[term], np.array(held) // block_items, weights)
        runs = {}
        share = min(question for question, _ in accepted_shares(overlap))
        for length in {len(run) for item in items for run in item.question}:
            having = [item.question for item in items if len(next(iter(item.question))) == length]
            numbers = np.array([[terms[word] for word in run] for run in set().union(*having)])
            runs[length] = np.unique(run_keys(numbers.ravel(), length)[::length]), min(least_count(question, share) for question in having)
        return cls(items, terms, postings, block_most, block_items, 2 * max((len(i.words) for i in items), default=1), runs)

    def passages(self, terms: np.ndarray) -> list[int]:
        """Starts of the passages of a text that hold enough runs of questions for a leak."""
        step = self.passage // 2
        starts = np.arange(0, max(1, len(terms) - step), step)
        enough = np.zeros(len(starts), bool)
        for length, (known, fewest) in self.runs.items():
            keys = run_keys(terms, length)
            held = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
            before = np.concatenate([[0], np.cumsum(held)])
            enough |= before[np.minimum(starts + self.passage, len(keys))] - before[np.minimum(starts, len(keys))] >= fewest
        return starts[enough].tolist()

    def search(self, query: np.ndarray, least: float) -> list[int]:
        """Places of all items that score at least ``least``, by block-max WAND.

        A block of items is skipped unless the query's terms could reach
        ``least`` in it together.
        """
        found = []
        possible = self.block_most[query].sum(axis=0)
        for block in np.flatnonzero(possible >= least - 1e-4):
            begin, end = int(block) * self.block_items, (int(block) + 1) * self.block_items
            lists = []
            for term in query.tolist():
                held, weights = self.postings[term]
                at = bisect_left(held, begin)
                if at < len(held) and held[at] < end:
                    lists.append([held, weights, float(self.block_most[term, block]) + 1e-6, at])
            found += wand(lists, end, least)
        return found


def wand(lists: list[list], end: int, least: float) -> list[int]:
    """Items below ``end`` that score at least ``least`` over ``lists`` of (items, weights, largest weight, place)."""
    found = []
    while lists:
        lists.sort(key=lambda entry: entry[0][entry[3]])
        bound, pivot = 0.0, None
        for entry in lists:
            bound += entry[2]
            if bound >= least:
                pivot = entry[0][entry[3]]
                break
        if pivot is None:
            break
        score = 0.0
        for entry in lists:
            if entry[0][entry[3]] > pivot:
                break
            entry[3] = bisect_left(entry[0], pivot, entry[3])
            if entry[3] < len(entry[0]) and entry[0][entry[3]] == pivot:
                score += entry[1][entry[3]]
                entry[3] += 1
        if score >= least:
            found.append(pivot)
        lists = [entry for entry in lists if entry[3] < len(entry[0]) and entry[0][entry[3]] < end]
    return found


def split_item(text: str, answer: str | None) -> tuple[list[str], list[str]]:
    """Words of question and answer."""
    if answer is not None:
        return words_of(text), words_of(answer)
    head, _, tail = text.strip().rpartition("\n")
    question, last = words_of(head), words_of(tail)
    return (question, last) if question else (last, [])


def leaked_items(text: str, index: ItemIndex, overlap: float) -> dict[int, tuple[float, float]]:
    """Items found in ``text``, with the shares of question and answer present.

    ``index`` must be built for the same ``overlap``.
    """
    words = words_of(text)
    number = index.terms.get
    terms = np.fromiter((number(w, -1) for w in words), np.int64, len(words))
    found: dict[int, tuple[float, float]] = {}
    for start in index.passages(terms):
        end = start + index.passage
        query = np.unique(terms[start:end])
        query = query[query >= 0]
        hits = index.search(query, 1 - 1e-6)
        present = set().union(*(runs_of(words[start:end], length) for length in (1, 2, 3))) if hits else set()
        for at in hits:
            item = index.items[at]
            question = len(item.question & present) / len(item.question)
            answer = len(item.answer & present) / len(item.answer) if item.answer else 0.0
            if any(question >= q and answer >= a for q, a in accepted_shares(overlap)):
                found[item.number] = max(found.get(item.number, (0.0, 0.0)), (question, answer))
    return found


def find_leaks(documents: DataFrame, items: DataFrame, overlap: float = 0.8,
               items_per_index: int = 5_000) -> DataFrame:
    """Leaked test items: one row per document and item.

    ``documents`` has (doc_id, text), ``items`` (item_id, text) and maybe
    ``answer``. Returns doc_id, item_id, question_overlap and answer_overlap.
    Indexes are sent to the executors and hold ``items_per_index`` items at
    most; a larger set of items is searched with several, one pass each.
    """
    sc = documents.sparkSession.sparkContext
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    known = items.where("item_id is not null and text is not null").select("item_id", "text", answer.alias("answer"))
    parts = max(1, -(-known.count() // items_per_index))
    keyed = known.withColumn("_part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
    texts = documents.where("doc_id is not null and length(text) > 0").select("doc_id", "text")
    results = []
    for part in range(parts):
        rows = [tuple(r)[:3] for r in keyed.where(F.col("_part") == part).orderBy("item_id", "text").collect()]
        index = sc.broadcast(ItemIndex.build(rows, overlap))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = [(doc, item, *shares) for doc, text in zip(batch["doc_id"], batch["text"])
                       for item, shares in leaked_items(text, index.value, overlap).items()]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "question_overlap", "answer_overlap"])

        results.append(texts.mapInPandas(search, "doc_id long, item_id long, question_overlap double, answer_overlap double"))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found


def drop_leaked(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Documents without a leaked item; those with a null id stay."""
    return documents.join(find_leaks(documents, items, **options).select("doc_id").distinct(), "doc_id", "left_anti")
