"""Toxicity scores from compression distance.

Two zstandard dictionaries hold the words that lean clearly to toxic and to
ordinary text, learnt from labelled texts.
A text is cut into overlapping windows, every window is compressed with both,
and the bytes saved by the toxic dictionary over the ordinary one are evidence
of toxicity. A small logistic model, fitted on labelled texts that the
dictionaries have not seen, turns the evidence into a calibrated probability.

Defined results: a null or empty text has one empty window and gets the base
score of such a text; without labels of both classes every score is 0.0.
Repeated rows get equal scores; further columns pass through unchanged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.session import stored

WINDOW_BYTES = 256
OVERLAP_BYTES = 16
DICTIONARY_BYTES = 8192
FEATURES = ["largest", "best_three", "spread", "log_windows"]
# Both dictionaries end with this primer and every window starts with it. Its
# match carries the block past the smallest saving that zstandard bothers to
# write, so one further short match already shows in the compressed length.
PRIMER = b"Zq7#Xv2@Kj9!Wp4$Yb6%Ud1^Hf8&Gn3*Mc5(Rt0)QzXvKjWpYbUdHfGnMcRt~"


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration; ``weights`` is empty without both classes."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: tuple[float, ...]


def fit_toxicity(documents: DataFrame, labels: DataFrame, toxic_rows: int = 3000,
                 ordinary_rows: int = 6000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) joined to ``documents`` (doc_id, text).

    The fit takes at most ``toxic_rows`` and ``ordinary_rows`` labelled documents,
    chosen by a hash of their id, and reads each in full, as the label is for the
    whole text. One half trains the dictionaries, the other calibrates, weighted
    back to the true share of toxic labels. Only the words of the dictionaries and
    the evidence of each text come to the caller.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(b"", b"", ())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (known.where("toxic = 1").orderBy(*order).limit(toxic_rows)
              .unionAll(known.where("toxic = 0").orderBy(*order).limit(ordinary_rows)))
    texts = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull())
                   .select(F.col("toxic").cast("int").alias("toxic"), "text", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")))
    sizes = {(row["toxic"], row["half"]): row["count"] for row in texts.groupBy("toxic", "half").count().collect()}
    if len(sizes) < 4:
        return ToxicityModel(b"", b"", ())
    words = class_words(texts.where("half = 0"))
    toxic, ordinary = dictionary(words[1]), dictionary(words[0])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(label, *evidence(text, toxic, ordinary)) for label, text in zip(batch["toxic"], batch["text"])]
            yield pd.DataFrame(rows, columns=["toxic", *FEATURES])

    schema = ", ".join(["toxic int", *(f"{name} double" for name in FEATURES)])
    found = texts.where("half = 1").select("toxic", "text").mapInPandas(measure, schema).toPandas()
    found = found.sort_values(["toxic", *FEATURES])  # sums do not depend on the order of the rows
    truth = found["toxic"].to_numpy(float)
    weight = np.where(truth == 1, totals[1] / sizes[1, 1], totals[0] / sizes[0, 1])
    return ToxicityModel(toxic, ordinary, fit_logistic(found[FEATURES].to_numpy(), truth, weight / weight.mean()))


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each word follows each other word, by label."""
    for batch in batches:
        counts: Counter = Counter()
        for label, text in zip(batch["toxic"], batch["text"]):
            words = text.lower().split()
            counts.update(zip(repeat(label), ["", *words], words))
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["toxic", "before", "word", "n"])


def class_words(texts: DataFrame, deviation: float = 4.0, ratio: float = 3.0) -> tuple[list[str], list[str]]:
    """Words of ``texts`` (toxic, text) that lean clearly to label 0 and to label 1, the most frequent last.

    A word counts once per distinct preceding word, so a passage copied through
    many documents does not make its words look typical of a class. Of each class,
    the most frequent words that can fill a dictionary are returned.
    """
    pairs = (texts.select("toxic", "text").mapInPandas(count_words, "toxic int, before string, word string, n long")
             .groupBy("toxic", "before", "word").agg(F.sum("n").alias("n")))
    counts = stored(pairs.groupBy("word").agg(*[
        column for label in (0, 1) for column in (
            F.count_if(F.col("toxic") == label).alias(f"contexts_{label}"),
            F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("n"))), F.lit(0)).alias(f"uses_{label}"))]))
    sums = counts.agg(F.sum("contexts_0"), F.sum("contexts_1")).first()
    total = [float(max(1, n or 0)) for n in sums]
    found = []
    for own, other in ((0, 1), (1, 0)):
        count, against = F.col(f"contexts_{own}"), F.col(f"contexts_{other}")
        pooled = (count + against) / sum(total)
        spread = F.sqrt(pooled * (1 - pooled) * (1 / total[own] + 1 / total[other]))
        leans = ((count / total[own] - against / total[other] > deviation * spread)
                 & (count / total[own] > ratio * (against + 0.5) / total[other]))
        rows = counts.where(leans).orderBy(F.desc(f"uses_{own}"), F.desc("word")).limit(DICTIONARY_BYTES).select("word").collect()
        found.append([row["word"] for row in reversed(rows)])
    return found[0], found[1]


def dictionary(words: Iterable[str]) -> bytes:
    """The content of a zstandard dictionary for one class.

    The most frequent of the class's own words stand last, where matches cost
    least. Plain content without entropy tables keeps literals at one byte each,
    so lengths compare across dictionaries.
    """
    return (" " + " ".join(words) + " ").encode("utf-8", "replace")[-DICTIONARY_BYTES:] + PRIMER


@lru_cache(maxsize=8)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Fast strategy with a target length, which leaves literals uncompressed."""
    params = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=14, chain_log=6, search_log=1, min_match=6, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_checksum=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=params)


def evidence(text: str | None, toxic: bytes, ordinary: bytes) -> tuple[float, ...]:
    """Largest saving of a window, of the best three, spread-out savings, and length."""
    data = (text or "").lower().encode("utf-8", "replace")
    step = WINDOW_BYTES - OVERLAP_BYTES
    windows = [PRIMER + data[i:i + WINDOW_BYTES] for i in range(0, max(1, len(data) - OVERLAP_BYTES), step)]

    def lengths(dictionary: bytes) -> np.ndarray:
        out = compressor(dictionary).multi_compress_to_buffer(windows)
        return np.fromiter((len(out[i]) for i in range(len(out))), np.int64, len(out))

    saved = np.sort(lengths(ordinary) - lengths(toxic))[::-1]
    spread = np.maximum(saved - 2, 0).sum() / math.sqrt(len(saved))
    return float(min(saved[0], 20)), float(min(saved[:3].sum(), 40)), float(min(spread, 40)), math.log(len(saved))


def fit_logistic(features: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by Newton steps with a light ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * 1e-2
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (truth - p)) - ridge @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, gradient)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that the whole ``text`` is toxic."""
    if not model.weights:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = np.array(model.weights)
        for texts in batches:
            rows = [evidence(t, model.toxic_dictionary, model.ordinary_dictionary) for t in texts]
            x = np.array(rows, dtype=float).reshape(len(rows), len(w) - 1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(w[0] + x @ w[1:], -30, 30))))

    return score(text)
