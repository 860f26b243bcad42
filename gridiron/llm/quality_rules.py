"""Text quality by a sparse ensemble of rules on text statistics.

Shallow trees are boosted on statistics of labelled texts. Every path from a
root to one of its nodes is a rule, a conjunction of conditions such as "over 12%
of the characters are capitals and under 4% of the words repeat the one before". A
logistic regression with an L1 penalty keeps the few rules that matter, and these
become one Spark column expression, so scoring runs no Python.

Defined results: a null text counts as an empty one, which gets
a score like any other; without labels of both classes every score
is the share of label 1, or 0.5 without any label. Equal texts get equal scores.
Further columns pass through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.session import stored

Condition = tuple[str, bool, float]  # statistic, whether it must be above the value, value


@dataclass(frozen=True)
class QualityModel:
    """Rules with their weights; ``base`` is the log-odds where no rule holds."""

    base: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of the whole text, each a number; shares are between 0 and 1."""
    text = F.coalesce(text, F.lit(""))
    chars, words, lines = F.length(text), F.split(text, r"\s+"), F.split(text, "\n")
    repeats = F.size(F.split(text, r"(?<!\S)(\S++)(?=\s+\1(?!\S))")) - 1  # words that the next word repeats

    def share_without(pattern: str) -> Column:
        return F.when(chars > 0, 1 - F.length(F.regexp_replace(text, pattern, "")) / chars).otherwise(0.0)

    return {
        "length": F.log1p(chars),
        "capitals": share_without(r"\p{Lu}+"),
        "symbols": share_without(r"[#$%&*+/<=>@\\^_`{|}~\[\]!]+"),
        "word_length": chars / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "repeated_words": repeats / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_words": F.size(words) / F.size(lines),
    }


def with_statistics(texts: DataFrame, column: str = "text", prefix: str = "_stat_") -> DataFrame:
    return texts.select("*", *[value.cast("double").alias(prefix + name) for name, value in statistics(F.col(column)).items()])


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 6000, trees: int = 40, depth: int = 3,
                penalty: float = 0.001, seed: int = 11) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) joined to ``documents`` (doc_id, text).

    At most ``rows`` labelled documents of each class, chosen by a hash of their id,
    are read in full on the executors; only their statistics come to the caller.
    They are weighted back to the true share of each label.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    totals = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    if len(totals) < 2:
        return constant_model(totals.get(1, 0), totals.get(0, 0))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (known.where("quality = 1").orderBy(*order).limit(rows)
              .unionAll(known.where("quality = 0").orderBy(*order).limit(rows)))
    texts = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text"))
    found = with_statistics(texts).drop("text").toPandas()
    names = [name for name in found.columns if name != "quality"]
    found = found.sort_values(["quality", *names])  # sums do not depend on the order of the rows
    truth = found["quality"].to_numpy(float)
    taken = np.array([(truth == 0).sum(), (truth == 1).sum()])
    if not taken.all():
        return constant_model(totals[1], totals[0])
    weight = np.array([totals[0], totals[1]])[truth.astype(int)] / taken[truth.astype(int)]
    x = found[names].to_numpy(float)
    rules = tree_rules(x, truth, weight / weight.mean(), trees, depth, np.random.default_rng(seed))
    holds = np.column_stack([rule_holds(x, rule) for rule in rules]) if rules else np.zeros((len(x), 0))
    base, weights = sparse_logistic(holds.astype(float), truth, weight / weight.mean(), penalty)
    plain = [name.removeprefix("_stat_") for name in names]
    return QualityModel(base, tuple((tuple((plain[i], above, value) for i, above, value in rule), float(w))
                                    for rule, w in zip(rules, weights) if w))


def constant_model(good: int, bad: int) -> QualityModel:
    """Every text gets the share of label 1, kept off 0 and 1 by half a label."""
    return QualityModel(float(np.log((good + 0.5) / (bad + 0.5))) if good or bad else 0.0, ())


def rule_holds(x: np.ndarray, rule: tuple) -> np.ndarray:
    holds = np.ones(len(x), dtype=bool)
    for column, above, value in rule:
        holds &= (x[:, column] > value) == above
    return holds


def tree_rules(x: np.ndarray, truth: np.ndarray, weight: np.ndarray, trees: int, depth: int, random: np.random.Generator) -> list[tuple]:
    """Distinct root-to-node paths of boosted trees, each grown on half of the rows and of the statistics."""
    rules: dict[tuple, None] = {}
    score = np.full(len(x), np.log(np.average(truth, weights=weight) / (1 - np.average(truth, weights=weight))))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        half = random.random(len(x)) < 0.5
        columns = random.permutation(x.shape[1])[:max(2, x.shape[1] // 2)]

        def grow(path: tuple, inside: np.ndarray) -> None:
            split = best_split(x, truth - chance, weight, inside & half, columns) if len(path) < depth else None
            if path:
                rules[tightest(path)] = None
            if split is None:  # a leaf: one Newton step, shortened
                slope = (weight * (truth - chance))[inside].sum()
                score[inside] += np.clip(0.3 * slope / ((weight * chance * (1 - chance))[inside].sum() + 1.0), -2, 2)
                return
            column, value = split
            grow((*path, (column, True, value)), inside & (x[:, column] > value))
            grow((*path, (column, False, value)), inside & (x[:, column] <= value))

        grow((), np.ones(len(x), dtype=bool))
    return list(rules)


def tightest(path: tuple) -> tuple:
    """Of conditions that bound a statistic from the same side, the one that implies the others."""
    bounds: dict[tuple[int, bool], float] = {}
    for column, above, value in path:
        known = bounds.get((column, above), value)
        bounds[column, above] = max(known, value) if above else min(known, value)
    return tuple((column, above, value) for (column, above), value in sorted(bounds.items()))


def best_split(x: np.ndarray, gap: np.ndarray, weight: np.ndarray, inside: np.ndarray, columns: np.ndarray,
               least: int = 20) -> tuple[int, float] | None:
    """The statistic and value that separate the remaining errors best, both sides holding ``least`` rows."""
    best, gain = None, 1e-6
    w, total = weight[inside], (weight * gap)[inside].sum()
    for column in columns:
        values = x[inside, column]
        if len(values) < 2 * least:
            return None
        order = np.argsort(values, kind="stable")
        sums, weights, ranked = np.cumsum((w * gap[inside])[order]), np.cumsum(w[order]), values[order]
        cuts = np.flatnonzero(ranked[:-1] < ranked[1:])
        cuts = cuts[(cuts + 1 >= least) & (cuts + 1 <= len(values) - least)]
        if not len(cuts):
            continue
        better = (sums[cuts] ** 2 / weights[cuts] + (total - sums[cuts]) ** 2 / (weights[-1] - weights[cuts]) - total ** 2 / weights[-1])
        at = int(better.argmax())
        if better[at] > gain:
            gain, best = better[at], (int(column), float((ranked[cuts[at]] + ranked[cuts[at] + 1]) / 2))
    return best


def sparse_logistic(x: np.ndarray, truth: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 1500) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty on all weights but the base, by accelerated proximal steps."""
    x = np.column_stack([np.ones(len(x)), x])
    step = 4 * len(x) / (np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + 1e-9)
    w = ahead = np.zeros(x.shape[1])
    pace = 1.0
    for _ in range(steps):
        gradient = x.T @ (weight * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - truth)) / len(x)
        moved = ahead - step * gradient
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - step * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, w, pace = moved + (pace - 1) / after * (moved - w), moved, after
    return float(w[0]), w[1:]


def quality_score(model: QualityModel, prefix: str = "_stat_") -> Column:
    """Probability, 0 to 1, of good quality, from the columns of :func:`with_statistics`."""
    odds = F.lit(model.base)
    for conditions, weight in model.rules:
        holds = F.lit(True)
        for name, above, value in conditions:
            holds = holds & ((F.col(prefix + name) > value) if above else (F.col(prefix + name) <= value))
        odds = odds + F.when(holds, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def score_quality(texts: DataFrame, model: QualityModel, out: str = "score") -> DataFrame:
    """``texts`` with the score of their column ``text`` as ``out``."""
    columns = [F.col(name) for name in texts.columns if name != out]
    return with_statistics(texts).select(*columns, quality_score(model).alias(out))
