"""License scan by diagonal voting.

Every pair of consecutive words of a text is hashed and joined to the places
where the same pair stands in known license phrases and notices. A match votes
for its diagonal: the text position at which the template would have to begin.
Votes are summed per diagonal, neighbouring diagonals of a notice are merged (a
word more or less shifts the rest), and a span counts once enough of the
template's own pairs are found in it.

Words are runs of digits, lower-cased letters a-z and characters beyond ASCII.

Defined results: a null or empty text has no words, places or labels and score
0.0. Each row is scanned for itself, so repeated rows give repeated results.
Only DataFrame expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_GAP = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """A phrase (found word for word) or a notice (found in good part)."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
)

# Opening words of widely used license notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                    "software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy "
                       "of the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of "
                    "the gnu general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
                    "fee is hereby granted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("cc", "licensed under cc by"),
    Template("cc", "licensed under a creative commons attribution"),
)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def words_of(text: Column) -> Column:
    """The text's words in order; an empty array for null."""
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_GAP)
    # Only the first and last part can be empty, where the text begins or ends in a gap.
    begin = F.when(parts[0] == "", 2).otherwise(1)
    end = F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.slice(parts, begin, F.greatest(F.lit(0), F.size(parts) - begin + 1 - end))


def template_pairs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row per pair of words: template number, position, hash and the template's terms."""
    rows = []
    for number, template in enumerate(templates):
        words = template.text.split()
        slack = 0 if template.phrase else max(1, len(words) // 8)
        for at in range(len(words) - 1):
            rows.append((number, template.label, template.phrase, len(words) - 1, slack, at, words[at], words[at + 1]))
    table = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, pairs int, slack int, at int, a string, b string")
    return table.withColumn("pair", F.xxhash64("a", "b")).drop("a", "b")


def scan_licenses(documents: DataFrame, keep: Sequence[str] = ("doc_id",),
                  templates: Sequence[Template] = PHRASES + NOTICES, coverage: float = 0.7,
                  text: str = "text") -> DataFrame:
    """License spans of every document.

    Returns the ``keep`` columns, ``n_words`` and ``spans``, an array of
    (label, phrase, start, coverage) ordered by start, empty if none is found.
    """
    spark = documents.sparkSession
    pairs = template_pairs(spark, templates)
    # The templates are a parameter of a few hundred words. One row without a
    # hash stands for "no pair" and keeps every document in the result.
    table = F.broadcast(pairs.unionByName(spark.range(1).select(F.lit(0).cast("long").alias("pair")),
                                          allowMissingColumns=True))
    own = [F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)]
    kept = [f"_keep{i}" for i in range(len(keep))]
    words = documents.select(F.monotonically_increasing_id().alias("_row"), *own, words_of(F.col(text)).alias("_words"))
    places = words.select(
        "_row", *kept, F.size("_words").alias("n_words"),
        F.posexplode(F.arrays_zip(F.col("_words").alias("a"),
                                  F.concat(F.slice("_words", 2, 2**31 - 1), F.array(F.lit(None).cast("string"))).alias("b")
                                  )).alias("_at", "_pair"))
    places = places.withColumn("pair", F.when(F.col("_pair.b").isNull(), F.lit(0).cast("long"))
                               .otherwise(F.xxhash64("_pair.a", "_pair.b"))).drop("_pair")
    votes = (places.join(table, "pair").withColumn("_diagonal", F.col("_at") - F.col("at"))
             .groupBy("_row", *kept, "n_words", "template", "label", "phrase", "pairs", "slack", "_diagonal")
             .agg(F.collect_set("at").alias("_found")))
    # A diagonal joins the one before it if they are at most ``slack`` words apart.
    along = Window.partitionBy("_row", "template").orderBy("_diagonal")
    fresh = F.coalesce(F.col("_diagonal") - F.lag("_diagonal").over(along) > F.col("slack"), F.lit(True))
    groups = votes.withColumn("_fresh", fresh.cast("int")).withColumn("_span", F.sum("_fresh").over(along))
    spans = (groups.groupBy("_row", *kept, "n_words", "template", "label", "phrase", "pairs", "_span")
             .agg(F.min("_diagonal").alias("start"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("_found")))).alias("_hits"))
             .withColumn("coverage", F.col("_hits") / F.col("pairs")))
    enough = F.col("coverage") >= F.when(F.col("phrase"), 1.0).otherwise(coverage)
    found = F.when(enough, F.struct(F.greatest("start", F.lit(0)).cast("long").alias("start"), "label", "phrase", "coverage"))
    return (spans.groupBy("_row", *kept, "n_words").agg(F.sort_array(F.collect_list(found)).alias("spans"))
            .select(*[F.col(k).alias(c) for k, c in zip(kept, keep)], F.col("n_words").cast("long").alias("n_words"), "spans"))
