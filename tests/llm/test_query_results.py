"""Whole results of queries against plain Python, on small tables made up for the test:
with nulls, empty and long texts, repeated texts and characters outside ASCII."""

import base64
import hashlib
import os
import random
import re
import zlib

import pytest

from gridiron.llm import queries

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
SOURCES = ["web", "Books", None, "wiki", "\U0001f4da"]


def made_up_texts():
    pick = random.Random(11)
    vocabulary = ["mit", "MIT", "license", "License,", "apache", "general", "public", "été", "İx", "a-b", "code", "7", " ", "the"]
    texts = [None, "", " \t\n", "MIT License", "mit license", "mit license mit license", "the general public license."]
    texts += [" ".join(pick.choices(vocabulary, k=pick.randrange(1, 80))) for _ in range(150)]
    return texts + texts[3:20] + [" ".join(pick.choices(vocabulary, k=30_000))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    documents = [(i * 3, text, "en", SOURCES[i % 7 % 5], len(text or "")) for i, text in enumerate(made_up_texts())]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").repartition(5).write.parquet(
        os.path.join(root, "documents.parquet"))
    pages = [(50 - i, f"http://example.org/{i % 9}", html) for i, html in enumerate(
        [None, "", "<p>one</p>", "<p>one</p>", "<p>One</p>", "ü" * 70_000, "\r\n\r\nWARC/1.0\r\n", "<p>one</p>", "ü" * 70_000, "\x00"])]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(os.path.join(root, "pages.parquet"))
    return root, {row[0]: row for row in documents}, {row[0]: row for row in pages}


def test_captures(spark, tables):
    root, _, pages = tables
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id][2] or "", page_id)
    want = {}
    for page_id, (_, _, html) in pages.items():
        payload, original = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[page_id] = (len(payload), digest, *(("response", None) if original == page_id else ("revisit", original)))
    found = queries.warc_captures(spark, root).collect()
    assert len(found) == len(pages)
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found} == want


def test_license_phrases(spark, tables):
    root, documents, _ = tables
    found = queries.license_scan(spark, root).collect()
    assert len(found) == len(documents)
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (documents[row["doc_id"]][1] or "").translate(ASCII_LOWER))
        places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[i:i + len(phrase)]) == phrase]
        starts = [start for start, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_shards(spark, tables):
    root, documents, _ = tables
    found = queries.document_shards(spark, root).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(documents)
    shards = {}
    for row in found:
        data = (documents[row["doc_id"]][1] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "rows", None)
        shards.setdefault(row["shard"], []).append(row["slot"])
    assert sorted(shards) == list(range(24))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert {tuple(r) for r in queries.document_shards(spark, root).collect()} == {tuple(r) for r in found}


def test_source_mix(spark, tables):
    root, documents, _ = tables
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for i, row in documents.items()}
    total = {source: sum(sizes[i] for i, row in documents.items() if row[3] == source) for source in SOURCES}
    order = sorted(total, key=lambda source: (source is None, source or ""))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(order)}, {}
    while len(targets) < len(order):  # fix the sources that reach three times their size, then share out the rest
        left = {source: weights[source] for source in order if source not in targets}
        share = (sum(total.values()) - sum(targets.values())) / sum(left.values())
        full = {source: 3 * total[source] for source in left if share * left[source] > 3 * total[source]}
        targets |= full or {source: share * weight for source, weight in left.items()}
    found = queries.source_mix(spark, root).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(documents)
    taken = dict.fromkeys(order, 0)
    for row in found:
        source = documents[row["doc_id"]][3]
        assert (row["size"], row["source_size"]) == (sizes[row["doc_id"]], total[source])
        assert row["target"] == pytest.approx(targets[source]) and 0 <= row["taken"] <= 3 * row["size"]
        taken[source] += row["taken"]
    for source in order:
        assert abs(taken[source] - targets[source]) <= max(256, targets[source] / 50)  # a block of 256 words is the unit
