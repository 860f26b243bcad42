"""Operators on pages, chats and vectors, over small rows made up for the test."""

import itertools
import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridiron.llm import chat_repair, main_text, vector_search, warc_index
from gridiron.llm.page_parts import labelled_pages


def test_archives_round_trip(spark, scratch):
    html = ["<p>a\r\n\r\nb</p>", None, "", "ünï\r\n", "<p>a\r\n\r\nb</p>", "WARC/1.1\r\n\r\n", "x" * 100_000]
    pages = spark.createDataFrame([(i, f"http://s{i % 2}.example.org/{i}\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(3)
    warc_index.write_warc(pages, f"{scratch}/archive")
    rows = {r["page_id"]: r for r in warc_index.read_warc_index(spark, f"{scratch}/archive").collect()}
    assert [rows[i]["payload_bytes"] for i in range(7)] == [len((h or "").encode()) for h in html]
    assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {2: 1, 4: 0}
    ordered = sorted(rows.values(), key=lambda r: (r["range"], r["position"]))
    assert [r["url_key"] for r in ordered] == sorted(r["url_key"] for r in ordered)


def test_loser_tree_merges_runs():
    pick = random.Random(1)
    for k in (0, 1, 2, 3, 7, 8):
        runs = [sorted(pick.randrange(50) for _ in range(pick.randrange(20))) for _ in range(k)]
        assert list(warc_index.merge_runs(runs, key=lambda x: x)) == sorted(itertools.chain(*runs))


def test_main_text_of_unseen_layouts():
    model = main_text.default_model()
    pages = labelled_pages(200, seed=77)
    parsed = [main_text.parse(p) for p in pages]
    wanted = ["\n".join(t for i, t in p.runs if p.label[i]) for p in parsed]
    assert sum(a == b for a, b in zip(wanted, main_text.extract(pages, model))) >= 180
    odd = [None, "", "plain", "<p>open <b>bold<br>next &amp; last <p>two", "</div><article><p>One&nbsp;two.  \n three</p></article>",
           "<script>if (a < b) '</p>'</script><article><h1>T</h1><p>Text of some length, with a stop.</p></article>"]
    found = main_text.extract(odd, model)
    assert found[:2] == ["", ""] and found[4] == "One two. three" and found[5] == "T\nText of some length, with a stop."


LONG = "The harbour stays closed until the storm has passed, says the town. Boats wait outside."


@pytest.mark.parametrize("html, text", [
    (f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{LONG}</p></article></body></html>", LONG),
    (f"<head><script>var a = '<div>';</script><article><p>{LONG}</p></article>", LONG),
    (f"<html><body><div>{LONG}</div></body></html>", LONG),
    (LONG, LONG),
    (f"<article><p>First part, of some length.</p><svg/><p>{LONG}</p></article>", f"First part, of some length.\n{LONG}"),
    (f"<article><div><button>Share</div><p>{LONG}</p></article>", LONG),
    (f"<article><p>{LONG} So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p></article>", f"{LONG} So x=1 holds."),
    (f"<article><button><span>Share</span><p>now</p></button><p>{LONG}</p></article>", LONG),
    (f"<nav><a href=/>Home</a></nav><article><p>{LONG}</p></article><footer>All rights reserved.</footer>", LONG),
])
def test_pages_written_by_hand(html, text):
    """Left-out and unclosed tags, which browsers accept; pages made up for the test."""
    assert main_text.extract([html], hand_model()) == [text]


@lru_cache
def hand_model():
    return main_text.default_model()


def test_marginals_equal_enumeration():
    page = main_text.parse("<div><p>a</p><ul><li>b</li></ul></div>")
    forest = main_text.Forest.of([page])
    pick = np.random.default_rng(0)
    weights, coupling = pick.normal(size=main_text.N_FEATURES), pick.normal(size=(2, 2))
    total = np.zeros((len(page.parent), 2))
    for labels in itertools.product((0, 1), repeat=len(page.parent)):
        score = sum(y * forest.features[i] @ weights for i, y in enumerate(labels))
        score += sum(coupling[labels[p], labels[i]] for i, p in enumerate(page.parent) if p >= 0)
        total[range(len(labels)), labels] += np.exp(score)
    node, _ = main_text.sum_product(forest, weights, coupling)
    assert np.allclose(np.exp(node), total / total.sum(axis=1, keepdims=True))


def test_chat_repair_is_legal_cheapest_and_independent_of_partitions(spark):
    pick = random.Random(2)
    rows = [(c, t, pick.choice(["user", "assistant", "system", "tool", None]), f"t{t}") for c in range(30) for t in range(pick.randint(1, 6))]
    rows += [(99, t, pick.choice(["user", "assistant"]), f"t{t}") for t in range(300)] + [(None, 1, "user", None), (5, 1, None, "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")

    def chats(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            out = chat_repair.repair_chats(turns).orderBy("place").collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 8)
        found = {}
        for r in out:
            found.setdefault(r["conv_id"], []).append(r)
        return found

    one, many = chats(1), chats(12)
    price = {"keep": 0, "relabel": chat_repair.RELABEL, "merge": chat_repair.MERGE, "insert": chat_repair.INSERT, "close": chat_repair.INSERT}
    for conv, pieces in many.items():
        roles = [p["role"] for p in pieces if p["action"] != "merge"]
        assert roles[-1] == "assistant" and roles[roles[0] == "system":][::2] == ["user"] * (len(roles) // 2)
        assert "".join(p["rendered"] for p in pieces).count("<|end|>") == len(roles)
        assert sum(price[p["action"]] for p in pieces) == sum(price[p["action"]] for p in one[conv])


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 10)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    pick = random.Random(4)
    rows = [(i, [float(pick.randint(-3, 3)) for _ in range(4)]) for i in range(400)]
    odd = [(400, None), (420, [1.0, None, 2.0, 3.0]), (440, [float("nan")] * 4), (460, [float("inf")] * 4), (480, [1.0]), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = vector_search.top_k(table, F.col("id") % 20 == 0, 5)
    everyone = rows + [odd[-1]]
    wanted = []
    for at, (query, vector) in enumerate(everyone):
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for j, (i, v) in enumerate(everyone) if j != at)[:5]
            wanted += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found.select("query_id", "rank", "id", "score").collect())) == sorted(wanted)
