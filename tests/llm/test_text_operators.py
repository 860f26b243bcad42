"""Operators on texts, against plain Python over small rows made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gridiron.llm import decontamination, licenses, mixing, near_duplicates, sharding, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="a"):
    rows = [(i, t, "en", source if isinstance(source, str) else source[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(count, seed):
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(count)]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that a group needs several blocks
    pick = random.Random(3)
    base = words(120, 1)
    texts = [None, "", "  \t\n", "one", "ONE", "one two", " one  two "]
    for _ in range(40):  # a large group of near copies, some of them too far from most others
        copy = list(base)
        for at in pick.sample(range(120), pick.choice((1, 3, 6, 10))):
            copy[at] = f"x{pick.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(50, s)) for s in range(10, 20)] + [" ".join(base)] * 5
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(len(w) - 1)} if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(documents(spark, texts), width=2)
    assert sorted(map(tuple, found.collect())) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]
    kept = near_duplicates.keep_first(documents(spark, texts), width=2)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_copies_are_told_apart_by_row(spark):
    long = " ".join(words(60, 1))
    rows = [(1, long), (1, " ".join(words(60, 2))), (None, long + " end"), (None, long + " end"), (2, long.upper()), (3, None), (3, None),
            (None, " ".join(words(60, 3))), (None, " ".join(words(60, 3)))]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], DOCS)
    kept = sorted(((r["doc_id"] or 0, r["text"] or "") for r in near_duplicates.keep_first(docs).collect()))
    assert kept == sorted([(1, long), (1, rows[1][1]), (3, ""), (0, rows[7][1])])


def test_texts_from_one_template_form_no_group(spark):
    """Half-alike texts agree on many bands, yet none of their full sets is sent on."""
    template = words(300, 5)
    texts = [" ".join(template + words(150, 100 + i)) for i in range(150)]
    nodes = []
    for i, found in enumerate(near_duplicates.shingle_sets(texts, 2)):
        nodes.append((i, len(found), near_duplicates.registers(found).tobytes()))
    nodes = spark.createDataFrame(nodes, "node long, size long, sketch binary")
    assert near_duplicates.candidate_groups(nodes).count() == 0


def test_components_of_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LINKS", 5)
    chain = [(i, i + 1) for i in range(40) if i % 10 != 9] + [(50, 60), (60, 50), (7, 7)]
    links = spark.createDataFrame(chain, "a long, b long").repartition(8)
    want = {(i, i - i % 10) for i in range(40)} | {(50, 50), (60, 50)}
    assert set(map(tuple, near_duplicates.components(links).collect())) == want


def test_register_estimate_follows_similarity():
    import numpy as np

    shared, own = np.arange(1, 1601, dtype=np.uint64), np.arange(5000, 5400, dtype=np.uint64)
    a = near_duplicates.registers(near_duplicates.scramble(shared * np.uint64(977)))
    b = near_duplicates.registers(near_duplicates.scramble(np.concatenate([shared, own]) * np.uint64(977)))
    estimate = near_duplicates.joint_similarity(a[None], b[None], np.array([1600.0]), np.array([2000.0]))[0]
    assert abs(estimate - 0.8) < 0.12


def test_others_in_a_band_do_not_keep_similar_sets_apart(spark):
    import numpy as np

    # Three bands of 64 registers, made up: all agree on the first, and only the last two nodes on most others.
    pick = np.random.default_rng(4)
    sketches = [pick.integers(100, 60_000, 192).astype(np.uint16) for _ in range(5)]
    sketches.append(sketches[-1].copy())
    sketches[-1][[70, 140]] += 1
    for sketch in sketches:
        sketch[:64] = 7
    nodes = spark.createDataFrame([(i, 1000, s.tobytes()) for i, s in enumerate(sketches)], "node long, size long, sketch binary")
    found = near_duplicates.candidate_groups(nodes, band_rows=64).collect()
    assert sorted(map(tuple, found)) == [(4, 4), (5, 4)]


def test_licenses_count_every_place(spark):
    texts = [None, "", "MIT License, mit\nlicense", "permit license", "the GNU General Public License", "a" * 50_000 + " mit license",
             "Permission is hereby granted, free of charge, to any old person obtaining a copy of this software and "
             "associated documentation files"]
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    places = {i: [(s["label"], s["start"]) for s in r["spans"] if s["phrase"]] for i, r in rows.items()}
    assert places == {0: [], 1: [], 2: [("mit", 0), ("mit", 2)], 3: [], 4: [("gpl", 2)], 5: [("mit", 1)], 6: []}
    assert [s["label"] for s in rows[6]["spans"]] == ["mit"]  # one word more than the notice
    assert [rows[i]["n_words"] for i in range(5)] == [0, 0, 4, 2, 5]


def test_leaks_are_found_whole_and_clean_texts_stay(spark):
    items = [(1, " ".join(words(30, 101)) + "\n" + " ".join(words(6, 102))), (2, " ".join(words(12, 103))), (3, None), (4, "")]
    noise = [" ".join(words(400, s)) for s in range(200, 206)]
    texts = [*noise, noise[0] + " " + items[0][1] + " " + noise[1], items[1][1].upper(), None, ""]
    table = spark.createDataFrame(items, "item_id long, text string")
    for per_index in (5000, 1):
        found = decontamination.find_leaks(documents(spark, texts), table, items_per_index=per_index)
        assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(6, 1), (7, 2)]
    kept = decontamination.drop_leaked(documents(spark, texts), table)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 8, 9]


def test_leaked_question_without_its_long_answer_is_found(spark):
    question, answer, noise = words(12, 111), words(40, 112), words(300, 113)
    half = question[:8] + answer[:24]  # enough of both
    texts = [" ".join(noise[:90] + part + noise[90:]) for part in (question, half, answer, question[:8])]
    for table in (spark.createDataFrame([(1, " ".join(question) + "\n" + " ".join(answer))], "item_id long, text string"),
                  spark.createDataFrame([(1, " ".join(question), " ".join(answer))], "item_id long, text string, answer string")):
        found = decontamination.find_leaks(documents(spark, texts), table)
        assert sorted(r["doc_id"] for r in found.collect()) == [0, 1]


def test_short_questions_and_answers_are_found(spark):
    question, noise = words(20, 121), words(300, 122)
    items = [(1, " ".join(question), "Paris"), (2, "zugzwang", None), (3, "blue whale", None), (4, "", "Paris")]
    parts = [question[:14] + ["paris"], question[:14], ["paris"], ["zugzwang"], ["blue", "whale"], ["whale", "blue"]]
    texts = [" ".join(noise[:90] + part + noise[90:]) for part in parts]
    table = spark.createDataFrame(items, "item_id long, text string, answer string")
    found = decontamination.find_leaks(documents(spark, texts), table)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 1), (3, 2), (4, 3)]


def test_leaks_are_found_without_their_punctuation(spark):
    plain = words(24, 131)
    marked = " ".join(w + mark for w, mark in zip(plain, [",", "", ".", "?»", " –", "'"] * 4))
    noise = " ".join(words(200, 132))
    for item, text in ((marked, " ".join(plain)), (" ".join(plain), marked), ("---\n" + marked, " ".join(plain))):
        table = spark.createDataFrame([(1, item), (2, "?! ...")], "item_id long, text string")
        found = decontamination.find_leaks(documents(spark, [noise + " " + text, noise + " ?! ...", "..."]), table)
        assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(0, 1)]


def test_retrieval_leaves_out_no_leak():
    pick = random.Random(5)
    items = [(i, " ".join(pick.choices("abcdefgh", k=pick.randint(3, 12))) + "\n" + " ".join(pick.choices("abcdefgh", k=pick.randint(3, 20))), None)
             for i in range(60)]
    index = decontamination.ItemIndex.build(items)
    for _ in range(200):
        text = " ".join(pick.choices("abcdefgh", k=4) + pick.choice(items)[1].split()[:pick.randint(3, 30)])
        present = decontamination.triples(text.split())
        leaked = {item.number for item in index.items
                  if (q := len(item.question & present) / len(item.question)) >= 0.8
                  or q >= 0.48 and len(item.answer & present) / len(item.answer) >= 0.48}
        assert set(decontamination.leaked_items(text, index, 0.8)) == leaked


def test_block_max_search_equals_full_scores():
    import numpy as np

    index = decontamination.ItemIndex.build([(i, " ".join(words(20, i % 90)), None) for i in range(120)])
    for seed in range(20):
        query = np.array(sorted({index.terms[w] for w in words(20, seed) if w in index.terms}))
        scores = {}
        for term in query:
            for item, weight in zip(*index.postings[term]):
                scores[item] = scores.get(item, 0) + weight
        assert sorted(index.search(query, 0.5)) == sorted(i for i, s in scores.items() if s >= 0.5)


def test_mix_meets_targets_and_cuts_texts_exactly(spark):
    sources = ["a", "b", None] * 100
    texts = [" " * (i % 3) + " ".join(words(5 + i % 60, i)) + "\n" * (i % 2) for i in range(299)] + [None]
    pieces, placed, sources_table = mixing.mix_sources(documents(spark, texts, sources), block_tokens=16, blocks_per_shard=32)
    rows = pieces.select("doc_id", "source", "from_token", "tokens", "piece_text", "shard", "slot").collect()
    again = mixing.mix_sources(documents(spark, texts, sources), block_tokens=16, blocks_per_shard=32)[0]
    assert sorted(map(str, rows)) == sorted(map(str, again.select(*rows[0].asDict()).collect()))
    for r in sources_table.collect():
        assert abs(sum(p["tokens"] for p in rows if p["source"] == r["source"]) - r["target"]) <= 32
    cuts = {}
    for r in rows:
        assert len(r["piece_text"].split()) == r["tokens"]
        cuts.setdefault(r["doc_id"], {})[r["from_token"]] = r["piece_text"]
    whole = [i for i, c in cuts.items() if sum(len(t.split()) for t in c.values()) == len(texts[i].split())]
    assert whole and all("".join(cuts[i][k] for k in sorted(cuts[i])) == texts[i] for i in whole)


def test_targets_share_out_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 10), (None, 500), ("d", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (1, 2, 3), 3.0).collect()}
    # a:1 b:2 c:3 d:1 null:2; a and c stop at 30, d at 0, the rest splits evenly.
    assert found == pytest.approx({"a": 30.0, "c": 30.0, "d": 0.0, "b": 730.0, None: 730.0})


@pytest.mark.parametrize("n", [1, 2, 5, 100, 1000])
def test_permutations_hit_every_number_once(spark, n):
    import numpy as np

    there = sharding.permute(np.arange(n), n, seed=5)
    assert sorted(there) == list(range(n))
    assert list(sharding.permute(there, n, seed=5, inverse=True)) == list(range(n))
    native = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3)).alias("p"))
    assert sorted(r["p"] for r in native.collect()) == list(range(n))


def test_shards_are_even_gapless_and_repeatable(spark):
    texts = [str(i % 7) for i in range(50)] + [None, ""]
    order = ["doc_id", "text"]
    rows = sharding.shard_rows(documents(spark, texts), 6, order).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(6)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {8, 9}
    assert sorted(map(str, rows)) == sorted(map(str, sharding.shard_rows(documents(spark, texts).repartition(1), 6, order).collect()))
    assert sharding.shard_rows(documents(spark, texts).limit(0), 6, order).count() == 0


def test_toxicity_learns_from_labels(spark):
    pick = random.Random(9)
    insults = ["made-up-slur", "made-up-insult", "made-up-curse"]  # made up for the test
    texts, labels = [None, ""], []
    for i in range(2, 900):
        text, toxic = words(pick.randint(20, 200), i), int(pick.random() < 0.3)
        for _ in range(3 * toxic):
            text.insert(pick.randrange(len(text)), pick.choice(insults))
        texts.append(" ".join(text))
        labels.append((i, toxic))
    known = spark.createDataFrame(labels[:600] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity(docs, known)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model)).collect()}
    held_out = labels[600:]
    assert sum((scores[i] >= 0.5) == bool(t) for i, t in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 and not math.isnan(s) for s in scores.values())
    assert toxicity.fit_toxicity(docs, known.where("toxic = 0")).weights == ()


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    insults = ["made-up-slur", "made-up-insult", "made-up-curse"]  # made up for the test
    labels = [(i, i % 2) for i in range(400)]
    docs = documents(spark, [" ".join(words(1000, i) + [f"{insults[(i + k) % 3]} {w}" for k, w in enumerate(words(4, -i))] * toxic)
                             for i, toxic in labels])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    scores = dict(map(tuple, docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model)).collect()))
    assert sum((scores[i] >= 0.5) == bool(t) for i, t in labels[300:]) >= 95
