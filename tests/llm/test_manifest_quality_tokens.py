"""Merkle proofs, quality rules and token alignment, against plain Python over small rows made up for the test."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridiron.llm import merkle_manifest, quality_rules, token_alignment


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def hash_up(digests):
    """Root over digests, and each one's path of (side of the other, other), found by walking up one leaf at a time."""
    levels = [list(digests)]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    paths = []
    for at in range(len(digests)):
        path = []
        for level in levels[:-1]:
            other = at ^ 1
            path.append(("left" if other < at else "right", level[other] if other < len(level) else ""))
            at //= 2
        paths.append(path)
    return levels[-1][0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 5, None: 3, "b": 1, "é": 9, "z": 2}, {"b": 33}])
def test_proofs_equal_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", 2)
    monkeypatch.setattr(merkle_manifest, "SMALL_ROWS", 4)
    leaves = [(i // 2 if i % 5 else None, part, sha(f"{part}{i}"), sha("changed") if i % 3 == 0 else None)
              for part, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(leaves)
    rows = spark.createDataFrame(leaves, "id long, part string, leaf string, changed string")
    found = sorted(map(tuple, merkle_manifest.prove_rows(rows).collect()), key=lambda r: r[1])
    parts = {part: sorted((r for r in leaves if r[1] == part), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
             for part in sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))}
    trees = [hash_up([r[2] for r in held]) for held in parts.values()]
    root, above = hash_up([tree[0] for tree in trees])
    want = []
    for held, (subroot, paths), top in zip(parts.values(), trees, above):
        for (own, _, leaf, changed), path in zip(held, paths):
            node = changed or leaf
            for side, other in path + top:
                node = sha(other + node if side == "left" else node + other)
            want.append((own, leaf, subroot, root, sha("".join(other for _, other in path + top)), node, node == root))
    assert found == sorted(want, key=lambda r: r[1])
    assert all(r[6] == (r[3] == r[5]) for r in found)


def test_row_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "", "é"), (None, None, None)], "a int, b string, c string")
    found = [r[0] for r in rows.select(merkle_manifest.row_digest([F.col(c) for c in "abc"])).collect()]
    assert found == [sha("1:12:é-"), sha("1:10:2:é"), sha("---")]


def shouted(text):
    return text.upper().replace(" ", "!! ")


def test_rules_hold_out_of_sample(spark):
    pick = random.Random(2)
    vocabulary = ["river", "stone", "under", "light", "and", "the", "walked", "slowly", "home", "seven"]
    texts = []
    for i in range(1200):
        text = " ".join(pick.choice(vocabulary) + pick.choice("abcdef") for _ in range(pick.randrange(20, 80)))
        bad = i % 4 == 0
        texts.append((i, (shouted(text) if i % 8 else " ".join([text[:6]] * 40)) if bad else text, int(not bad)))
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int").repartition(3)
    model = quality_rules.fit_quality(docs.select("doc_id", "text"), docs.where("doc_id < 800").select("doc_id", "quality"))
    assert 0 < len(model.rules) < 200
    scored = quality_rules.score_quality(docs.where("doc_id >= 800"), model).collect()
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored)
    # Plain Python agrees with the compiled column on every rule.
    rows = quality_rules.with_statistics(docs.where("doc_id >= 1150")).withColumn("score", quality_rules.quality_score(model)).collect()
    for r in rows:
        odds = model.base + sum(weight for rule, weight in model.rules
                                if all((r["_stat_" + name] > value) == above for name, above, value in rule))
        assert r["score"] == pytest.approx(1 / (1 + 2.718281828459045 ** -odds))


def test_quality_of_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a" * 100_000, "x"), (3, "!" * 9, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 7)], "doc_id long, quality int")
    model = quality_rules.fit_quality(docs, labels)
    scores = [r["score"] for r in quality_rules.score_quality(docs, model).collect()]
    assert scores == [pytest.approx(0.75)] * 4
    stats = quality_rules.with_statistics(docs).where("doc_id < 3").drop("doc_id", "text").distinct().collect()
    assert len(stats) == 1


def test_tightest_conditions_stay():
    assert quality_rules.tightest(((1, True, 0.2), (0, False, 5.0), (1, True, 0.4), (1, False, 0.9), (0, False, 3.0))) == (
        (0, False, 3.0), (1, False, 0.9), (1, True, 0.4))


TEXTS = [None, "", " ", "a", "the quick brown fox", " the  quick\n brown fox \n", "The quick brown fox's den, the quick brown fox",
         "naïve café — 東京 🙂 ok", "<|endoftext|> and <s> </s> <unk>", "tab\tand\r\nlines\n\n\nend", "a▁b", "x" * 3000, "1234567 89 -- ::))   é",
         "　wide   line", "the quick brown fox", "é combining", "ﬁ ligature"]


def plain_alignment(texts, folder):
    """Encodes whole texts and compares every pair of tokens."""
    model_a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    model_a.encode_special_tokens = True
    model_b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # A byte-level vocabulary writes printable Latin-1 as itself and other bytes, in order, from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    aligned = []
    for text in texts:
        a = model_a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model_b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in model_a.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(model_b.id_to_piece(i)[3:5], 16)]) if model_b.is_byte(i) else
                   model_b.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            aligned.append(([], [], [], []))
            continue
        ends_a, ends_b = ([sum(map(len, held[:i + 1])) for i in range(len(held))] for held in (bytes_a, bytes_b))
        links = [(x, y) for x, end_x, size_x in zip(a, ends_a, map(len, bytes_a)) for y, end_y, size_y in zip(b, ends_b, map(len, bytes_b))
                 if max(end_x - size_x, end_y - size_y) < min(end_x, end_y)]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
            start = end
        aligned.append((a, b, groups, links))
    counts = Counter(link for *_, links in aligned for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(i, len(a), len(b), len(groups), len(links), sum(counts[link] == highest[link[1]] for link in links),
             sum(counts[link] for link in links), sha(";".join(groups)) if a else "") for i, (a, b, groups, links) in enumerate(aligned)]


@pytest.mark.parametrize("frequent", [3, 200_000])
def test_alignment_equals_plain_comparison(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = token_alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    assert sorted(map(tuple, found.collect())) == plain_alignment(TEXTS, folder)
