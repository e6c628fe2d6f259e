"""Similar texts against comparing all pairs of shingle sets."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayledger.llm import minhash


def plain_set(text):
    words = [w for w in "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "")
             .replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(texts):
    sets = [plain_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize("pairs_per_row, block_texts", [(minhash.PAIRS_PER_ROW, minhash.BLOCK_TEXTS), (0, 3)])
def test_components_match_all_pairs(spark, monkeypatch, pairs_per_row, block_texts):
    monkeypatch.setattr(minhash, "PAIRS_PER_ROW", pairs_per_row)
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", block_texts)
    monkeypatch.setattr(minhash, "PIVOT_ROUNDS", 2)
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéß", k=5)) for _ in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "Two words", "two  words", "one one one", "one one one one"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice((6, 40, 200)))
        for edits in (0, 0, 1, 2, 3, 5, 8):  # copies of one text are not all similar to each other
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper().replace("É", "é") if edits == 1 else "\n".join(copy))
    df = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, n int, node string")
    found = minhash.near_duplicates(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_components(texts)


@pytest.mark.parametrize("common_holders", [0, 3, 99])
def test_common_counts_match_intersections(monkeypatch, common_holders):
    monkeypatch.setattr(minhash, "COMMON_HOLDERS", common_holders)
    rng = np.random.default_rng(1)
    a, b = ([set((rng.integers(0, 60, k) ** 2 // 30).tolist()) for k in rng.integers(0, 30, n)] for n in (20, 31))
    flat = [(np.repeat(np.arange(len(x)), [len(s) for s in x]), np.array([v for s in x for v in s])) for x in (a, b)]
    assert minhash.common_counts(*flat, (20, 31)).tolist() == [[len(x & y) for y in b] for x in a]


def test_odd_ids(spark):
    long = " ".join(map(str, range(5000)))
    rows = [(4, long), (4, long), (2, long + " end"), (None, long), (None, "alone here now"), (9, ""), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (4, 4998, 2), (4, 4998, 2), (2, 4999, 2), (None, 4998, 2), (None, 1, None), (9, 0, 9), (None, 0, None)], key=str)
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_wanted_texts_are_moved(spark):
    docs = spark.range(5000).selectExpr("id AS key", "concat('text ', id) AS text").withColumn(
        "version", F.xxhash64("text"))
    found = minhash.marked(docs, docs.where("key % 100 = 7"))
    assert found.columns == docs.columns
    keys = {r.key for r in found.collect()}
    assert keys >= set(range(7, 5000, 100)) and len(keys) < 60
    assert minhash.marked(docs, docs.limit(0)).count() == 0
