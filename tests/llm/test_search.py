"""Exact top-k search against a full sort."""

import numpy as np
import pytest

from dayledger.llm import search


@pytest.mark.parametrize("shard_rows", [1 << 14, 60])
def test_top_k_matches_full_sort(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 12)) * (rng.random((400, 12)) < 0.7)
    vectors[100:220] = vectors[0]  # a common vector: many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] + [0.0] * 11), (1003, [float("inf")]),
           (None, [9.0] * 12), (1004, []), (3, rows[3][1])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, score string")
    df = df.withColumn("vector", search.whole_numbers("embedding"))
    found = search.top_k(df, df.where("vec_id % 10 = 0"), 5).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    whole[1004] = np.zeros(12, int)
    expected = set()
    for q in range(0, 400, 10):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected
    assert search.top_k(df.limit(0), df, 5).count() == 0
