"""Hard negatives against a full sort of all scores."""

import numpy as np
import pytest

from dayledger.llm import negatives


def plain_negatives(rows, anchors, positives=5, count=10):
    rows = {k: (label, np.array(v)) for k, label, v in rows}
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-int(vector @ v), k) for k, (_, v) in rows.items() if k != a)
        for p, i in [x for x in scores if rows[x[1]][0] == label][:positives]:
            near = [x for x in scores if rows[x[1]][0] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:count]
            out |= {(a, i, rank, k, -p, -s) for rank, (s, k) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("shard_rows", [1 << 15, 40])
def test_hard_negatives_match_a_full_sort(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(negatives, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(5)
    centres = rng.integers(-90, 200, (4, 10))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 4] + rng.integers(-60, 60, 10)).tolist()) for i in range(300)]
    rows[60:140] = [(i, i % 3, rows[0][2]) for i in range(60, 140)]  # a common vector: many ties
    rows[150] = (150, 1, [0] * 10)
    rows[170] = (170, 9, rows[170][2])  # no other row has its label
    odd = [(1000, None, [1] * 10), (1001, 1, None), (None, 1, [999] * 10), rows[7]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd],
                               "vec_id long, label int, vector array<long>, score string")
    found = negatives.hard_negatives(df, df.where("vec_id % 10 = 0")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(rows, range(0, 300, 10))
    assert negatives.hard_negatives(df.limit(0), df).count() == 0
    assert negatives.hard_negatives(df, df.limit(0)).count() == 0


@pytest.mark.parametrize("top", [3, 300, 1 << 26])
def test_packed_scores_are_exact(top):
    rng = np.random.default_rng(top)
    vectors, anchor = rng.integers(-top, top, (50, 7)), rng.integers(-top, top, 7)
    shard = negatives.PackedVectors(np.arange(50), np.zeros(50), vectors)
    assert (shard.scores(anchor) == vectors @ anchor).all()
    assert (shard.scores(anchor[:4]) == vectors[:, :4] @ anchor[:4]).all()
