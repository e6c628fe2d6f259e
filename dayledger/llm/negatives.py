"""Mine hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact inner products of whole numbers. Components of many candidates are made non-negative by a
common bias and laid side by side into the fields of one wide integer for each dimension. Multiplying that
integer by a component of the anchor multiplies all candidates at once; the sum over the dimensions holds every
candidate's score in a field of its own, from which the bias is taken off again.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.shards import answer_by_shard, matrix

SHARD_ROWS = 1 << 15
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these shares of its positive's score, in percent.
LOWEST, HIGHEST = 30, 90
ROW = ["id", "label", "vector", "positives"]


class PackedVectors:
    """Vectors of whole numbers with their components packed by dimension. Rows are sorted by id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, vectors = ids[order], labels[order], vectors[order]
        self.low = int(vectors.min(initial=0))
        self.high = int(vectors.max(initial=0)) - self.low
        self.sums = vectors.sum(1)
        self.biased = (vectors - self.low).T
        self.packed: dict[int, list[int]] = {}

    def fields(self, width: int) -> list[int]:
        """One integer per dimension, with the candidates' components in fields of ``width`` bytes."""
        if width not in self.packed:
            self.packed[width] = [int.from_bytes(c.astype(f"<u{width}").tobytes(), "little") for c in self.biased]
        return self.packed[width]

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """The inner product of every row with ``anchor``."""
        anchor = np.pad(anchor, (0, max(0, len(self.biased) - len(anchor))))[:len(self.biased)]
        low = min(0, int(anchor.min(initial=0)))
        factors = (anchor - low).tolist()
        # No field may overflow into the next one.
        width = 4 if sum(factors) * self.high < 1 << 32 else 8
        total = sum(f * p for f, p in zip(factors, self.fields(width)) if f)
        fields = np.frombuffer(total.to_bytes(width * len(self.ids), "little"), f"<u{width}").astype(np.int64)
        # (a - low) (x - self.low) summed over the dimensions, less the terms that the biases brought in.
        return fields + self.low * sum(factors) + low * self.sums


def best(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, best first; ties go to the earlier row."""
    if len(rows) > k:
        least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
        above, equal = rows[scores[rows] > least], rows[scores[rows] == least]
        rows = np.concatenate([above, equal[:k - len(above)]])
    return rows[np.lexsort((rows, -scores[rows]))]


def packed_shard(rows: pa.Table) -> PackedVectors:
    return PackedVectors(rows["id"].to_numpy(), rows["label"].to_numpy(),
                         matrix(rows["vector"].combine_chunks()))


def one_batch(found: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({c: np.concatenate([f[c] for f in found]) for c in found[0]})


def find_positives(shard: PackedVectors, anchors: pa.RecordBatch, k: int):
    """The shard's best rows of each anchor's label."""
    found = []
    for anchor, label, vector in zip(*(anchors[c].to_pylist() for c in ROW[:3])):
        scores = shard.scores(np.array(vector, np.int64))
        rows = best(scores, np.flatnonzero((shard.labels == label) & (shard.ids != anchor)), k)
        found.append({"anchor_id": np.full(len(rows), anchor), "id": shard.ids[rows], "score": scores[rows]})
    yield one_batch(found)


def find_negatives(shard: PackedVectors, anchors: pa.RecordBatch, k: int, lowest: int, highest: int):
    """The shard's best rows of other labels, in the range that each positive's score allows."""
    found = []
    for anchor, label, vector, positives in zip(*(anchors[c].to_pylist() for c in ROW)):
        scores = shard.scores(np.array(vector, np.int64))
        others = np.flatnonzero(shard.labels != label)
        percent = 100 * scores[others]
        for p in positives:
            near = (percent >= lowest * p["score"]) & (percent <= highest * p["score"])
            rows = best(scores, others[near], k)
            found.append({"anchor_id": np.full(len(rows), anchor), "positive_id": np.full(len(rows), p["id"]),
                          "positive_score": np.full(len(rows), p["score"]), "id": shard.ids[rows],
                          "score": scores[rows]})
    yield one_batch(found)


def ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group over all shards, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST,
                   key: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """For every row of ``anchors`` and each of its best rows of the same label, the best rows of other
    labels that score from ``lowest`` to ``highest`` percent of it.

    Gives anchor_id, positive_id, rank, negative_id, positive_score and negative_score. ``vector`` is an array
    of whole numbers whose products fit 63 bits; a shorter one counts as filled up with zeros. Ties go to the
    smaller key. Rows with a null key, label or vector take no part, and repeated rows count once.
    """
    def taken(df: DataFrame) -> DataFrame:
        return (df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("vector"))
                .dropna().dropDuplicates())

    none = F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives")
    table, asked = taken(vectors).withColumn("positives", none), taken(anchors)
    near = answer_by_shard(table, asked.withColumn("positives", none), "id", SHARD_ROWS, packed_shard,
                           partial(find_positives, k=positives), "anchor_id long, id long, score long")
    pairs = (ranked(near, ["anchor_id"], positives).groupBy("anchor_id")
             .agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    known = asked.join(pairs, asked.id == pairs.anchor_id).select(*ROW)
    far = answer_by_shard(table, known, "id", SHARD_ROWS, packed_shard,
                          partial(find_negatives, k=negatives, lowest=lowest, highest=highest),
                          "anchor_id long, positive_id long, positive_score long, id long, score long")
    return ranked(far, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
