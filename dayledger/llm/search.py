"""Exact top-k search by inner product, with MaxScore pruning.

The vectors are the documents of an inverted index and their dimensions its terms: a term's postings are
the values of one dimension, kept as a dense column because nearly every vector has one. The index is cut
into shards. In a shard, the largest contribution of each dimension bounds what it can add to a score. The
dimensions with small bounds that together cannot lift a row into the result are non-essential: only the
essential ones are traversed for all rows, the others are looked up for rows that can still compete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayledger.llm.shards import answer_by_shard, matrix

SHARD_ROWS = 1 << 14
PROBE = 8


def best_rows(postings: np.ndarray, rows: np.ndarray, ids: np.ndarray, query: np.ndarray,
              own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows other than ``own``; ties go to the smaller id.

    ``postings`` holds the values by dimension as 32-bit floats, which serve for bounds only; ``rows``
    the same values by row as whole numbers, from which final scores are computed.
    """
    weight = query.astype(np.float32)
    bound = np.maximum(weight * postings.max(1), weight * postings.min(1))
    order = np.argsort(-bound, kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
    # Sums in 32 bits are off by far less than this; rows within it of the threshold are kept.
    slack = 1e-5 * float(np.abs(weight) @ np.abs(postings).max(1)) + 1
    other = ids != own

    def threshold(some: np.ndarray) -> float:
        some = some[other[some]]
        if len(some) < k:
            return -math.inf
        return float(np.partition(rows[some] @ query, len(some) - k)[len(some) - k]) - slack

    least = threshold(np.arange(min(len(ids), 64)))
    split = int(np.argmax(rest < least)) if (rest < least).any() else len(order)
    essential = order[:split]
    score = weight[essential] @ postings[essential]
    promising = np.argpartition(-score, min(4 * k, len(score) - 1))[:4 * k + 1]
    least = max(least, threshold(promising))
    live = np.flatnonzero(other & ~(score + rest[split] < least))
    score = score[live]
    for i in range(split, len(order), PROBE):
        terms = order[i:i + PROBE]
        score += weight[terms] @ postings[np.ix_(terms, live)]
        keep = ~(score + rest[min(i + PROBE, len(order))] < least)
        live, score = live[keep], score[keep]
    exact = rows[live] @ query
    best = np.lexsort((ids[live], -exact))[:k]
    return ids[live][best], exact[best]


class Shard:
    """The index of some vectors: their values by dimension and by row."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["id"].to_numpy()
        self.rows = matrix(vectors["v"].combine_chunks())
        self.postings = np.ascontiguousarray(self.rows.T.astype(np.float32))


def ask(shard: Shard, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """The shard's best rows for each query."""
    size = shard.rows.shape[1]
    asked = matrix(queries["v"], size)[:, :size]  # further components would meet zeros
    found = [(q, *best_rows(shard.postings, shard.rows, shard.ids, w, q, k))
             for q, w in zip(queries["id"].to_pylist(), asked)]
    yield pa.RecordBatch.from_pydict({
        "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
        "id": np.concatenate([i for _, i, _ in found]),
        "score": np.concatenate([s for _, _, s in found])})


def whole_numbers(vector: str | Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null where the vector is null or has a null, infinite or
    NaN component."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(v, lambda x: F.floor(scale * x.cast("double"))))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id",
          vector: str = "vector") -> DataFrame:
    """For every row of ``queries``, the ``k`` rows of ``vectors`` with another key and the largest
    inner product: query_id, rank, the key and score.

    ``vector`` is an array of whole numbers whose products fit 64 bits; a shorter one counts as filled up
    with zeros. Rows with a null key or vector take no part, and repeated rows count once. Every vector is
    moved once, to its shard, whose index is built once and then asked by all queries as they stream by.
    """
    def taken(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where(
            "id is not null and v is not null").dropDuplicates(["id", "v"])

    found = answer_by_shard(taken(vectors), taken(queries), "id", SHARD_ROWS, Shard, partial(ask, k=k),
                            "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
