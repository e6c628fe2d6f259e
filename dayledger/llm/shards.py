"""Compare a large table with a stream of questions, shard by shard.

The table is dealt into shards of bounded size. A task holds one shard at a time and answers the questions
as they stream by, so neither side has to fit in memory, and the table's rows are moved once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shard_number(key: str, shards: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(shards).cast("long"))


def matrix(vectors: pa.Array, size: int | None = None) -> np.ndarray:
    """List vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(int(lengths.max(initial=0)), size or 0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def answer_by_shard(table: DataFrame, questions: DataFrame, key: str, shard_rows: int,
                    build: Callable[[pa.Table], object],
                    answer: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]],
                    schema: str) -> DataFrame:
    """What ``answer(shard, questions)`` gives for every shard and every question.

    ``table`` and ``questions`` have the same columns. A shard holds about ``shard_rows`` rows, dealt by a hash of
    ``key``, and is made by ``build``. An empty shard gives nothing.
    """
    shards = max(1, math.ceil(table.count() / shard_rows))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    rows = (table.select(shard_number(key, shards).alias("shard"), F.lit(False).alias("asks"), "*")
            .unionByName(questions.select(every.alias("shard"), F.lit(True).alias("asks"), "*")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, shard = None, [], None
        for batch in batches:
            # A batch may span shards; each run of one shard and side is handled by itself.
            part, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((part[1:] != part[:-1]) | (asks[1:] != asks[:-1])) + 1
            cuts = [0, *changes.tolist(), len(part)]
            for start, end in zip(cuts, cuts[1:]):
                piece = batch.slice(start, end - start)
                if part[start] != current:
                    current, held, shard = part[start], [], None
                if not asks[start]:
                    held.append(piece)
                    continue
                if held:
                    shard, held = build(pa.Table.from_batches(held)), []
                if shard is not None:
                    yield from answer(shard, piece)

    return (rows.repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(run, schema))
