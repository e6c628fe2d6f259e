"""Token ids of a collection in binary shards, with keyed access.

A data set is a folder of Parquet files whose rows are shards. A shard holds the ids of consecutive
documents, in ascending order of their keys, as one raw little-endian payload, and an index: a minimal
perfect hash gives every key of the shard a slot of its own without storing the keys there, and the slot
holds a fingerprint of the key and the document's place. A lookup thus costs one hash, however many
documents there are, and the fingerprint tells keys that are not in the shard.

Spark's own writer commits the files, so lost executors and repeated tasks leave no half-written shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.tokens import END_ID, text_encoder

SHARD_IDS = 1 << 20
SEEDS = 64
SHARD = ("part int, shard int, width int, before long, first_key long, last_key long, n_ids long, "
         "keys array<long>, starts array<long>, seeds binary, prints binary, places binary, ids binary")


def mix(values: np.ndarray, seed) -> np.ndarray:
    """64-bit hashes of unsigned numbers (the SplitMix64 finaliser over value and seed)."""
    x = values + np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def key_hashes(keys: list[int | None]) -> np.ndarray:
    """One hash per key; the n-th copy of a key hashes differently from the others, and a null key
    from every number."""
    values = np.array([k or 0 for k in keys], np.int64).view(np.uint64)
    copies, seen = np.zeros(len(keys), np.uint64), {}
    for i, k in enumerate(keys):
        copies[i] = 2 * seen.get(k, 0) + (k is None)
        seen[k] = seen.get(k, 0) + 1
    return mix(values, copies + np.uint64(1))


class PerfectHash:
    """Slots 0 to n - 1 for n different hashes. ``seeds`` holds one number for each small bucket of
    hashes: the seed that sends them all to free slots or, for a single hash, its slot as -1 - slot."""

    def __init__(self, size: int, seeds: np.ndarray):
        self.size, self.seeds = size, seeds

    @staticmethod
    def build(hashes: np.ndarray) -> PerfectHash:
        n = len(hashes)
        buckets = max(1, n // 3)
        of = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(of, kind="stable")
        cuts = np.searchsorted(of[order], np.arange(buckets + 1))
        seeds, free = np.zeros(buckets, np.int32), np.ones(n, bool)
        by_size = np.argsort(-np.diff(cuts), kind="stable")
        for b in by_size:
            members = hashes[order[cuts[b]:cuts[b + 1]]]
            if len(members) < 2:
                break
            for first in range(1, 1 << 31, SEEDS):
                # Rows are seeds, tried many at a time; a row fits if its slots are free and differ.
                tried = np.arange(first, first + SEEDS, dtype=np.uint64)[:, None]
                slots = np.sort((mix(members, tried) % np.uint64(n)).astype(np.int64), axis=1)
                fits = free[slots].all(1) & (np.diff(slots) > 0).all(1)
                if fits.any():
                    break
            row = int(fits.argmax())
            seeds[b], free[slots[row]] = first + row, False
        left = iter(np.flatnonzero(free))
        for b in by_size:
            if cuts[b + 1] - cuts[b] == 1:
                seeds[b] = -1 - next(left)
        return PerfectHash(n, seeds)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        seed = self.seeds[(hashes % np.uint64(len(self.seeds))).astype(np.int64)].astype(np.int64)
        hashed = mix(hashes, np.maximum(seed, 0).astype(np.uint64)) % np.uint64(self.size)
        return np.where(seed < 0, -1 - seed, hashed.astype(np.int64))


def make_shard(keys: list[int | None], ids: list[np.ndarray], width: int) -> dict:
    """The index and payload columns of one shard."""
    hashes = key_hashes(keys)
    index = PerfectHash.build(hashes)
    slots = index.slots(hashes)
    prints, places = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<i4")
    prints[slots], places[slots] = (hashes >> np.uint64(32)).astype("<u4"), np.arange(len(keys))
    starts = np.cumsum([0, *map(len, ids)])
    known = [k for k in keys if k is not None]
    return {"first_key": min(known, default=None), "last_key": max(known, default=None),
            "n_ids": int(starts[-1]), "width": width, "keys": keys, "starts": starts.tolist(),
            "seeds": index.seeds.astype("<i4").tobytes(), "prints": prints.tobytes(),
            "places": places.tobytes(), "ids": np.concatenate(ids).astype(f"<u{width}").tobytes()}


class Shard:
    """Reads documents from one stored shard."""

    def __init__(self, row: dict):
        self.index = PerfectHash(len(row["keys"]), np.frombuffer(row["seeds"], "<i4"))
        self.prints = np.frombuffer(row["prints"], "<u4")
        self.places = np.frombuffer(row["places"], "<i4")
        self.starts = row["starts"]
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")

    def find(self, keys: list[int | None]):
        """(start in the shard, ids) of every key, or None for a key that is not there."""
        hashes = key_hashes(keys)
        slots = self.index.slots(hashes)
        match = self.prints[slots] == (hashes >> np.uint64(32)).astype(np.uint32)
        for place, known in zip(self.places[slots].tolist(), match.tolist()):
            a, b = self.starts[place:place + 2]
            yield (a, self.ids[a:b].astype("<u4")) if known else None


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> str:
    """Encode every text of ``docs``, each followed by ``end_id``, and store the ids below the new
    ``path`` in ascending order of the whole-number ``key``.

    Null texts count as empty. Null keys come first, repeated keys one after another. Ids take two bytes
    where the vocabulary allows, else four. A shard is closed once it holds ``shard_ids`` ids.
    """
    def encode(batches):
        import pyarrow as pa

        encoder = text_encoder(tokenizer)
        width = 2 if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else 4
        part, shard, before, size = TaskContext.get().partitionId(), 0, 0, 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            row = {"part": part, "shard": shard, "before": before, **make_shard(keys, ids, width)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([*((c, pa.int32()) for c in ("part", "shard", "width")),
                            *((c, pa.int64()) for c in ("before", "first_key", "last_key", "n_ids")),
                            ("keys", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                            *((c, pa.binary()) for c in ("seeds", "prints", "places", "ids"))])
        for batch in batches:
            for k, t in zip(batch["k"].to_pylist(), batch["t"]):
                keys.append(k)
                ids.append(encoder.ids(t.as_py(), end_id))
                size += len(ids[-1])
                if size >= shard_ids:
                    yield close()
                    shard, before, size, keys, ids = shard + 1, before + size, 0, [], []
        if keys:
            yield close()

    ordered = (docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
               .repartitionByRange("k").sortWithinPartitions("k"))
    (ordered.mapInArrow(encode, SHARD).write.mode("errorifexists")
     .option("compression", "zstd").parquet(path))
    return path


def part_starts(spark: SparkSession, path: str) -> dict[int, int]:
    """How many ids lie before each part. There is one part for each task that wrote the files."""
    rows = spark.read.parquet(path).groupBy("part").agg(F.sum("n_ids").alias("n")).collect()
    starts, total = {}, 0
    for r in sorted(rows, key=lambda r: r.part):
        starts[r.part] = total
        total += r.n
    return starts


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """All documents: the key, ``start`` (ids of all documents before it) and ``ids`` as little-endian
    unsigned 32-bit numbers, each read through the index."""
    earlier = part_starts(spark, path)

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                start = earlier[row["part"]] + row["before"]
                found = list(Shard(row).find(row["keys"]))
                yield pa.RecordBatch.from_pydict({
                    key: pa.array(row["keys"], pa.int64()),
                    "start": pa.array([start + a for a, _ in found], pa.int64()),
                    "ids": pa.array([x.tobytes() for _, x in found], pa.binary())})

    return spark.read.parquet(path).mapInArrow(read, f"`{key}` long, start long, ids binary")


def look_up(keys: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
    """The ids of the documents that ``keys`` names: the key and ``ids``, with no row for a key that is
    not stored. Only parts that may hold one of the keys are read; of a repeated key, the first document
    counts."""
    spark = keys.sparkSession
    shards = spark.read.parquet(path)
    first = [r for r in shards.groupBy("part").agg(F.min("first_key").alias("k"))
             .where("k is not null").orderBy("k").collect()]
    bounds, parts = np.array([r.k for r in first]), np.array([r.part for r in first] or [0])

    @F.pandas_udf("int")
    def part_of(k: pd.Series) -> pd.Series:
        return pd.Series(parts[np.maximum(np.searchsorted(bounds, k, side="right") - 1, 0)])

    wanted = (keys.select(F.col(key).cast("long").alias("k")).where("k is not null").distinct()
              .withColumn("part", part_of("k")))

    def find(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row in stored.to_dict("records"):
            near = asked.k[asked.k.between(row["first_key"], row["last_key"])].tolist()
            found += [(k, hit[1].tobytes()) for k, hit in zip(near, Shard(row).find(near)) if hit]
        return pd.DataFrame(found, columns=[key, "ids"]).drop_duplicates(key)

    held = shards.join(wanted.select("part").distinct(), "part", "left_semi")
    return (wanted.groupBy("part").cogroup(held.groupBy("part"))
            .applyInPandas(find, f"`{key}` long, ids binary"))
