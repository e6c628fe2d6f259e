"""Near-duplicate texts by the Jaccard similarity of their word shingles, found with min-max hashing.

A signature keeps both the smallest and the largest hash of a text's shingles under each permutation, so half
the permutations give as many values. Two texts agree on a value about as often as their similarity says.
Texts that agree on a whole band of values are candidates. One bit of every value is kept as a sketch, which
rules out most of them; the others are compared on their full shingle sets.

At a similarity of 0.85, two texts share none of 24 bands of 5 values in about 1 of a million pairs, and differ in
more than 25 of the 120 bits of their sketches in about 2 of a million. The more similar, the rarer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.components import connected_components
from dayledger.sources.outputs import stored

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
BANDS, BAND_VALUES = 24, 5
SEED = 42
WORDS_HELD = 1 << 20
# Hashes permuted at a time.
BLOCK = 1 << 10
# No more pivots are drawn once fewer pairs are left than this times the bucket rows.
PAIRS_PER_ROW = 2
PIVOT_ROUNDS = 8
SKETCH_BITS_APART = 25
# A block of texts that are compared with another block in one task holds no more texts and shingles than this.
BLOCK_TEXTS, BLOCK_SHINGLES = 1 << 12, 1 << 20
# Wanted texts are marked in a table of so many bits, which is small enough to send to every task.
MARKS = 1 << 26
# Shingles that more texts of a block hold are counted by matrix products.
COMMON_HOLDERS = 64


def random_odd(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, n, dtype=np.uint64) | np.uint64(1)


PERMUTATIONS = random_odd(SEED, BANDS * BAND_VALUES // 2)
MIXERS = random_odd(SEED + 1, BAND_VALUES)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_HELD:
            self.clear()
        value = xxhash.xxh64_intdigest(word, SEED)
        self[word] = value = value - ((value >> 63) << 64)  # numpy takes signed numbers over faster
        return value


def shingle_set(text: str | None, known: WordHashes, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``n`` words. Letters A-Z count as lower case, and ASCII
    white space separates words. A text of fewer words is one shingle, one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.int64, len(words)).view(np.uint64)
    width = min(n, len(words))
    if not width:
        return hashes
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = scrambled(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - width + 1 + i])
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


def signature_values(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest hash under each permutation, for a set that is not empty."""
    least, most = np.full(len(PERMUTATIONS), -1, np.int64).view(np.uint64), np.zeros(len(PERMUTATIONS), np.uint64)
    for i in range(0, len(shingles), BLOCK):
        permuted = shingles[i:i + BLOCK, None] * PERMUTATIONS
        least, most = np.minimum(least, permuted.min(0)), np.maximum(most, permuted.max(0))
    return scrambled(np.stack([least, most], 1).ravel())


def bands(values: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature."""
    mixed = (values.reshape(BANDS, BAND_VALUES) * MIXERS).sum(1, dtype=np.uint64)
    return scrambled(mixed + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketch(values: np.ndarray) -> np.ndarray:
    """One bit of each value of a signature, in two numbers."""
    bits = np.pad((values & np.uint64(1)).astype(np.uint8), (0, 128 - len(values)))
    return np.packbits(bits).view(np.int64)


def signature(text: str | Column, words_per_shingle: int) -> Column:
    """``n_shingles``, ``set_id`` (a hash of the whole set), ``sketch`` and ``bands`` of a text; null but for the
    first where it has no words."""
    known = WordHashes()

    @F.pandas_udf("n_shingles long, set_id long, sketch array<long>, bands array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = shingle_set(text, known, words_per_shingle)
            if not len(s):
                rows.append((0, None, None, None))
                continue
            digest = np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64)
            values = signature_values(s)
            rows.append((len(s), int(digest), sketch(values), bands(values)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "sketch", "bands"]).astype({"set_id": "Int64"})

    return of(text)


def full_sets(text: str | Column, words_per_shingle: int) -> Column:
    known = WordHashes()

    @F.pandas_udf("array<long>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, known, words_per_shingle).view(np.int64) for t in texts])

    return of(text)


def plausible(percent: int) -> Column:
    """Whether the columns of a bucket row and of another (``other_...``) allow a similarity of ``percent``."""
    apart = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in ("s1", "s2"))
    return ((F.col("part") != F.col("other_part")) & (apart <= SKETCH_BITS_APART)
            & (100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")))


def named_other(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({c: f"other_{c}" for c in ("node", "n", "s1", "s2", "part")})


def pivot_pairs(rows: DataFrame, seed: int, percent: int) -> DataFrame:
    """Each row of a bucket beside one member that stands for the bucket in this round."""
    draw = F.xxhash64(F.lit(seed), "node")
    pivots = rows.groupBy("bucket").agg(*[F.min_by(c, draw).alias(c) for c in ("node", "n", "s1", "s2", "part")])
    pivots = stored(rows.sparkSession, named_other(pivots), "bucket-pivots")
    return rows.join(pivots, "bucket").where(plausible(percent))


def marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``version``, a hash, is in ``wanted``, and at most a few others. No row is moved."""
    word, bit = F.expr(f"shiftright(version & {MARKS - 1}, 6)"), F.expr("cast(version & 63 AS int)")
    marks = (wanted.select(word.alias("word"), bit.alias("bit")).groupBy("word")
             .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    return (docs.join(F.broadcast(marks), word == F.col("word")).where(F.getbit("bits", bit) == 1)
            .select(docs.columns))


def sets_of(nodes: DataFrame, places: DataFrame, docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """The full shingle set ``s`` of each node. ``places`` names the document (key and text hash) that stands for
    it, so that of many copies only one text is moved, and texts that no node needs stay where they are."""
    spark = nodes.sparkSession
    wanted = stored(spark, places.join(nodes, "node"), "wanted-texts")
    docs = marked(docs.withColumn("version", F.xxhash64("text")), wanted).alias("d")
    same = F.col("d.key").eqNullSafe(F.col("w.key")) & (F.col("d.version") == F.col("w.version"))
    texts = docs.join(wanted.alias("w"), same).select("node", "text").dropDuplicates(["node"])
    return stored(spark, texts.select("node", full_sets("text", words_per_shingle).alias("s")), "shingle-sets")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, other_node) whose full shingle sets are similar."""
    pairs = pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
    both = (pairs.distinct().join(sets.select(F.col("node").alias("a"), F.col("s").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("s").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def holders(owner: np.ndarray, shingle: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts that hold each of ``n`` shingles: all in one array, with the start and size of each part."""
    sizes = np.bincount(shingle, minlength=n)
    return owner[np.argsort(shingle, kind="stable")], np.cumsum(sizes) - sizes, sizes


def common_counts(a: tuple, b: tuple, shape: tuple[int, int]) -> np.ndarray:
    """How many shingles each text of ``a`` has in common with each text of ``b``. Both are given as the owners of
    shingles and the shingles, numbered from 0."""
    n = 1 + max(a[1].max(initial=-1), b[1].max(initial=-1))
    (texts_a, start_a, size_a), (texts_b, start_b, size_b) = holders(*a, n), holders(*b, n)
    often = (np.maximum(size_a, size_b) > COMMON_HOLDERS) & (size_a > 0) & (size_b > 0)
    counts = np.zeros(shape, np.float32)
    column, width = np.where(often, np.cumsum(often) - 1, -1), 1 << 11
    for first in range(0, int(often.sum()), width):
        sides = []
        for (owner, shingle), rows in zip((a, b), shape):
            at = column[shingle] - first
            here = (at >= 0) & (at < width) & often[shingle]
            sides.append(np.zeros((rows, width), np.float32))
            sides[-1][owner[here], at[here]] = 1
        counts += sides[0] @ sides[1].T
    pairs = np.where(often, 0, size_a * size_b)
    rare = np.flatnonzero(pairs)
    groups = np.cumsum(pairs[rare]) >> 22
    for part in np.split(rare, np.flatnonzero(np.diff(groups)) + 1):
        # Every holder in a beside every holder in b, shingle by shingle.
        shingle = np.repeat(part, pairs[part])
        at = np.arange(len(shingle)) - np.repeat(np.cumsum(pairs[part]) - pairs[part], pairs[part])
        i = texts_a[start_a[shingle] + at // size_b[shingle]]
        j = texts_b[start_b[shingle] + at % size_b[shingle]]
        np.add.at(counts.ravel(), i * shape[1] + j, np.float32(1))
    return counts


def smallest_reachable(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` numbers, the smallest that links i-j lead to."""
    least, before = np.arange(n), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        least = least[least]
    return least


def block_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar texts with a bucket in common, without making their pairs.

    Every text lives in a block with others of its largest bucket. Two blocks that meet in a bucket are compared as
    a whole in one task, which gives at most one link per text. So a set is moved once for each block that its own
    block meets, not once for each candidate.
    """
    import pyarrow as pa

    spark = rows.sparkSession
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("m"))
    rows = stored(spark, rows.select("node", "n", "bucket").join(stored(spark, sizes, "bucket-sizes"), "bucket"),
                  "sized-bucket-rows")
    homes = stored(spark, rows.groupBy("node", "n").agg(F.max(F.struct("m", "bucket"))["bucket"].alias("home")), "homes")
    chunks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES))
    chunks = stored(spark, homes.groupBy("home").agg(chunks.alias("chunks")), "home-sizes")
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "chunks"))
    blocks = stored(spark, homes.join(chunks, "home").select("node", block.alias("block")), "blocks")
    met = stored(spark, rows.join(blocks, "node").select("bucket", "block").distinct(), "blocks-of-buckets")
    tasks = (met.withColumnRenamed("block", "x").join(met.withColumnRenamed("block", "y"), "bucket")
             .where("x <= y").select("x", "y").distinct())
    sent = tasks.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    members = stored(spark, blocks.join(sets, "node"), "block-members")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, s = table["node"].to_numpy(), table["s"].combine_chunks()
        size = np.diff(s.offsets.to_numpy())
        shingle = np.unique(s.flatten().to_numpy(), return_inverse=True)[1]
        owner = np.repeat(np.arange(len(nodes)), size)
        first = table["block"].to_numpy() == table["x"][0].as_py()
        sides = []
        for side in (first, ~first if not first.all() else first):
            here = side[owner]
            sides.append((np.flatnonzero(side), ((np.cumsum(side) - 1)[owner[here]], shingle[here])))
        (at_a, a), (at_b, b) = sides
        common = common_counts(a, b, (len(at_a), len(at_b)))
        i, j = np.nonzero((100 + percent) * common >= percent * (size[at_a][:, None] + size[at_b]))
        least = smallest_reachable(at_a[i], at_b[j], len(nodes))
        linked = least != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[least[linked]]})

    return (sent.join(members, "block").select("x", "y", "block", "node", "s").groupBy("x", "y")
            .applyInArrow(compare, "a long, b long"))


def open_buckets(rows: DataFrame) -> DataFrame:
    """Buckets with rows of several parts: the number of rows, and the pairs of different parts ``left``."""
    m = F.col("m").cast("double")
    return (rows.groupBy("bucket", "part").agg(F.count("*").alias("m")).groupBy("bucket")
            .agg(F.sum("m").alias("rows"),
                 ((F.sum(m) * F.sum(m) - F.sum(m * m)) / 2).alias("left"), F.count("*").alias("parts"))
            .where("parts > 1"))


def near_links(sets: DataFrame, docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Columns a and b of every node (distinct set) that is linked to a smaller one, directly or through others:
    the node, and the smallest node that it can reach.

    A bucket (band value) of m members has m^2 / 2 pairs, and most are not needed in a large group of copies. As
    long as that settles most of the pairs left, each round compares the members of a bucket with one of them and
    joins what is similar; only buckets with unconnected nodes then go on. At last these are compared in full, block
    by block, so no link is lost.
    """
    spark = sets.sparkSession
    rows = sets.select("node", "n", F.col("sketch")[0].alias("s1"), F.col("sketch")[1].alias("s2"),
                       F.explode("bands").alias("bucket"), F.col("node").alias("part"))
    links = parts = spark.createDataFrame([], "a long, b long")
    full, before, turn = None, float("inf"), 0
    while True:
        buckets = stored(spark, open_buckets(rows), "open-buckets")
        rows = stored(spark, rows.join(buckets.select("bucket"), "bucket", "left_semi"), "bucket-rows")
        left, total = buckets.agg(F.sum("left"), F.sum("rows")).first()
        if not total:
            break
        if full is None:
            full = sets_of(rows.select("node").distinct(), sets.select("node", "key", "version"), docs,
                           words_per_shingle)
        settled = turn >= PIVOT_ROUNDS or left <= PAIRS_PER_ROW * total or left > before / 2
        if settled:
            found = block_links(rows, full, percent)
        else:
            found = similar_pairs(pivot_pairs(rows, turn, percent), full, percent)
        links = stored(spark, links.unionByName(found), "similar-pairs")
        parts = connected_components(links)
        if settled:
            break
        before, turn = left, turn + 1
        rows = rows.drop("part").join(parts, F.col("node") == F.col("a"), "left").select(
            "node", "n", "s1", "s2", "bucket", F.coalesce("b", "node").alias("part"))
    return parts


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Every document's key, ``n_shingles`` and ``component_id``: the smallest key that a chain of texts with a
    similarity of ``percent`` or more leads to.

    Texts with the same shingles are compared as one. A text without words is linked with nothing. A row with a
    null key takes part like any other, but gives no component its name.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = stored(spark, docs.select("key", F.xxhash64("text").alias("version"),
                                       signature("text", words_per_shingle).alias("s"))
                    .select("key", "version", "s.*"), "signatures")
    sets = stored(spark, signed.where("set_id IS NOT NULL").groupBy(F.col("set_id").alias("node")).agg(
        F.min("key").alias("key"), F.coalesce(F.min_by("version", "key"), F.min("version")).alias("version"),
        *[F.first(c).alias(name) for c, name in (("n_shingles", "n"), ("sketch", "sketch"), ("bands", "bands"))]),
        "distinct-sets")
    parts = near_links(sets, docs, words_per_shingle, percent)
    roots = stored(spark, sets.join(parts, F.col("node") == F.col("a"), "left").select(
        "node", "key", F.coalesce("b", "node").alias("root")), "components")
    names = stored(spark, roots.groupBy("root").agg(F.min("key").alias("component_id")), "component-names")
    classes = stored(spark, roots.join(names, "root").select(F.col("node").alias("set_id"), "component_id"), "classes")
    own = F.when(F.col("set_id").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return signed.join(classes, "set_id", "left").select(F.col("key").alias(key), "n_shingles",
                                                         own.alias("component_id"))
