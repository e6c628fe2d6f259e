"""Near-duplicate texts by 64-bit fingerprints that differ in few bits.

A fingerprint bit is set if it is set in most hashes of the text's word shingles, so similar texts get
similar fingerprints. Fingerprints within the bit budget are found with a self-join of binary tries: two
nodes are compared by the bits on the way to them, and a pair of subtrees is given up as soon as these
differ in more bits than the budget allows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.components import connected_components
from dayledger.sources.outputs import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints joined at a time in one task, and pairs of trie nodes held at a time.
TRIE_ROWS = 1 << 18
NODE_PAIRS = 1 << 17
LEAF_PAIRS = 16


def text_fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned number; 0 without words. Letters A-Z count as lower
    case, and ASCII white space separates words. A text of fewer words is one shingle."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - words_per_shingle + 1)
    starts = np.concatenate([[0], ends[:n - 1]]).tolist()
    stops = (ends[min(words_per_shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    count = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        count += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > n).tobytes(), "big")


def fingerprint(text: str | Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = [text_fingerprint(t, words_per_shingle) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return of(text)


def join_nodes(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the first row that it is linked to, directly or through others.

    Rows are sorted by group, then fingerprint, and links stay within a group. A trie node is a range of
    rows, and all node pairs of one depth are advanced together. Pairs of subtrees whose rows are
    connected already are skipped: they cannot change the result, and a cluster of many near copies
    thus never has all its pairs compared.
    """
    n = len(prints)
    root = np.arange(n)
    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    stack = [(0, cuts, np.append(cuts[1:], n), cuts, np.append(cuts[1:], n), np.zeros(len(cuts), int))]
    while stack:
        depth, a, a_end, b, b_end, error = stack.pop()
        run = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        joined = (run[a] == run[a_end - 1]) & (run[b] == run[b_end - 1]) & (root[a] == root[b])
        pairs = (a_end - a) * (b_end - b)
        small = ~joined & ((pairs <= LEAF_PAIRS) | (depth == 64))
        connect(root, prints, a[small], a_end[small], b[small], b_end[small], max_bits)
        a, a_end, b, b_end, error = (x[~joined & ~small] for x in (a, a_end, b, b_end, error))
        if not len(a):
            continue
        bit = (prints >> np.uint64(63 - depth)) & np.uint64(1)
        ones = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        a_mid, b_mid = (end - (ones[end] - ones[start]) for start, end in ((a, a_end), (b, b_end)))
        other = a != b
        children = [np.concatenate(x) for x in zip(
            (a, a_mid, b, b_mid, error), (a_mid, a_end, b_mid, b_end, error),
            (a, a_mid, b_mid, b_end, error + 1),
            (a_mid[other], a_end[other], b[other], b_mid[other], error[other] + 1))]
        a, a_end, b, b_end, error = children
        live = (a < a_end) & (b < b_end) & (error <= max_bits) & ((a != b) | (a_end - a > 1))
        # Last in, first out: pairs with the fewest differing bits come first and connect the most.
        order = np.argsort(-error[live], kind="stable")
        nodes = [x[live][order] for x in children]
        for i in range(0, len(order), NODE_PAIRS):
            stack.append((depth + 1, *(x[i:i + NODE_PAIRS] for x in nodes)))
    return root


def connect(root, prints, a, a_end, b, b_end, max_bits: int) -> None:
    """Compare all rows of small node pairs and merge the rows in ``root`` that are close enough."""
    width = b_end - b
    size = (a_end - a) * width
    pair = np.repeat(np.arange(len(a)), size)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    i, j = a[pair] + place // width[pair], b[pair] + place % width[pair]
    near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
    i, j = i[near], j[near]
    while len(i):
        x, y = root[i], root[j]
        apart = x != y
        i, j, x, y = i[apart], j[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def trie_links(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect what the rows (part, bucket, cell, print, node) of each cell connect."""
    import pyarrow as pa

    def join(batches):
        def links(t: pa.Table) -> pa.RecordBatch:
            cell = np.concatenate([[0], np.cumsum(np.any([
                np.diff(t[c].to_numpy()) != 0 for c in ("part", "bucket", "cell")], axis=0))])
            node = t["node"].to_numpy()
            root = join_nodes(cell, t["print"].to_numpy().view(np.uint64), max_bits)
            least = node.copy()
            np.minimum.at(least, root, node)
            b = least[root]
            return pa.RecordBatch.from_pydict({"a": node[node != b], "b": b[node != b]})

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < TRIE_ROWS:
                continue
            t = pa.Table.from_batches(held).combine_chunks()
            # Keep the last cell back, it may go on in the next batch.
            last = np.any([t[c].to_numpy() != t[c][-1].as_py() for c in ("part", "bucket", "cell")],
                          axis=0)
            cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            if cut:
                yield links(t.slice(0, cut))
            held = t.slice(cut).to_batches()
        if held and sum(b.num_rows for b in held):
            yield links(pa.Table.from_batches(held).combine_chunks())

    return rows.mapInArrow(join, "a long, b long")


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between the ``node`` ids of distinct fingerprints (``print``) within ``max_bits``.

    Fingerprints that differ in few bits agree on at least one of ``max_bits`` + 1 blocks of bits. The
    block is rotated to the front and forms the top of the tries: rows are dealt out by it. A block value
    with more than ``TRIE_ROWS`` fingerprints is cut into parts, and every two parts meet in a cell of
    their own.
    """
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    turned = F.array(*[F.struct(
        F.lit(i).alias("part"),
        (F.shiftleft("print", a).bitwiseOR(F.shiftrightunsigned("print", 64 - a)) if a
         else F.col("print")).alias("print"), F.lit(64 - b + a).alias("rest"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))])
    rows = nodes.select("node", F.explode(turned).alias("t")).select(
        "node", "t.part", "t.print", F.expr("shiftrightunsigned(t.print, t.rest)").alias("bucket"))
    large = (rows.groupBy("part", "bucket").count().where(F.col("count") > TRIE_ROWS)
             .select("part", "bucket", F.ceil(F.col("count") / TRIE_ROWS).alias("n")))
    cells = F.expr("""CASE WHEN n IS NULL THEN array(0L) ELSE
        transform(filter(sequence(0L, n - 1), o -> o != own),
                  o -> least(o, own) * n + greatest(o, own)) END""")
    dealt = (rows.join(large, ["part", "bucket"], "left")
             .withColumn("own", F.expr("pmod(xxhash64(node), n)"))
             .withColumn("cell", F.explode(cells))
             .select("part", "bucket", "cell", "print", "node"))
    return trie_links(dealt.repartition("part", "bucket", "cell")
                      .sortWithinPartitions("part", "bucket", "cell", "print"), max_bits)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the smallest
    key that a chain of fingerprints within ``max_bits`` of one another leads to.

    Copies share a fingerprint, so only distinct fingerprints are compared. Texts without words share
    fingerprint zero and are linked like any other. A document with a null key links no others; its
    component is that of the documents with its fingerprint, or null.
    """
    spark = docs.sparkSession
    prints = stored(spark, docs.select(F.col(key).alias("key"),
                                       fingerprint(text, words_per_shingle).alias("print")),
                    "fingerprints")
    nodes = stored(spark, prints.groupBy("print").agg(F.min("key").alias("node"))
                   .where("node is not null"), "distinct-fingerprints")
    found = connected_components(near_links(nodes, max_bits))
    classes = nodes.join(found, F.col("node") == F.col("a"), "left").select(
        "print", F.coalesce("b", "node").alias("component_id"))
    return prints.join(classes, "print", "left").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
