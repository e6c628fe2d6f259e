"""Drop lines that repeat across documents, such as menus, banners and licence notes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.sources.outputs import stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BLANK = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: the line without surrounding white space, its
    letters A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANK)), string.ascii_uppercase, string.ascii_lowercase)


def line_hashes(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """One row per line that is long enough to be judged: document, hash of its text, position, and a
    128-bit hash of the line's key (two 64-bit hashes with different seeds)."""
    lines = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"),
                        F.posexplode(F.split(F.col(text), "\n")).alias("pos", "line"))
    keyed = (lines.where(F.length("line") >= min_chars)
             .withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars))
    return keyed.select("doc", "version", "pos", F.xxhash64("line").alias("h1"),
                        F.xxhash64(F.lit(1), "line").alias("h2"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS, counts: bool = True) -> DataFrame:
    """``docs`` with repeated lines removed from ``text`` and all other columns as they were. With
    ``counts``, ``n_lines`` before dropping and ``n_dropped`` come last and take the place of columns that
    ``docs`` has under these names.

    A line of at least ``min_chars`` characters that at least ``min_documents`` documents hold stays
    only in the one with the largest key, each time it stands there. Null texts count as empty; an
    empty text is one empty line. Rows with the same key are one document when counting, and each keeps
    or loses lines by its own text. Rows with a null key are counted together as the smallest key.
    """
    spark = docs.sparkSession
    hashes = stored(spark, line_hashes(docs, key, text, min_chars), "line-hashes")
    # The count of distinct documents combines (line, document) pairs before it groups by line, so a
    # line that most documents share is counted in many tasks. Its result is stored before the join, whose
    # sides then have shuffles of their own, so that the rows of such a line can be split there too.
    repeated = stored(spark, hashes.groupBy("h1", "h2")
                      .agg(F.count_distinct(F.struct("doc")).alias("n"), F.max("doc").alias("keeper"))
                      .where(F.col("n") >= min_documents).drop("n"), "repeated-lines")
    dropped = (hashes.join(repeated, ["h1", "h2"])
               .where(~F.col("doc").eqNullSafe(F.col("keeper")))
               .groupBy("doc", "version").agg(F.sort_array(F.collect_set("pos")).alias("gone")))
    # Lines between two dropped ones are cut out whole, which is linear in the length of a text.
    lines = F.split(F.coalesce(F.col(f"d.{text}"), F.lit("")), "\n")
    edges = F.concat(F.array(F.lit(-1)), F.col("g.gone"), F.array(F.size(lines)))
    kept = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("g.gone") + 1),
        lambda i: F.slice(lines, F.element_at(edges, i) + 2,
                          F.element_at(edges, i + 1) - F.element_at(edges, i) - 1)))
    same = (F.col(f"d.{key}").eqNullSafe(F.col("g.doc"))
            & (F.xxhash64(f"d.{text}") == F.col("g.version")))
    joined = docs.alias("d").join(dropped.alias("g"), same, "left")
    out = {text: F.when(F.col("g.gone").isNull(), F.coalesce(F.col(f"d.{text}"), F.lit("")))
           .otherwise(F.array_join(kept, "\n"))}
    added = {"n_lines": F.size(lines), "n_dropped": F.coalesce(F.size("g.gone"), F.lit(0))} if counts else {}
    return joined.select(*[out.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns if c not in added],
                         *[column.alias(c) for c, column in added.items()])
