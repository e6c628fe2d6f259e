"""What each text filter of a chain really removes, for every order the filters can be applied in.

Filters overlap, so the number of documents that one removes depends on those before it. A single pass over
the documents tabulates how many of them each coalition (set of filters) removes. Every figure follows from
that table: the step from one coalition to a larger one is what a filter removes there, and a filter's
Shapley value is the solution of a weighted least squares problem over all coalitions.
"""

from __future__ import annotations

import json
import string
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COPY = FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
CAPITALS = string.ascii_uppercase.encode()
SYMBOLS = b"#$%&*|"


def text_failures(text: str | None) -> int:
    """The filters that a text fails, as a sum of bits: 1 too few words, 2 too few distinct words, 4 too many
    capitals, 8 a symbol. Copies (16) cannot be told from one text. ASCII white space separates words."""
    text = text or ""
    line = text.encode("utf-8", "replace")
    words = line.split()
    capitals = len(line) - len(line.translate(None, CAPITALS))
    failed = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITALS_PERCENT * len(text), len(line.translate(None, SYMBOLS)) < len(line))
    return sum(1 << i for i, f in enumerate(failed) if f)


def failed_filters(text: str | Column) -> Column:
    @F.pandas_udf("int")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_failures(t) for t in texts], dtype="int32")

    return of(text)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents ``n`` by part (language), failed filters (bits), and the labels good and toxic.

    A document is a copy if a smaller id has its text. Documents of one text are counted by part and label
    before their ids are compared, so a text that very many documents share loads no single task.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters("text").alias("failed"),
                       F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    marks = labels.groupBy("doc_id").agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name)
          for name, c in (("good", "quality"), ("toxic", "toxic"))])
    rows = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    kind = ["h1", "h2", "part", "failed", "good", "toxic"]
    kinds = (rows.groupBy("doc_id", *kind).count().groupBy(*kind)
             .agg(F.sum("count").alias("n"), F.min("doc_id").alias("id"),
                  F.min_by("count", "doc_id").alias("n_id")))
    first = F.min("id").over(Window.partitionBy("h1", "h2"))
    originals = (F.when(F.col("first").isNull(), F.col("n"))
                 .when(F.col("id") == F.col("first"), F.col("n_id")).otherwise(0))
    split = F.inline(F.array(
        F.struct(F.col("failed"), originals.alias("n")),
        F.struct((F.col("failed") + (1 << COPY)).alias("failed"), (F.col("n") - originals).alias("n"))))
    return (kinds.withColumn("first", first).select("part", "good", "toxic", split)
            .groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")))


def coalition_removals(counts: DataFrame) -> DataFrame:
    """For each part, an array over all coalitions (as bits) of the documents that fail at least one of its
    filters: ``removed``, and of these the ``good`` and ``toxic`` ones; ``total`` is the part's size."""
    everyone = 1 << len(FILTERS)

    def removed(which: Column | None = None) -> Column:
        n = F.col("n") if which is None else F.when(which, F.col("n")).otherwise(0)
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(c) != 0, n).otherwise(0))
                         for c in range(everyone)])

    return counts.groupBy("part").agg(F.sum("n").alias("total"), removed().alias("removed"),
                                      removed(F.col("good")).alias("good"),
                                      removed(F.col("toxic")).alias("toxic"))


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Exact solution X of ``matrix`` X = ``right`` by elimination."""
    n = len(matrix)
    rows = [[*a, *b] for a, b in zip(matrix, right)]
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def shapley_weights(n: int) -> list[list[Fraction]]:
    """Weights w of each filter and coalition, so that filter i's Shapley value is the sum of w[i][c] times
    the removals of coalition c.

    The values are the additive model that fits the removals of all coalitions best under the Shapley
    kernel, while together they give the removals of all filters. Its normal equations are linear in the
    removals, so they are solved once, in fractions, for a unit removal of every coalition.
    """
    everyone = (1 << n) - 1
    inside = [[Fraction(c >> i & 1) for i in range(n)] for c in range(everyone + 1)]
    kernel = [Fraction(0)] * (everyone + 1)
    for c in range(1, everyone):
        size = c.bit_count()
        kernel[c] = Fraction(n - 1, comb(n, size) * size * (n - size))
    normal = [[sum(k * z[i] * z[j] for k, z in zip(kernel, inside)) for j in range(n)] + [Fraction(1)]
              for i in range(n)]
    fitted = [[k * z[i] for k, z in zip(kernel, inside)] for i in range(n)]
    efficiency = [Fraction(c == everyone) for c in range(everyone + 1)]
    return solve([*normal, [Fraction(1)] * n + [Fraction(0)]], [*fitted, efficiency])[:n]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step, with the counts of the filter applied there.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic. Counted are documents ``kept``
    after the step, ``removed`` in it, ``redundant`` (failing the filter, but removed before), and
    ``unique_fails`` (failing no other filter); ``good_lost`` and ``toxic_lost`` are removed documents with
    that label. ``shapley`` is what the filter removes summed over all orders.

    Null texts count as empty and null languages as the part ''. Of repeated label rows any 1 counts. Rows
    that share an id are no copies of each other; a row without an id is a copy if any id has its text.
    """
    n = len(FILTERS)
    everyone = (1 << n) - 1
    shares = [[int(w * factorial(n)) for w in row] for row in shapley_weights(n)]
    steps = []
    for order in permutations(range(n)):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": name, "step": step, "filter": i, "before": before,
                          "after": before | 1 << i})
            before |= 1 << i
    plan = F.from_json(F.lit(json.dumps(steps)),
                       "array<struct<filter_order: string, step: int, filter: int, before: int, after: int>>")

    def at(name: str, coalition: str | Column) -> Column:
        return F.get(F.col(name), F.col(coalition) if isinstance(coalition, str) else coalition)

    own = F.element_at(F.array(*[F.lit(1 << i) for i in range(n)]), F.col("filter") + 1)
    value = F.array(*[sum((w * F.get("removed", F.lit(c)) for c, w in enumerate(row) if w), F.lit(0))
                      for row in shares])
    table = coalition_removals(failure_counts(docs, labels)).withColumn("value", value)
    removed = at("removed", "after") - at("removed", "before")
    return table.select("*", F.inline(plan)).select(
        "part", "filter_order", "step", (F.col("total") - at("removed", "after")).alias("kept"),
        removed.alias("removed"), (at("removed", own) - removed).alias("redundant"),
        (at("removed", F.lit(everyone)) - at("removed", F.lit(everyone) - own)).alias("unique_fails"),
        (at("good", "after") - at("good", "before")).alias("good_lost"),
        (at("toxic", "after") - at("toxic", "before")).alias("toxic_lost"),
        F.get("value", F.col("filter")).alias("shapley"))
