"""Bounded training samples for the classifiers of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 30


def id_remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; splits rows into fixed parts that
    do not depend on row order or partitioning."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    per_label: int, max_chars: int = 1 << 16) -> list[tuple]:
    """About ``per_label`` (text, label) pairs of every label value, chosen by a hash of the key.

    ``labels`` holds the rows allowed for learning; rows with a null label are left out, as are
    null texts and texts beyond ``max_chars``, so the pairs fit on the driver: the bound is
    ``per_label`` times ``max_chars`` characters for every label value. The order is fixed.
    """
    ids = labels.select(F.col(key).alias("k"), F.col(label).alias("y")).where("y is not null")
    counts = {r.y: r["count"] for r in ids.groupBy("y").count().collect()}
    if not counts:
        return []
    draw = F.pmod(F.xxhash64(F.lit(17), "k"), F.lit(HASH_RANGE))
    share = F.create_map(*[F.lit(x) for y, n in counts.items()
                           for x in (y, min(1.0, per_label / n) * HASH_RANGE)])
    chosen = F.broadcast(ids.where(draw < share[F.col("y")]).dropDuplicates(["k"]))
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("t")) \
        .where(F.length("t") <= max_chars)
    rows = texts.join(chosen, "k").select("k", "t", "y").collect()
    return [(r.t, r.y) for r in sorted(rows, key=lambda r: (str(r.k), r.t, str(r.y)))]


def fit_logistic(x, y, weight=None, l2: float = 1e-3, steps: int = 300):
    """Weights and intercept of a logistic regression, by accelerated gradient descent.

    ``x`` is a dense matrix, ``y`` holds 0 and 1, ``weight`` the weight of each row.
    """
    import numpy as np

    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    weight = np.ones(len(x)) if weight is None else np.asarray(weight, float)
    weight = (weight / weight.sum()).astype(x.dtype)
    # The largest curvature of the loss bounds the step that always descends.
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(20):
        v = x.T @ (weight * (x @ v))
        v /= np.linalg.norm(v) + 1e-12
    rate = 1 / (0.3 * float(v @ (x.T @ (weight * (x @ v)))) + l2)
    keep = np.full(x.shape[1], l2, x.dtype)
    keep[-1] = 0
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * (x.T @ (weight * (p - y)) + keep * ahead)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])
