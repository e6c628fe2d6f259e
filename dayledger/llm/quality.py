"""Text quality by compression: which of two dictionaries shortens a text more.

One zstandard dictionary is trained on texts labelled good and one on texts labelled bad. A text is
compressed with each, in blocks so that a long text cannot replace the dictionary by its own
history. The size difference, divided by the larger size, says which kind of text it resembles; a
logistic curve fitted on labelled texts that neither dictionary has seen turns it into the
probability of label 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.samples import fit_logistic, labelled_sample

BLOCK = 512
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def compressors(self):
        import zstandard

        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d),
                                         write_content_size=False, write_dict_id=False)
                if d else zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
                for d in (self.good, self.bad)]

    def probability(self, difference: float) -> float:
        z = self.slope * difference + self.intercept
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def size_difference(text: str | None, good, bad) -> float:
    """How much smaller a text gets with the good dictionary than with the bad one, between -1
    and 1; 0 for a null or empty text."""
    data = (text or "").encode("utf-8", "replace")
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    a = sum(len(good.compress(b)) for b in blocks)
    b = sum(len(bad.compress(b)) for b in blocks)
    return (b - a) / max(a, b, 1)


def train_dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; empty if there is too little text to learn from."""
    import zstandard

    data = [t.encode("utf-8", "replace") for t in texts]
    pieces = [d[i:i + 1024] for d in data for i in range(0, len(d), 1024)]
    # The trainer needs several samples and many times the dictionary's size.
    size = min(size, sum(map(len, pieces)) // 8)
    if len(pieces) < 16 or size < 512:
        return b""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        # Samples that share nothing, or are all alike, hold nothing to put into a dictionary.
        return b""


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", per_label: int = 3000,
                dictionary_bytes: int = 1 << 16) -> QualityModel:
    """Learn from about ``per_label`` labelled texts of each kind (label 1 good, 0 bad).

    Two thirds of the texts train the dictionaries, the rest fits the curve, weighted so that the
    score follows the share of good texts among all labels. Without labels of both kinds, every
    text scores the share of good labels (0.5 if there are none).
    """
    rows = labelled_sample(docs, labels, key, text, label, per_label)
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    n_good, n_bad = counts.get(1, 0), counts.get(0, 0)
    prior = math.log((n_good + 1) / (n_bad + 1))
    kinds = {y: [t for t, label_ in rows if label_ == y] for y in (1, 0)}
    good, bad = (train_dictionary([t for i, t in enumerate(kinds[y]) if i % 3], dictionary_bytes)
                 for y in (1, 0))
    model = QualityModel(good, bad, 0.0, prior)
    held = [(t, y) for y in (1, 0) for t in kinds[y][::3]]
    if not (good and bad and {y for _, y in held} == {0, 1}):
        return model
    import numpy as np

    pair = model.compressors()
    x = np.array([[size_difference(t, *pair)] for t, _ in held])
    y = np.array([y for _, y in held])
    spread = x.std() or 1.0
    weight = np.where(y == 1, n_good / (y == 1).sum(), n_bad / (y == 0).sum())
    w, b = fit_logistic(x / spread, y, weight, l2=1e-4, steps=2000)
    return QualityModel(good, bad, float(w[0] / spread), b)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that the text carries label 1. Null and empty texts score as a text that
    resembles neither kind."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        pair = model.compressors()
        return texts.map(lambda t: model.probability(size_difference(t, *pair))).astype(float)

    return score(text)
