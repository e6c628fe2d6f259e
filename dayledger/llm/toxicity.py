"""Toxicity categories by a chain of linear classifiers.

The categories are predicted in a fixed order: first kinds of toxic text, then whether a text is toxic at
all. The kinds are learned: labelled toxic texts that share telling words, in any language, are of one kind. Each category has a logistic model over the words and
word beginnings of a text and over the probabilities of the categories before it. While fitting, those
probabilities come from models that have not seen the text (out-of-fold), so a later model learns how
far it can trust them on new texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.samples import fit_logistic, labelled_sample

WORD = re.compile(r"[^\W\d_]+")
KINDS = 2
CATEGORIES = (*(f"kind_{i + 1}" for i in range(KINDS)), "toxic")
BEGINNINGS = (4, 5, 6)
# A feature that fewer of the labelled texts hold says nothing about other texts.
MIN_TEXTS = 6


def features(text: str | None) -> set[str]:
    """The lower-case words of a text, and their beginnings marked with a hyphen, which catch
    inflected forms that were never seen whole."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "-" for w in words for n in BEGINNINGS if len(w) > n}


def link_probability(link, found: set[str], earlier) -> float:
    """What one link of the chain makes of a text's features and its earlier probabilities."""
    weights, links, intercept = link
    z = intercept + sum(weights[f] for f in found if f in weights)
    z += sum(v * float(p) for v, p in zip(links, earlier))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


@dataclass(frozen=True)
class ToxicityModel:
    """For each category: feature weights, weights of earlier categories, and intercept."""

    chain: tuple[tuple[dict[str, float], tuple[float, ...], float], ...]

    def probabilities(self, found: set[str]) -> list[float]:
        earlier: list[float] = []
        for link in self.chain:
            earlier.append(link_probability(link, found, earlier))
        return earlier


def telling_features(found: list[set[str]], y, n_features: int) -> list[str]:
    """The features whose presence differs most between the two classes, by chi-squared."""
    count = {v: Counter(f for s, label in zip(found, y) if label == v for f in s) for v in (0, 1)}
    n1 = sum(map(int, y))
    n0 = len(y) - n1

    def chi(f: str) -> float:
        a, b = count[1][f], count[0][f]
        total = a + b
        return (a * n0 - b * n1) ** 2 / (total * (len(y) - total) * n0 * n1 + 1e-9)

    return sorted(count[0].keys() | count[1].keys(), key=lambda f: (-chi(f), f))[:n_features]


def fit_one(found: list[set[str]], earlier, y, n_features: int):
    """One link of the chain: (feature weights, weights of earlier categories, intercept)."""
    import numpy as np

    y = np.asarray(y)
    if y.min() == y.max():  # nothing to tell apart
        return {}, (0.0,) * earlier.shape[1], 30.0 if y[0] else -30.0
    names = telling_features(found, y, n_features)
    at = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(found), len(names) + earlier.shape[1]), np.float32)
    for i, s in enumerate(found):
        x[i, [at[f] for f in s if f in at]] = 1
    x[:, len(names):] = earlier
    weight = np.where(y == 1, 1 / y.mean(), 1 / (1 - y.mean()))  # both classes count the same
    w, b = fit_logistic(x, y.astype(np.float32), weight, l2=1e-4)
    return ({f: float(w[i]) for f, i in at.items() if w[i]},
            tuple(map(float, w[len(names):])), b)


def known_features(texts: list[str]) -> list[set[str]]:
    """The features of each text that enough of the texts hold."""
    found = [features(t) for t in texts]
    held = Counter(f for s in found for f in s)
    return [{f for f in s if held[f] >= MIN_TEXTS} for s in found]


def toxic_kinds(found: list[set[str]], toxic: list[int], n_features: int = 500, steps: int = 20):
    """One column of 0 and 1 per kind of toxic text: k-means by cosine over the features that tell toxic
    texts from others. The first centre is the text least like all others, each
    further one the text least like the centres before it."""
    import numpy as np

    y = np.array(toxic)
    kinds, rows = np.zeros((len(y), KINDS), int), np.flatnonzero(y)
    if not len(rows) or len(rows) == len(y):
        return kinds
    at = {f: i for i, f in enumerate(telling_features(found, toxic, n_features))}
    x = np.zeros((len(rows), len(at) + 1))
    x[:, -1] = 1e-3  # texts without a telling feature are alike
    for i, row in enumerate(rows):
        x[i, [at[f] for f in found[row] if f in at]] = 1
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres = x[[np.argmin(x @ x.mean(axis=0))]]
    while len(centres) < KINDS:
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(steps):
        own = np.argmax(x @ centres.T, axis=1)
        centres = np.array([x[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(KINDS)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    kinds[rows, own] = 1
    return kinds


def fit_chain(found: list[set[str]], labels, folds: int = 3, n_features: int = 1500) -> ToxicityModel:
    """Fit one model per category (a column of ``labels``), in order, with out-of-fold probabilities of the
    earlier ones."""
    import numpy as np

    y = np.asarray(labels)
    earlier = np.zeros((len(found), 0), np.float32)
    fold = np.arange(len(found)) % folds
    chain = []
    for k in range(y.shape[1]):
        chain.append(fit_one(found, earlier, y[:, k], n_features))
        if k + 1 == y.shape[1]:
            break
        unseen = np.zeros(len(found), np.float32)
        for j in range(folds):
            train, test = np.flatnonzero(fold != j), np.flatnonzero(fold == j)
            if len(train) and len(test):
                part = fit_one([found[i] for i in train], earlier[train], y[train, k], n_features)
                unseen[test] = [link_probability(part, found[i], earlier[i]) for i in test]
        earlier = np.column_stack([earlier, unseen])
    return ToxicityModel(tuple(chain))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", per_label: int = 2000) -> ToxicityModel:
    """Learn from about ``per_label`` labelled texts of each kind (1 toxic, 0 not). Without any
    labels no text is toxic."""
    rows = labelled_sample(docs, labels, key, text, label, per_label)
    if not rows:
        return ToxicityModel(tuple(({}, (0.0,) * k, -30.0) for k in range(len(CATEGORIES))))
    # Alternating kinds keeps both in every fold.
    rows = [r for _, r in sorted(((i, r) for y in (0, 1) for i, r in enumerate(
        [r for r in rows if r[1] == y])), key=lambda p: p[0])]
    found, toxic = known_features([t for t, _ in rows]), [int(y) for _, y in rows]
    return fit_chain(found, [(*kinds, y) for kinds, y in zip(toxic_kinds(found, toxic).tolist(), toxic)])


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """A struct with the probability of every category; null and empty texts hold no features and
    get the models' intercepts."""
    @F.pandas_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.probabilities(features(t)) for t in texts],
                            columns=list(CATEGORIES), dtype=float)

    return score(text)
