"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A run of letters is bound into one vector by
permuting each letter's vector by its place in the run and multiplying them; a text is the bundle (sum)
of its runs, a language the bundle of its texts. A text gets the language whose bundle has the largest
cosine with its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.llm.samples import labelled_sample

DIMENSIONS = 1024
RUN = 3
UNKNOWN = "und"
# Texts are bundled in groups of about so many characters, and runs in groups of so many, which bounds
# the memory of a task whatever its texts hold.
GROUP_CHARS = 1 << 19
GROUP_RUNS = 8192
SPACE = 32


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Bundler:
    """Turns texts into bundles; keeps the vectors of the letters it has met."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        self.dimensions, self.seed = dimensions, seed
        self.is_letter = letter_table()
        self.vectors: dict[int, np.ndarray] = {}

    def letter(self, code: int) -> np.ndarray:
        if code not in self.vectors:
            draw = np.random.default_rng([self.seed, code]).integers(0, 2, self.dimensions)
            self.vectors[code] = (2 * draw - 1).astype(np.int8)
        return self.vectors[code]

    def letters(self, text: str) -> np.ndarray:
        """Lower-case code points, with every stretch of other characters as one space."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(self.is_letter[codes], codes, SPACE)
        gap = codes == SPACE
        return codes[~(gap & np.concatenate([[False], gap[:-1]]))]

    def bind(self, runs: np.ndarray) -> np.ndarray:
        """One vector for each row of letters."""
        letters, at = np.unique(runs, return_inverse=True)
        table = np.stack([self.letter(int(c)) for c in letters])
        at = at.reshape(runs.shape)
        bound = np.ones((len(runs), self.dimensions), np.int8)
        for place in range(runs.shape[1]):
            bound *= np.roll(table, place, axis=1)[at[:, place]]
        return bound

    def bundle(self, texts: list[str]) -> np.ndarray:
        """One row of sums for each text; all zeros where a text has no letters."""
        out = np.zeros((len(texts), self.dimensions), np.float32)
        codes = [self.letters(t) for t in texts]
        own = np.repeat(np.arange(len(texts)), [max(0, len(c) - RUN + 1) for c in codes])
        if not len(own):
            return out
        packed = np.concatenate([
            sum(c[i:len(c) - RUN + 1 + i].astype(np.uint64) << np.uint64(21 * i) for i in range(RUN))
            for c in codes if len(c) >= RUN])
        runs, at = np.unique(packed, return_inverse=True)
        parts = np.stack([(runs >> np.uint64(21 * i)) & np.uint64(0x1FFFFF) for i in range(RUN)], 1)
        for start in range(0, len(runs), GROUP_RUNS):
            part = parts[start:start + GROUP_RUNS]
            inside = (at >= start) & (at < start + len(part))
            cell = own[inside] * len(part) + at[inside] - start
            counts = np.bincount(cell, minlength=len(texts) * len(part)).astype(np.float32)
            out += counts.reshape(len(texts), len(part)) @ self.bind(part).astype(np.float32)
        return out

    def groups(self, texts):
        """Consecutive groups of texts of bounded size, with their bundles."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS or len(group) >= 512:
                yield group, self.bundle(group)
                group, size = [], 0
        if group:
            yield group, self.bundle(group)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names and their bundles at unit length, one row for each."""

    names: tuple[str, ...]
    profiles: np.ndarray


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = 400) -> LanguageProfiles:
    """Profiles from about ``per_language`` texts of every non-null language in ``docs``. Every text
    counts the same, however long it is."""
    rows = labelled_sample(docs, docs, key, text, lang, per_language)
    names = tuple(sorted({y for _, y in rows}))
    bundler = Bundler()
    sums = np.zeros((len(names), bundler.dimensions), np.float32)
    done = 0
    for group, bundles in bundler.groups(t for t, _ in rows):
        at = [names.index(y) for _, y in rows[done:done + len(group)]]
        np.add.at(sums, at, unit(bundles))
        done += len(group)
    return LanguageProfiles(names, unit(sums))


def language(text: str | Column, model: LanguageProfiles) -> Column:
    """A struct of the language name and its cosine (0 to 1). The name is ``und`` and the score 0 if
    the text is null or has no letter, or if no language was learned; ties go to the first name."""
    @F.pandas_udf("name string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        bundler, names, scores = Bundler(), [], []
        for group, bundles in bundler.groups(texts):
            cosines = unit(bundles) @ model.profiles.T if model.names else np.zeros((len(group), 1))
            best = cosines.argmax(1)
            for t, b, row in zip(group, best, cosines):
                known = bool(model.names) and any(map(str.isalpha, t))
                names.append(model.names[b] if known else UNKNOWN)
                scores.append(float(min(1.0, max(0.0, row[b]))) if known else 0.0)
        return pd.DataFrame({"name": pd.Series(names, dtype=object), "score": scores})

    return predict(text)
