"""Find test-set items that leaked into documents, also when up to a share of their letters changed.

An item with an error budget of k is cut into k + 1 pieces. Wherever a text holds the item with at most
k edits, at least one piece is still intact, so one pass with an automaton over all pieces finds every
place worth a look; Myers' bit-parallel edit distance then decides there. Upper and lower case count as
equal, as do all stretches of white space. Short items count only where they stand unchanged between word
borders, since a few letters turn up inside other words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.sources.outputs import stored

ERROR_RATE = 0.08
MIN_CHARS = 20
BLOCK_CHARS = 1 << 24
# Thai to Lao, Burmese, Khmer, and Chinese and Japanese: written without spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]")
HIT = ("item_id", "distance", "start", "length")
LEAKS = "array<struct<item_id: long, distance: int, start: int, length: int>>"


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def word_border(text: str, at: int) -> bool:
    """Whether no word goes on across position ``at``."""
    return not 0 < at < len(text) or any(
        unicodedata.category(c)[0] not in "LMN" or UNSPACED.match(c) for c in text[at - 1:at + 1])


@dataclass(frozen=True)
class Item:
    item_id: int
    text: str
    budget: int
    whole_words: bool = False


def letter_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_match(pattern: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """Smallest edit distance between ``pattern`` and any substring of ``text``, and where the first
    such substring ends. One machine operation per text character handles a whole column of the
    distance matrix: ``up`` and ``down`` hold its vertical steps of +1 and -1 as bits."""
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise = (down | ~(diagonal | up)) & full
        fall = up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        if distance < best[0]:
            best = (distance, end)
        rise, fall = rise << 1 & full, fall << 1 & full
        same |= down
        up, down = (fall | ~(same | rise)) & full, rise & same
    return best


class PieceIndex:
    """An automaton over the pieces of many items."""

    def __init__(self, items: list[Item]):
        import ahocorasick

        self.items = items
        self.masks = [None] * len(items)
        owners: dict[str, list[tuple[int, int]]] = {}
        for n, item in enumerate(items):
            size, pieces = len(item.text), item.budget + 1
            for i in range(pieces):
                a, b = size * i // pieces, size * (i + 1) // pieces
                owners.setdefault(item.text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.automaton.add_word(piece, tuple(places))
        if owners:
            self.automaton.make_automaton()

    def leaks(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, distance, start, length) of each item's closest match within its budget; start
        and length refer to the text in lower case with single spaces."""
        if not self.items:
            return []
        text = plain(text)
        starts: dict[int, set[int]] = {}
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                starts.setdefault(n, set()).add(end + 1 - offset)
        found = []
        for n, guesses in starts.items():
            match = self.closest(n, sorted(guesses), text)
            if match:
                found.append((self.items[n].item_id, *match))
        return sorted(found)

    def closest(self, n: int, guesses: list[int], text: str) -> tuple[int, int, int] | None:
        item = self.items[n]
        size, k = len(item.text), item.budget
        if item.whole_words:
            return next(((0, at, size) for at in guesses
                         if word_border(text, at) and word_border(text, at + size)), None)
        best = None
        reach = None
        for guess in guesses:
            if text.startswith(item.text, max(0, guess)):
                return 0, max(0, guess), size
            # Guesses close to one another look at one window, extended as they go on.
            if reach and guess - k <= reach[1]:
                reach[1] = guess + size + k
                continue
            best = self.better(n, reach, text, best)
            reach = [max(0, guess - k), guess + size + k]
        return self.better(n, reach, text, best)

    def better(self, n, reach, text, best):
        if not reach:
            return best
        item = self.items[n]
        if self.masks[n] is None:
            self.masks[n] = letter_masks(item.text)
        distance, end = best_match(item.text, self.masks[n], text[reach[0]:reach[1]])
        if distance > item.budget or best and best[0] <= distance:
            return best
        # Read backwards from its end, the match begins where the reversed item first fits.
        stop = reach[0] + end
        back = text[max(0, stop - len(item.text) - distance):stop][::-1]
        length = best_match(item.text[::-1], letter_masks(item.text[::-1]), back)[1]
        return distance, stop - length, length


def item_blocks(items: DataFrame, key: str = "item_id", text: str = "text",
               error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS,
               block_chars: int = BLOCK_CHARS):
    """The items to look for, in blocks of bounded size. Those under ``min_chars`` characters have to
    appear unchanged, as whole words. Null and empty items are left out."""
    block, size = [], 0
    for row in items.select(F.col(key).alias("k"), F.col(text).alias("t")).toLocalIterator():
        t = plain(row.t)
        if row.k is None or not t:
            continue
        short = len(t) < min_chars
        block.append(Item(row.k, t, 0 if short else int(len(t) * error_rate), short))
        size += len(t)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """One row per document and item that its text holds: all columns of ``docs`` but the text, and ``leak``
    (item_id, distance, start, length) in place of a column of that name. Null and empty texts hold none;
    every text is searched whole, against all items.

    The documents are searched for one block of items after another, and the hits of each block are stored
    before the next one is read, so neither the driver nor a task ever holds more than ``block_chars`` of a
    test set (and the item that ends a block). ``options`` are those of :func:`item_blocks`.
    """
    spark = docs.sparkSession
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "leak")]

    def search(block: list[Item]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        @F.pandas_udf(LEAKS)
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = PieceIndex(sent.value)  # once in a task
            for texts in batches:
                yield texts.map(lambda t: [dict(zip(HIT, x)) for x in index.leaks(t)])

        hits = stored(spark, docs.select(*others, F.explode(find(F.col(f"`{text}`"))).alias("leak")), "leaks")
        sent.destroy()
        return hits

    found = [search(block) for block in item_blocks(items, **options)]
    if not found:
        return docs.select(*others, F.explode(F.array().cast(LEAKS)).alias("leak"))
    return reduce(DataFrame.unionByName, found)
