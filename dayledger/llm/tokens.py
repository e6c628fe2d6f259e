"""Fast encoding of many texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import gc
import os
import re
import struct
from functools import lru_cache

import numpy as np

END_ID = 0
KNOWN_WORDS = 1_200_000
COMMON_LENGTH = 8
MARKS = frozenset(".,;:!?")
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies write each byte as a visible character: itself where it is one in Latin-1, the
# others in order from code point 256.
VISIBLE = (*range(33, 127), *range(161, 173), *range(174, 256))
HIDDEN = [b for b in range(256) if b not in VISIBLE]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(HIDDEN)}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Encoded ids of words as bytes, each looked up in the tokenizer once.

    A byte-level BPE tokenizer never joins characters across the start of a space that follows other
    text, so a text may be encoded word by word, each with the space before it. White space next to such
    a space is the exception: ``joined`` then says that the text has to be encoded whole.
    """

    def __init__(self, tokenizer, lead: str = "", first: WordIds | None = None):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.lead, self.joined = lead, False
        self.first = self if first is None else first

    def __missing__(self, word: str) -> bytes:
        if self.lead and (not word or word[0].isspace() or word[-1].isspace()):
            self.joined = True
            return b""
        # Letters are never joined with marks, nor lines with one another.
        head, line_end, tail = word.partition("\n")
        if LATIN_WORD.fullmatch(word):
            # The pre-tokenizer keeps such a word in one piece, so the model can have it directly.
            letters = (self.lead + word).encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = pack_ids([t.id for t in self.model.tokenize(letters)])
        elif head and tail and not (head[-1].isspace() or tail[0].isspace()):
            return self[head] + self.first[line_end] + self.first[tail]
        elif len(word) > 1 and word[-1] in MARKS and word[-2].isalpha():
            ids = self[word[:-1]] + self.first[word[-1]]
            if len(word) > COMMON_LENGTH:  # long words with a mark rarely come back
                return ids
        else:
            ids = self.encode(self.lead + word)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)


class TextEncoder:
    """Encodes texts as the tokenizer library does, without adding special tokens. The name of one in a
    text becomes its single id, so such a text is encoded whole."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        names = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names) or "(?!)")
        self.vocabulary = tokenizer.get_vocab_size()
        self.first = WordIds(tokenizer)
        self.words = WordIds(tokenizer, " ", self.first)

    def ids(self, text: str | None, end_id: int = END_ID) -> np.ndarray:
        """The ids of a text followed by ``end_id``; null counts as empty."""
        text = text or ""
        first, *words = text.split(" ")
        end = pack_ids([end_id])
        if first and first[-1].isspace() and words or self.special.search(text):
            return self.whole(text, end)
        self.words.joined = False
        data = b"".join([self.first[first], *map(self.words.__getitem__, words), end])
        return self.whole(text, end) if self.words.joined else np.frombuffer(data, "<u4")

    def whole(self, text: str, end: bytes) -> np.ndarray:
        return np.frombuffer(self.words.encode(text) + end, "<u4")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it, and the words it knows, for its next
    tasks."""
    return TextEncoder(path)


def forget_words() -> None:
    """Free the encoders that a Python worker keeps, for steps after the encoding that need the memory."""
    if text_encoder.cache_info().currsize:
        text_encoder.cache_clear()
        gc.collect()  # an encoder refers to itself
