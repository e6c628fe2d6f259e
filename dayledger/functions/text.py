"""Text folding for label matching, evaluated inside the JVM.

``fold_text`` mirrors: missing -> ''; delete U+FFFD; compatibility decomposition (NFKD) with
combining marks dropped; upper case; trim; every whitespace run collapsed to one space.

Spark has no Unicode normalisation function, so the decomposition is compiled, at import time,
into a ``translate`` table (one character to one character or to nothing) plus a
text of one-to-many replacements. Both are derived from :mod:`unicodedata` for every character
that has a decomposition, but for Hangul syllables: these are split into their letters by arithmetic.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHARACTER = "�"


def _strip_marks(s: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))


def _build_tables() -> tuple[str, str, dict[str, str]]:
    changed = {}
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.decomposition(ch):
            folded = _strip_marks(ch)
            if folded != ch:
                changed[ch] = folded
    single = {c: f for c, f in changed.items() if len(f) == 1}
    deleted = [REPLACEMENT_CHARACTER, *(c for c, f in changed.items() if not f)]
    return ("".join([*single, *deleted]), "".join(single.values()),
            {c: f for c, f in changed.items() if len(f) > 1})


_TRANSLATE_FROM, _TRANSLATE_TO, _EXPANSIONS = _build_tables()
# Each one-to-many fold as the character, its expansion and a separator that folded text cannot hold.
_EXPANSION_TEXT = "".join(f"{c}{f}{REPLACEMENT_CHARACTER}" for c, f in _EXPANSIONS.items())


def _char_class(chars) -> str:
    """A Java regex character class listing ``chars`` as code point escapes, merged into ranges."""
    cps = sorted({ord(c) for c in chars})
    parts, i = [], 0
    while i < len(cps):
        j = i
        while j + 1 < len(cps) and cps[j + 1] == cps[j] + 1:
            j += 1
        parts.append(f"\\x{{{cps[i]:X}}}" + (f"-\\x{{{cps[j]:X}}}" if j > i else ""))
        i = j + 1
    return "[" + "".join(parts) + "]"


# Combining marks (non-zero canonical combining class) and whitespace as Python defines them.
COMBINING_CLASS = _char_class(chr(cp) for cp in range(sys.maxunicode + 1)
                              if unicodedata.combining(chr(cp)))
WHITESPACE_CLASS = _char_class(chr(cp) for cp in range(0x3001) if chr(cp).isspace())
# Hangul syllables are numbered by first letter, vowel and last letter; the last one may be missing.
HANGUL_FIRST = 0xAC00
LEADS = "".join(map(chr, range(0x1100, 0x1113)))
VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))
HANGUL_CLASS = "[\\x{AC00}-\\x{D7A3}]"
_EXPANSION_CLASS = f"[{_char_class(_EXPANSIONS)[1:-1]}{HANGUL_CLASS[1:-1]}]"


# Whitespace among ASCII characters as Python defines it.
ASCII_WHITESPACE_CLASS = r"[\x09-\x0D\x1C-\x20]"
# Whitespace to replace by one space: any run but a single space. The first range passes over most characters in
# one comparison, which is what the time of folding long texts goes into.
SPACING = (rf"[\x00-\x20](?:(?<= ){ASCII_WHITESPACE_CLASS}+"
           rf"|(?<=[\x09-\x0D\x1C-\x1F]){ASCII_WHITESPACE_CLASS}*)")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hangul_letters(syllable: Column) -> Column:
    def letters(n: Column) -> Column:
        tail = n % (len(TAILS) + 1)
        vowel = F.floor(n / (len(TAILS) + 1)).cast("int") % len(VOWELS)
        lead = F.floor(n / ((len(TAILS) + 1) * len(VOWELS))).cast("int")
        return F.concat(F.substr(F.lit(LEADS), lead + 1, F.lit(1)), F.substr(F.lit(VOWELS), vowel + 1, F.lit(1)),
                        F.when(tail > 0, F.substr(F.lit(TAILS), tail, F.lit(1))).otherwise(""))

    return _let(F.ascii(syllable) - HANGUL_FIRST, letters)


def _expand(piece: Column) -> Column:
    """The letters that a character with a one-to-many fold stands for."""
    entry = F.substr(F.lit(_EXPANSION_TEXT), F.instr(F.lit(_EXPANSION_TEXT), piece) + 1, F.lit(32))
    return (F.when(piece.rlike(f"^{HANGUL_CLASS}$"), _hangul_letters(piece))
            .when(piece.rlike(f"^{_EXPANSION_CLASS}$"), F.substring_index(entry, REPLACEMENT_CHARACTER, 1))
            .otherwise(piece))


def _is_ascii(c: Column) -> Column:
    """Whether a valid text has one byte for each character."""
    return F.octet_length(c) == F.char_length(c)


def _ascii_fold(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.upper(c), SPACING, " "))


def _rare_fold(c: Column) -> Column:
    """Fold what the one-to-one table leaves beyond ASCII."""
    # One-to-many folds: isolate each such character as its own piece, then look it up.
    c = F.when(c.rlike(_EXPANSION_CLASS), F.array_join(F.transform(
        F.split(c, f"(?<={_EXPANSION_CLASS})|(?={_EXPANSION_CLASS})"), _expand), "")).otherwise(c)
    # The long class of combining marks only runs on text that still holds a mark.
    c = _let(c, lambda t: F.when(t.rlike(r"\p{M}"), F.regexp_replace(t, COMBINING_CLASS, "")).otherwise(t))
    return F.trim(F.regexp_replace(F.upper(c), WHITESPACE_CLASS + "+", " "))


def fold_text(col: Column | str) -> Column:
    """Folded form of a text column used for every label comparison.

    Text made only of ASCII characters (nearly all cells) takes a short path of upper-casing and whitespace
    collapsing. Accented letters go through one table first, after which most texts are ASCII too; only the
    rest needs the full Unicode fold. Each step is computed once and each table stands in the plan once.
    """
    raw = F.make_valid_utf8(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))
    plain = _let(F.translate(raw, _TRANSLATE_FROM, _TRANSLATE_TO),
                 lambda t: F.when(_is_ascii(t), _ascii_fold(t)).otherwise(_rare_fold(t)))
    return F.when(_is_ascii(raw), _ascii_fold(raw)).otherwise(plain)


def _visible(c: Column) -> Column:
    """Whether a text starts with a visible ASCII character."""
    return F.ascii(c).between(33, 126)


def strip_unicode(col: Column) -> Column:
    """Trim leading and trailing whitespace of any kind (not only spaces)."""
    return F.when(_visible(col) & _visible(F.right(col, F.lit(1))), col).otherwise(
        F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", ""))


def is_blank(col: Column) -> Column:
    """True when a text is null or holds only whitespace."""
    return F.when(_visible(col), False).otherwise(F.coalesce(col.rlike(f"^{WHITESPACE_CLASS}*$"), F.lit(True)))
