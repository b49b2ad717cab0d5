"""Unicode helpers for code point arrays, character categories and homoglyph folding."""

from __future__ import annotations

import re
import unicodedata
from enum import IntEnum
from functools import cache, lru_cache

import numpy as np
import regex


class CharCategory(IntEnum):
    """A coarse Unicode category. ``LOWER`` includes letters from caseless scripts."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    DIGIT = 3
    PUNCTUATION = 4
    SYMBOL = 5
    OTHER = 6


_CATEGORY_RUN_PATTERN = regex.compile(
    r"(?P<LOWER>[\p{Ll}\p{Lm}\p{Lo}]+)|(?P<UPPER>[\p{Lu}\p{Lt}]+)|(?P<MARK>\p{M}+)"
    r"|(?P<DIGIT>\p{N}+)|(?P<PUNCTUATION>\p{P}+)|(?P<SYMBOL>\p{S}+)"
)
# All Unicode letters, digits and symbols are in the first four planes.
_PLANES_IN_USE = 4

# Maps Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "асԁеһіјорԛѕԝху" "АВСЕНІЈКМОРЅТХУ" "αικορυν" "ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ" "‐‑‒–—−" "。",
        "acdehijopqswxy" "ABCEHIJKMOPSTXY" "aikopuv" "ABEHIKMNOPTXYZ" "------" ".",
        strict=True,
    )
)
INVISIBLE = "\N{ZERO WIDTH SPACE}"
_NON_WESTERN_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\xff]+")


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def char_categories(codes: np.ndarray) -> np.ndarray:
    """Return the ``CharCategory`` of each code point."""
    return _category_table().take(codes, mode="clip")


def count_char_categories(text: str) -> list[int]:
    """Count the characters in each ``CharCategory``."""
    return np.bincount(
        char_categories(code_points(text)), minlength=len(CharCategory)
    ).tolist()


@cache
def _category_table() -> np.ndarray:
    table = np.full(_PLANES_IN_USE << 16, CharCategory.OTHER, np.uint8)
    for match in _CATEGORY_RUN_PATTERN.finditer("".join(map(chr, range(len(table))))):
        table[match.start() : match.end()] = CharCategory[match.lastgroup]
    return table


def lower_preserving_offsets(text: str) -> str:
    """Lowercase text, preserving offsets. Only the dotted capital I would become two characters."""
    return text.replace("İ", "I").lower()


def fold_homoglyphs(text: str) -> str:
    """Replace homoglyphs one-to-one with their ASCII equivalents, preserving offsets.

    This covers full-width and mathematical forms, the digits of all scripts, and look-alike
    letters. All zero-width characters become ``INVISIBLE``.
    """
    if text.isascii():
        return text
    return _NON_WESTERN_PATTERN.sub(
        lambda match: "".join(map(_fold_character, match[0])), text
    )


@lru_cache(maxsize=1 << 16)
def _fold_character(character: str) -> str:
    if character.isdecimal():
        return str(int(character))
    if unicodedata.category(character) == "Cf":
        return INVISIBLE
    normalized = unicodedata.normalize("NFKC", character)
    normalized = _HOMOGLYPHS.get(normalized, normalized)
    return normalized if len(normalized) == 1 and normalized.isascii() else character
