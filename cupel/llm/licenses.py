"""License detection that tolerates reflowed, commented-out or edited license text.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) and stored in an
inverted index that is shipped to every task. Each fingerprint hit in a text seeds a banded
word-level alignment against the corresponding template.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cupel.llm.characters import lower_preserving_offsets
from cupel.llm.license_templates import LicenseTemplate
from cupel.llm.tasks import map_texts

_WORD = re.compile(r"[^\W_]+")
_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_INDEXED_WORDS = 5_000_000

# A matched word scores 2; a substitution, insertion or deletion scores -1. One integer packs the
# score in its high bits and the matched word count in its low bits, so no traceback is needed.
_SCORE_SCALE = 1 << 24
_MATCH = 2 * _SCORE_SCALE + 1
_MISS = -_SCORE_SCALE
# Penalty per unmatched template word, applied when ranking competing templates.
_MISMATCH_PENALTY = 2


class LicenseMatch(NamedTuple):
    """A template match, with its code point offsets and the fraction of template words matched."""

    license: str
    form: str
    start: int
    end: int
    coverage: float


class _Alignment(NamedTuple):
    score: int
    coverage: float
    template: int
    first: int
    beyond: int


def _ngram_hashes(words: np.ndarray) -> np.ndarray:
    hashes = np.zeros(max(len(words) - _NGRAM_SIZE + 1, 0), np.uint64)
    for offset in range(_NGRAM_SIZE):
        hashes = (hashes + words[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
    return hashes


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions of each sliding window's minimum hash, taking the rightmost on ties."""
    reversed_windows = sliding_window_view(hashes, window_size)[:, ::-1]
    return np.unique(
        np.arange(window_size - 1, len(hashes)) - reversed_windows.argmin(axis=1)
    )


def extend(template: np.ndarray, text: np.ndarray, band: int) -> tuple[int, int, int]:
    """Find the best prefix alignment of two word sequences, within ``band`` of the diagonal.

    Returns the score, the number of matched words, and the number of text words consumed.
    """
    text = text[: len(template) + band]
    gap_scores = _MISS * np.arange(len(text) + 1)
    row = gap_scores.copy()
    best_score = 0
    consumed = 0
    row[band + 1 :] = np.iinfo(np.int64).min // 2
    for i, word in enumerate(template[: len(text) + band], 1):
        low = max(i - band, 0)
        high = min(i + band, len(text)) + 1
        diagonal = slice(max(low - 1, 0), high - 1)
        diagonal_scores = row[diagonal] + np.where(
            text[diagonal] == word, _MATCH, _MISS
        )
        scores = row[low:high] + _MISS
        tail = scores[len(scores) - len(diagonal_scores) :]
        np.maximum(tail, diagonal_scores, out=tail)
        row[low:high] = (
            np.maximum.accumulate(scores - gap_scores[low:high]) + gap_scores[low:high]
        )
        if scores.max() > best_score:
            best_score = int(scores.max())
            consumed = low + int(scores.argmax())
    return *divmod(best_score, _SCORE_SCALE), consumed


class LicenseIndex:
    """Inverted index of license template fingerprints.

    Any ``window_size`` + 2 consecutive template words produce a candidate. Short templates use a
    smaller window, so a single changed word cannot prevent detection. A match must cover at least
    ``min_coverage`` of the template's words and may deviate from the diagonal by ``band`` words.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        window_size: int = 6,
        band: int = 32,
        min_coverage: float = 0.6,
    ):
        self._templates = list(templates)
        self._band = band
        self._min_coverage = min_coverage
        words = [
            word
            for template in templates
            for word in _WORD.findall(lower_preserving_offsets(template.text))
        ]
        if len(words) > _MAX_INDEXED_WORDS:
            raise ValueError("the templates are too long to send to every task")
        self._numbers = {
            word: word_id for word_id, word in enumerate(dict.fromkeys(words), 1)
        }
        self._words = [
            self._numbered(lower_preserving_offsets(template.text))
            for template in templates
        ]
        self._required = [
            self._numbered(lower_preserving_offsets(template.required)).tobytes()
            for template in templates
        ]

        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, hashes in enumerate(map(_ngram_hashes, self._words)):
            if not len(hashes):
                raise ValueError(
                    f"{templates[template_id]} has fewer than {_NGRAM_SIZE} words"
                )
            for template_pos in winnow(
                hashes, min(window_size, len(hashes) // 4 + 1)
            ).tolist():
                self._postings[int(hashes[template_pos])].append(
                    (template_id, template_pos)
                )
        self._fingerprints = np.array(sorted(self._postings), np.uint64)

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return matches in text order, keeping the highest-scoring one where several overlap."""
        lowercased = lower_preserving_offsets(text)
        words = self._numbered(lowercased)
        covered, selected = np.zeros(len(words), bool), []
        for alignment in sorted(
            self._alignments(words), key=lambda a: (-a.score, -a.coverage, a)
        ):
            if not covered[alignment.first : alignment.beyond].any():
                covered[alignment.first : alignment.beyond] = True
                selected.append(alignment)
        if not selected:
            return []
        spans = np.fromiter(
            map(re.Match.span, _WORD.finditer(lowercased)), "2i8", len(words)
        )
        return [
            LicenseMatch(
                self._templates[alignment.template].license,
                self._templates[alignment.template].form,
                int(spans[alignment.first, 0]),
                int(spans[alignment.beyond - 1, 1]),
                alignment.coverage,
            )
            for alignment in sorted(selected, key=lambda a: a.first)
        ]

    def _numbered(self, text: str) -> np.ndarray:
        """Encode lowercased text as word IDs. Out-of-vocabulary words map to 0."""
        return np.fromiter(
            map(self._numbers.get, _WORD.findall(text), repeat(0)), np.uint32
        )

    def _alignments(self, words: np.ndarray) -> Iterator[_Alignment]:
        """Extend each hit in both directions, skipping hits already aligned to that template."""
        if not self._templates:
            return
        hashes = _ngram_hashes(words)
        aligned_until = defaultdict(int)
        candidates = self._fingerprints.take(
            self._fingerprints.searchsorted(hashes), mode="clip"
        )
        for text_pos in np.flatnonzero(candidates == hashes).tolist():
            for template_id, template_pos in self._postings[int(hashes[text_pos])]:
                if text_pos < aligned_until[template_id] or not self._could_match(
                    template_id, words, text_pos - template_pos
                ):
                    continue
                template = self._words[template_id]
                forward = extend(template[template_pos:], words[text_pos:], self._band)
                backward = extend(
                    template[:template_pos][::-1], words[:text_pos][::-1], self._band
                )
                start = text_pos - backward[2]
                end = text_pos + forward[2]
                num_matched = forward[1] + backward[1]
                coverage = num_matched / len(template)
                has_required = self._required[template_id] in words[start:end].tobytes()
                if has_required and coverage >= self._min_coverage:
                    aligned_until[template_id] = end
                    score = (
                        forward[0]
                        + backward[0]
                        - _MISMATCH_PENALTY * (len(template) - num_matched)
                    )
                    yield _Alignment(score, coverage, template_id, start, end)

    def _could_match(self, template_id: int, words: np.ndarray, start: int) -> bool:
        """Check whether the band contains the required phrase and enough in-vocabulary words."""
        template_length = len(self._words[template_id])
        band_words = words[
            max(start - self._band, 0) : start + template_length + self._band
        ]
        return (
            self._required[template_id] in band_words.tobytes()
            and np.count_nonzero(band_words) / template_length >= self._min_coverage
        )


def find_licenses(
    docs: DataFrame, index: LicenseIndex, text_col: str = "text", into: str = "licenses"
) -> DataFrame:
    """Scan each text in full and add an array column of ``LicenseMatch`` structs.

    Null or empty texts yield an empty array. Matching ignores case, punctuation and line breaks,
    and ties go to the first template.

    Preserves all rows, including duplicates, and modifies only the ``into`` column.
    """
    fields = "license: string, form: string, start: int, end: int, coverage: double"
    return map_texts(docs, text_col, into, index.scan, f"array<struct<{fields}>>")
