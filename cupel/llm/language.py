"""Language identification based on the rank order of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent n-grams of a language. Each text is assigned the language whose profile has the smallest
out-of-place distance to the text's own n-gram ranking.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from cupel.functions.columns import column, unique_column_name
from cupel.llm.characters import CharCategory, code_points, char_categories
from cupel.llm.tasks import decoded, map_texts, prepare_workers, text_bytes

UNDETERMINED = "und"

# Each n-gram of one to three characters is packed losslessly into a single integer.
_CHARACTER_BITS = 21
_WORD_SEPARATOR = ord(" ")
_CHARACTERS_PER_CHUNK = 1 << 18


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the lowercased words, sorted ascending, and their counts.

    Words are runs of letters and combining marks. N-grams may include the separators around a word.
    """
    codes = code_points(f" {text.lower()} ")
    categories = char_categories(codes)
    if categories.min() > CharCategory.UPPER:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    is_letter = categories <= CharCategory.MARK
    codes = np.where(is_letter, codes, _WORD_SEPARATOR)

    chunk_counts = []
    for start in range(0, len(codes) - 2, _CHARACTERS_PER_CHUNK):
        chunk_slice = slice(start, start + _CHARACTERS_PER_CHUNK + 2)
        chunk = codes[chunk_slice].astype(np.int64)
        in_word = is_letter[chunk_slice][1:-1]
        left = chunk[:-2][in_word]
        center = chunk[1:-1][in_word]
        right = chunk[2:][in_word]
        left_bigram = left << _CHARACTER_BITS | center
        right_bigram = center << _CHARACTER_BITS | right
        ngrams = [
            center,
            left_bigram[left == _WORD_SEPARATOR],
            right_bigram,
            left_bigram << _CHARACTER_BITS | right,
        ]
        chunk_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles of all languages, stored as (n-gram, language, rank) entries sorted by n-gram."""

    languages: Sequence[str]
    size: int
    grams: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def identify(self, text: str, top: int) -> tuple[str, float]:
        """Return the language closest to the text's ``top`` n-grams, and its score.

        The score is 1 minus the normalized distance. An n-gram missing from a profile incurs the
        maximum penalty, which equals the profile size.
        """
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: min(top, self.size)]]
        starts, ends = (
            np.searchsorted(self.grams, top_ngrams, side) for side in ("left", "right")
        )
        text_ranks = np.arange(len(top_ngrams)).repeat(ends - starts)
        entry_indices = (
            np.arange(len(text_ranks)) + (ends - (ends - starts).cumsum())[text_ranks]
        )
        similarities = self.size - np.abs(self.rank[entry_indices] - text_ranks)
        max_distance = self.size * len(top_ngrams)
        distances = max_distance - np.bincount(
            self.language[entry_indices], similarities, len(self.languages)
        )
        return self.languages[distances.argmin()], float(
            1 - distances.min() / max_distance
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), decoded(batch["text"])):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(" ".join(texts))
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": labels, "gram": ngrams, "uses": counts})


def fit_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    size: int = 1000,
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams for each non-null language.

    Counts are pre-aggregated per batch before the shuffle, so a dominant language does not become
    a hot key. Frequency ties go to the shorter n-gram, then to the lower code points. Raises
    ``ValueError`` if the entries would fill more than ``max_languages`` profiles.
    """
    prepare_workers(docs.sparkSession)
    frequency_window = Window.partitionBy("lang").orderBy(desc("uses"), "gram")
    entries = (
        docs.select(
            column(language_col).cast("string").alias("lang"),
            text_bytes(text_col).alias("text"),
        )
        .filter("lang IS NOT NULL")
        .mapInArrow(_count_ngrams_by_language, "lang string, gram bigint, uses bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .select("lang", "gram", row_number().over(frequency_window).alias("place"))
        .filter(col("place") <= size)
        .orderBy("gram", "lang")
        .limit(size * max_languages + 1)
        .toArrow()
    )
    if len(entries) > size * max_languages:
        raise ValueError(
            f"column {language_col} names more than {max_languages} languages"
        )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams = entries["gram"].to_numpy()
    ranks = entries["place"].to_numpy()
    return LanguageProfiles(
        languages.tolist(), size, ngrams, language_indices, ranks - 1
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    into: str = "language",
    top: int = 300,
) -> DataFrame:
    """Add a struct column with the closest language's ``name`` and its ``score`` from 0 to 1.

    Null texts and texts without letters are labeled ``und`` with score 0, as are all texts if
    ``profiles`` is empty. Ties go to the language whose name sorts first.

    Preserves all rows, including duplicates, and modifies only the ``into`` column.
    """
    return_type = "name string, score double"
    return map_texts(
        docs, text_col, into, lambda text: profiles.identify(text, top), return_type
    )


def filter_identified_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    min_score: float = 0.2,
) -> DataFrame:
    """Drop texts that are ``und`` or score below ``min_score``, such as those in unseen scripts.

    If ``profiles`` is empty, only texts without letters are dropped. Columns are unchanged.
    """
    if not profiles.languages:
        return docs.filter(column(text_col).rlike(r"\p{L}"))
    language_col = unique_column_name(docs, "_language")
    # Texts without letters score 0, so one predicate suffices and each text is read only once.
    is_identified = col(language_col)["score"] >= max(
        min_score, np.finfo(float).tiny.item()
    )
    return (
        identify_languages(docs, profiles, text_col, language_col)
        .filter(is_identified)
        .drop(language_col)
    )
