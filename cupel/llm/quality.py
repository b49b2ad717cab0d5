"""Text quality filtering with heuristic rules and gradient-boosted trees over text features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cupel.llm.boosting import (
    MAX_EXAMPLES,
    Booster,
    Forest,
    collect_examples,
    sample_labelled_texts,
    sigmoid,
)
from cupel.llm.characters import CharCategory, count_char_categories
from cupel.llm.tasks import decoded, map_texts, prepare_workers, text_bytes

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_REPEAT_NGRAM_SIZE = 5

# Monotone constraint per feature: 1 is increasing, -1 decreasing and 0 unconstrained. Regardless of
# the labels, more repetition, symbols or capitals can never raise the score.
MONOTONE_CONSTRAINTS = {
    "log_words": 0,
    "word_length": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "words_per_line": 0,
    "digit_share": 0,
    "punctuation_share": 0,
    "letter_share": 1,
    "finished_line_share": 1,
    "symbols_per_word": -1,
    "capital_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "stutter_share": -1,
}


class TextStats(NamedTuple):
    """Raw counts for a text. Words are split on ASCII whitespace and lines on line feeds.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any 5-gram that occurs more than once, including its first occurrence.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def measure(text: str) -> tuple[TextStats, list[float]]:
    """Return a text's raw counts and its features in ``MONOTONE_CONSTRAINTS`` order."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    vocab: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(vocab.setdefault, words, range(len(words))), np.int64, len(words)
    )
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    stats = TextStats(
        n_words=len(words),
        word_chars=len(text) - (len(data) - int(lengths.sum())),
        n_symbols=len(data) - len(data.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_ngrams(word_ids),
    )

    char_counts = count_char_categories(text)
    n_letters = (
        char_counts[CharCategory.LOWER]
        + char_counts[CharCategory.UPPER]
        + char_counts[CharCategory.MARK]
    )
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    n_chars = stats.word_chars or 1
    n_terminated_lines = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
    features = {
        "log_words": np.log(n_words),
        "word_length": stats.word_chars / n_words,
        "short_word_share": np.count_nonzero(lengths <= 3) / n_words,
        "distinct_word_share": len(vocab) / n_words,
        "words_per_line": len(words) / n_lines,
        "digit_share": char_counts[CharCategory.DIGIT] / n_chars,
        "punctuation_share": char_counts[CharCategory.PUNCTUATION] / n_chars,
        "letter_share": n_letters / n_chars,
        "finished_line_share": n_terminated_lines / n_lines,
        "symbols_per_word": stats.n_symbols / n_words,
        "capital_share": char_counts[CharCategory.UPPER] / (n_letters or 1),
        "duplicate_line_share": stats.n_dup_lines / n_lines,
        "repeated_word_share": stats.n_repeat_words / n_words,
        "stutter_share": np.count_nonzero(word_ids[1:] == word_ids[:-1]) / n_words,
    }
    return stats, [float(features[name]) for name in MONOTONE_CONSTRAINTS]


def _count_words_in_repeated_ngrams(word_ids: np.ndarray) -> int:
    """Count the words covered by a repeated n-gram.

    Each n-gram is encoded as an integer whose digits are its word IDs, so comparisons are exact.
    """
    base = len(word_ids)
    n_ngrams = len(word_ids) - _REPEAT_NGRAM_SIZE + 1
    if n_ngrams < 2:
        return 0
    ngram_ids = word_ids[:n_ngrams]
    for offset in range(1, _REPEAT_NGRAM_SIZE):
        if ngram_ids.max() >= (1 << 62) // base:
            ngram_ids = np.unique(ngram_ids, return_inverse=True)[1]
        ngram_ids = ngram_ids * base + word_ids[offset : offset + n_ngrams]
    _, inverse, counts = np.unique(ngram_ids, return_inverse=True, return_counts=True)
    return int(
        np.count_nonzero(np.convolve(counts[inverse] > 1, np.ones(_REPEAT_NGRAM_SIZE)))
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    booster: Booster = Booster(),
) -> Forest:
    """Train boosted trees on at most ``max_examples`` labelled texts.

    Labels are 1 for high quality and 0 for low quality. Null and conflicting labels are ignored.
    """
    sample = sample_labelled_texts(docs, labels, key, text, label, max_examples)
    examples = map_texts(
        sample, "text", "features", lambda t: measure(t)[1], "array<double>"
    )
    features, targets = collect_examples(
        examples.drop("text"), len(MONOTONE_CONSTRAINTS), max_examples
    )
    return booster.fit(features, targets, list(MONOTONE_CONSTRAINTS.values()))


def score_quality(
    docs: DataFrame,
    forest: Forest,
    text: str = "text",
    into: str = "quality",
    min_words: int = 10,
    max_repeated_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a struct column with the ``TextStats`` fields, ``base_failed``, ``kept`` and ``score``.

    A text fails the base rules if it has too few words (as null and empty texts do) or too many
    words in repeated n-grams. Otherwise it is marked ``kept`` if it scores at least ``min_score``.
    A model trained without labels always scores 0.5, which leaves the decision to the base rules.

    All rows are preserved, including duplicates, and only the ``into`` column is written.
    """
    prepare_workers(docs.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        measurements = [measure(text) for text in decoded(texts)]
        stats_matrix = np.array([stats for stats, _ in measurements], np.int64)
        stats = TextStats(*stats_matrix.reshape(-1, len(TextStats._fields)).T)
        features = np.reshape(
            [vector for _, vector in measurements], (-1, len(MONOTONE_CONSTRAINTS))
        )
        scores = sigmoid(forest.margins(features))
        repetitive = 100 * stats.n_repeat_words > max_repeated_percent * stats.n_words
        failed = (stats.n_words < min_words) | repetitive
        return pa.StructArray.from_arrays(
            [*stats, failed, ~failed & (scores >= min_score), scores],
            [*TextStats._fields, "base_failed", "kept", "score"],
        )

    stats_ddl = ", ".join(f"{name} bigint" for name in TextStats._fields)
    quality_udf = arrow_udf(
        score_batch, f"{stats_ddl}, base_failed boolean, kept boolean, score double"
    )
    return docs.withColumn(into, quality_udf(text_bytes(text)))
