"""Toxicity scoring with calibrated gradient-boosted trees over a few dense features.

The lexicon of abusive words and stems is learned from the labels, so it works for any language. A
lexicon overfits the texts it was learned from, so to avoid target leakage, training features use
out-of-fold lexicons and calibration uses out-of-fold predictions.
"""

from __future__ import annotations

import math
import re
import struct
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    explode_outer,
    expr,
    least,
    lit,
    log,
    pmod,
    when,
)

from cupel.llm.boosting import (
    MAX_EXAMPLES,
    Booster,
    Calibration,
    Forest,
    collect_examples,
    sample_labelled_texts,
)
from cupel.llm.characters import CharCategory, count_char_categories, fold_homoglyphs
from cupel.llm.simhash import shingle_hashes
from cupel.llm.tasks import decoded, map_texts, prepare_workers, text_bytes
from cupel.session import cached, get_shuffle_partitions

# Second-person pronouns and possessives in English, German, French and Spanish.
_SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_LETTERS = re.compile(r"[^\W\d_]+")
_TOKEN_CORE = re.compile(r"[@$]?[^\W_](?:.*[^\W_])?")
_REPEATED_CHARACTERS = re.compile(r"(.)\1{2,}+")
_PLAIN_WORD = re.compile(
    r"(?!.*?(?P<letter>\w)(?P=letter){2})(?P<word>[a-zß-öø-ÿ]++)\W*+"
)

_STEM_LENGTHS = range(3, 9)
_NEARBY_WORDS = 5
_PASSAGE_WORDS = 50
_NUM_FOLDS = 4

# Cap each term's count per text so that a single long text cannot dominate.
_MAX_TERM_COUNT_PER_TEXT = 8
# Term counts are smoothed with _PRIOR_COUNT pseudo-counts at the base rate. To enter the lexicon, a
# term must then raise the log odds by at least _MIN_WEIGHT, have a log-likelihood ratio of at least
# _MIN_EVIDENCE against the base rate, and appear in at least _MIN_TOXIC_TEXTS toxic texts.
_PRIOR_COUNT = 2.0
_MIN_WEIGHT = 2.5
_MIN_EVIDENCE = 6.0
_MIN_TOXIC_TEXTS = 2

# Monotone constraint per feature: 1 is increasing and 0 unconstrained.
MONOTONE_CONSTRAINTS = {
    "word_density": 1,
    "word_mass": 1,
    "strongest_word": 1,
    "second_word": 1,
    "stem_density": 1,
    "stem_mass": 1,
    "strongest_stem": 1,
    "second_stem": 1,
    "second_person_proximity": 1,
    "obfuscated_term_rate": 1,
    "second_person_rate": 0,
    "obfuscation_rate": 0,
    "capital_share": 0,
    "punctuation_share": 0,
    "exclamation_rate": 0,
}


class _BoundedCache(dict):
    """Caches a function's results for short words. The cache is cleared when full to bound memory."""

    def __init__(
        self,
        func: Callable[[str], Any],
        max_entries: int = 150_000,
        max_key_length: int = 40,
    ):
        super().__init__()
        self._function = func
        self._entries = max_entries
        self._longest = max_key_length

    def __missing__(self, word: str) -> Any:
        result = self._function(word)
        if len(word) <= self._longest:
            if len(self) >= self._entries:
                self.clear()
            self[word] = result
        return result


def _deobfuscate_token(token: str) -> tuple[list[str], bool]:
    """Return a token's candidate plain words and whether it is obfuscated, like ``cl0wn``."""
    token = token.lower()
    if plain_match := _PLAIN_WORD.fullmatch(token):
        return [plain_match["word"]], False
    words = _LETTERS.findall(token)
    core = _TOKEN_CORE.search(fold_homoglyphs(token))
    if not words or not core:
        return [], False
    deobfuscated = _REPEATED_CHARACTERS.sub(
        r"\1", "".join(_LETTERS.findall(core[0].translate(_LEETSPEAK_TABLE)))
    )
    return (words, False) if [deobfuscated] == words else ([*words, deobfuscated], True)


def _stems(words: list[str]) -> list[str]:
    return [f"{word[:n]}-" for word in words for n in _STEM_LENGTHS if n <= len(word)]


def _extract_terms(token: str) -> tuple[str, ...]:
    words = _deobfuscate_token(token)[0]
    return (*words, *_stems(words))


@dataclass(frozen=True)
class Lexicon:
    """Weights of abusive words and stems. Stems have a trailing hyphen."""

    weights: Mapping[str, float]

    def features(self, text: str) -> list[float]:
        """Return a text's features in ``MONOTONE_CONSTRAINTS`` order."""
        tokens = text.split()
        packed = b"".join(map(self._known.__getitem__, tokens))
        word_weights, stem_weights, is_second_person, is_obfuscated = (
            np.frombuffer(packed, "<f4").reshape(-1, 4).T
        )
        n_tokens = len(tokens) or 1
        char_counts = count_char_categories(text)
        token_weights = np.maximum(word_weights, stem_weights)
        values = (
            *self._strength(word_weights, n_tokens),
            *self._strength(stem_weights, n_tokens),
            self._proximity(token_weights, is_second_person),
            token_weights @ is_obfuscated / n_tokens,
            np.count_nonzero(is_second_person) / n_tokens,
            np.count_nonzero(is_obfuscated) / n_tokens,
            char_counts[CharCategory.UPPER]
            / (char_counts[CharCategory.UPPER] + char_counts[CharCategory.LOWER] or 1),
            char_counts[CharCategory.PUNCTUATION] / (len(text) or 1),
            text.count("!") / n_tokens,
        )
        return list(map(float, values))

    @staticmethod
    def _strength(weights: np.ndarray, n_tokens: int) -> tuple[float, ...]:
        """Return the density, sum, largest and second largest of the token weights.

        Density is the maximum over a sliding window, so abuse is not diluted in long texts.
        """
        positions = np.flatnonzero(weights)
        if not len(positions):
            return 0.0, 0.0, 0.0, 0.0
        prefix_sums = np.append(0, weights[positions].cumsum(dtype=float))
        window_sums = (
            prefix_sums[positions.searchsorted(positions + _PASSAGE_WORDS)]
            - prefix_sums[:-1]
        )
        second_largest, largest = np.sort(np.append(0, weights[positions]))[-2:]
        return (
            window_sums.max() / min(n_tokens, _PASSAGE_WORDS),
            prefix_sums[-1],
            largest,
            second_largest,
        )

    @staticmethod
    def _proximity(weights: np.ndarray, is_second_person: np.ndarray) -> float:
        """Sum the weights of terms near a second-person pronoun, each divided by its distance."""
        term_positions = np.flatnonzero(weights)
        pronoun_positions = np.flatnonzero(is_second_person)
        if not len(term_positions) or not len(pronoun_positions):
            return 0.0
        next_indices = np.searchsorted(pronoun_positions, term_positions)
        neighbours = pronoun_positions.take(
            [next_indices - 1, next_indices], mode="clip"
        )
        distances = np.abs(neighbours - term_positions).min(axis=0).clip(1)
        return (weights[term_positions] / distances)[distances <= _NEARBY_WORDS].sum()

    @cached_property
    def _known(self) -> _BoundedCache:
        return _BoundedCache(self._traits)

    @cached_property
    def _openings(self) -> frozenset[str]:
        return frozenset(term[: _STEM_LENGTHS[0]] for term in self.weights)

    def _traits(self, token: str) -> bytes:
        words, is_obfuscated = _deobfuscate_token(token)
        word_weight = stem_weight = 0.0
        for word in words:
            if word[: _STEM_LENGTHS[0]] in self._openings:
                word_weight = max(word_weight, self.weights.get(word, 0.0))
                stem_weight = max(
                    [stem_weight, *filter(None, map(self.weights.get, _stems([word])))]
                )
        return struct.pack(
            "<4f",
            word_weight,
            stem_weight,
            not _SECOND_PERSON.isdisjoint(words),
            is_obfuscated,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. Its size is bounded by the parameters of ``train_toxicity_model``."""

    lexicon: Lexicon
    forest: Forest
    calibration: Calibration

    def scores(self, texts: Iterator[str]) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        features = np.reshape(
            list(map(self.lexicon.features, texts)), (-1, len(MONOTONE_CONSTRAINTS))
        )
        return self.calibration(self.forest.margins(features))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 20_000,
    booster: Booster = Booster(),
    known_terms: Iterable[str] = (),
) -> ToxicityModel:
    """Train a lexicon and calibrated boosted trees on at most ``max_examples`` labelled texts.

    Null and conflicting labels are ignored, and duplicate texts count once. If there are no toxic
    examples, as with empty inputs, the model scores every text 0.

    ``known_terms`` are words, or stems with a trailing hyphen, that are always included in the
    lexicon. They help for languages with only a few labelled toxic texts.
    """
    sample = sample_labelled_texts(docs, labels, key, text, label, max_examples)
    seed_weights = dict.fromkeys(map(str.lower, known_terms), _MIN_WEIGHT)
    with cached(_deduplicate_and_assign_folds(sample)) as examples:
        *fold_weights, final_weights = (
            seed_weights | learned for learned in _fit_term_weights(examples, max_terms)
        )
        lexicons = [Lexicon(weights) for weights in fold_weights]

        def extract_features(content: str, fold: int) -> list[float]:
            return lexicons[fold].features(content)

        features_df = map_texts(
            examples, "text", "features", extract_features, "array<double>", "fold"
        )
        features, targets, folds = collect_examples(
            features_df.select("features", "label", "fold"),
            len(MONOTONE_CONSTRAINTS),
            max_examples,
        )

    constraints = list(MONOTONE_CONSTRAINTS.values())
    margins = np.zeros(len(targets))
    for fold in range(_NUM_FOLDS):
        held_out = folds == fold
        fold_forest = booster.fit(features[~held_out], targets[~held_out], constraints)
        margins[held_out] = fold_forest.margins(features[held_out])
    forest = booster.fit(features, targets, constraints)
    return ToxicityModel(
        Lexicon(final_weights), forest, Calibration.fit(margins, targets)
    )


def _deduplicate_and_assign_folds(sample: DataFrame) -> DataFrame:
    """Drop near duplicates, which usually share a MinHash, and assign cross-validation folds.

    Without deduplication, every word of a heavily duplicated toxic text would be learned as abusive.
    """

    def compute_minhash(content: str) -> int:
        return int(shingle_hashes(content, 5).min(initial=2**63 - 1))

    return (
        map_texts(sample, "text", "family", compute_minhash, "bigint")
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label", pmod("family", lit(_NUM_FOLDS)).alias("fold"))
        .repartition(get_shuffle_partitions(sample.sparkSession), "text")
    )


def _count_terms(
    text: str, terms_by_token: Mapping[str, tuple[str, ...]]
) -> list[tuple[str, int]]:
    """Count terms once per distinct bigram, to ignore repeated lines and consecutive repeated words."""
    bigrams = set(pairwise(["", *text.split()]))
    tokens = [token for previous, token in bigrams if previous != token]
    return list(
        Counter(chain.from_iterable(map(terms_by_token.__getitem__, tokens))).items()
    )


def _fit_term_weights(examples: DataFrame, max_terms: int) -> list[dict[str, float]]:
    """Return term weights fitted with each fold held out, followed by weights fitted on all folds."""
    splits = range(_NUM_FOLDS + 1)
    terms_by_token = _BoundedCache(_extract_terms)
    label_counts = examples.groupBy("fold", "label").count().collect()

    def build_weight_expr(split: int) -> Column:
        train_counts = [
            (label, count) for fold, label, count in label_counts if fold != split
        ]
        base_rate = (sum(label * n for label, n in train_counts) + 1) / (
            sum(n for _, n in train_counts) + 2
        )
        clean_filter, toxic_filter = (
            f"label = {target} AND fold <> {split}" for target in (0, 1)
        )
        term_counts = (
            expr(f"sum(if({condition}, uses, 0))")
            for condition in (toxic_filter, clean_filter)
        )
        has_min_support = expr(f"count_if({toxic_filter}) >= {_MIN_TOXIC_TEXTS}")
        return when(has_min_support, _term_weight(*term_counts, base_rate)).otherwise(
            0.0
        )

    top_terms = (
        map_texts(
            examples,
            "text",
            "terms",
            lambda t: _count_terms(t, terms_by_token),
            "map<string, int>",
        )
        .select("label", "fold", explode_outer("terms").alias("term", "uses"))
        .dropna()
        .withColumn("uses", least("uses", lit(_MAX_TERM_COUNT_PER_TEXT)))
        .groupBy("term")
        .agg(array(*map(build_weight_expr, splits)).alias("weights"))
        .filter(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "term")
        .take(max_terms)
    )
    return [
        {term: weights[split] for term, weights in top_terms if weights[split]}
        for split in splits
    ]


def _term_weight(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    """Return a term's smoothed log odds ratio for toxicity, or 0 if it is small or not significant."""
    odds = (toxic_count + _PRIOR_COUNT * base_rate) / (
        clean_count + _PRIOR_COUNT * (1 - base_rate)
    )
    weight = log(odds) - math.log(base_rate / (1 - base_rate))

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0,
            observed * log(observed / (expected_rate * (toxic_count + clean_count))),
        ).otherwise(0.0)

    log_likelihood_ratio = llr_term(toxic_count, base_rate) + llr_term(
        clean_count, 1 - base_rate
    )
    return when(
        (weight >= _MIN_WEIGHT) & (log_likelihood_ratio >= _MIN_EVIDENCE), weight
    ).otherwise(0.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity"
) -> DataFrame:
    """Add a column with the probability that each full text is toxic. Null is treated as empty.

    All rows are preserved, including duplicates, and only the ``into`` column is written.
    """
    prepare_workers(docs.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(decoded(texts)))

    return docs.withColumn(into, arrow_udf(score_batch, "double")(text_bytes(text)))
