from __future__ import annotations

import re
from collections import Counter

import pytest

from cupel.llm.jobs import languages, read_table
from cupel.llm.language import (
    count_ngrams,
    identify_languages,
    filter_identified_languages,
    fit_language_profiles,
)
from cupel.session import create_small_df
from tests.llm.support import documents, collect_ordered, generate_text
from tests.support import row_multiset

SYLLABLES = {"north": "sk jø rn ft al en", "south": "ci ón lla do al en"}
SYLLABLES["twin"] = SYLLABLES["north"]
TRAINING_SAMPLES = [
    (generate_text(n, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(5)
]


def ngrams(text: str) -> Counter:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    grams = (
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return Counter(gram for gram in grams if gram != " ")


def top_ngrams(text: str, size: int) -> list[str]:
    counts = ngrams(text)
    return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[:size]


@pytest.fixture(scope="module")
def training(spark):
    rows = [*TRAINING_SAMPLES, ("zzz zzz", None), (None, "mute"), ("123", "mute")]
    return create_small_df(spark, rows, "text string, lang string").coalesce(3)


@pytest.fixture(scope="module")
def profiles(training):
    return fit_language_profiles(training, size=60)


def test_scores_match_reference_out_of_place_distance(spark, profiles):
    reference_profiles = {
        name: top_ngrams(
            " ".join(text for text, label in TRAINING_SAMPLES if label == name), 60
        )
        for name in SYLLABLES
    }
    texts = [
        generate_text(9, num_words, syllables)
        for syllables in SYLLABLES.values()
        for num_words in (1, 5, 200)
    ]
    predictions = collect_ordered(
        identify_languages(documents(spark, texts), profiles, top=40), "language"
    )
    for text, language in zip(texts, predictions, strict=True):
        doc_profile = top_ngrams(text, 40)
        distance, name = min(
            (
                sum(
                    abs(grams.index(g) - rank) if g in grams else 60
                    for rank, g in enumerate(doc_profile)
                ),
                name,
            )
            for name, grams in reference_profiles.items()
        )
        assert language == {
            "name": name,
            "score": pytest.approx(1 - distance / (60 * len(doc_profile))),
        }


def test_count_ngrams_does_not_truncate_long_text():
    text = generate_text(1, 60_000) + " Qq"
    assert sorted(count_ngrams(text)[1]) == sorted(ngrams(text).values())


def test_filters_out_texts_without_letters_or_in_unknown_scripts(spark, profiles):
    valid_text = generate_text(7, 50, SYLLABLES["south"])
    docs = documents(spark, [None, "", "12 ?! 😀 ́", "совсем другое", valid_text])
    predictions = collect_ordered(identify_languages(docs, profiles), "language")
    assert [language["name"] for language in predictions] == [
        "und",
        "und",
        "und",
        "north",
        "south",
    ]
    assert collect_ordered(filter_identified_languages(docs, profiles), "text") == [
        valid_text
    ]


def test_unlabeled_corpus_is_undetermined_and_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["words", "12"], lang=None)
    empty_profiles = fit_language_profiles(docs)
    assert set(
        row_multiset(identify_languages(docs, empty_profiles).select("language.*"))
    ) == {("und", 0)}
    assert collect_ordered(
        filter_identified_languages(docs, empty_profiles), "text"
    ) == ["words"]


def test_fit_raises_when_max_languages_is_exceeded(training):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(training, size=10, max_languages=2)


def test_held_out_accuracy(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    held_out_df = languages(spark, medium_dir).filter("held_out").join(docs, "doc_id")
    outcomes = row_multiset(held_out_df.selectExpr("lang = lang_pred"))
    assert outcomes.total() > 200 and outcomes[True,] / outcomes.total() > 0.99
