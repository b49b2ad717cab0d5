"""Tests for document quality scoring. The low-quality samples are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cupel.llm.boosting import Booster
from cupel.llm.jobs import read_table
from cupel.llm.quality import (
    MONOTONE_CONSTRAINTS,
    score_quality,
    train_quality_model,
    measure,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered
from tests.support import row_multiset


def reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    repeated_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        repeated_lines,
        len(repeated_positions),
    )


def test_counts_match_reference_implementation():
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "é ",
        "a\n",
        "\n",
        "\r\n",
        "\xa0",
        "\x0b",
        "<#",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_000)]
    long_text = " ".join(map(str, [*range(70_000), *range(500, 507)]))
    for text in [*texts, *filter(None, EDGE_CASE_TEXTS), long_text]:
        assert measure(text)[0] == reference_counts(text)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(num_words: int) -> str:
        return " ".join(map(str, range(num_words)))

    repeated_ngram = "a b c d e a b c d e "
    texts = [
        None,
        "",
        make_text(9),
        make_text(10),
        repeated_ngram + make_text(39),
        repeated_ngram + make_text(40),
    ]
    untrained_model = Booster().fit(
        np.zeros((0, len(MONOTONE_CONSTRAINTS))), np.zeros(0), []
    )
    results = collect_ordered(
        score_quality(documents(spark, texts), untrained_model), "quality"
    )
    assert [result["base_failed"] for result in results] == [True] * 3 + [
        False,
        True,
        False,
    ]
    assert all(result["kept"] != result["base_failed"] for result in results)


def test_model_rejects_held_out_low_quality_documents_that_pass_base_rules(
    spark, medium_dir
):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    scored_df = score_quality(docs, model, into="verdict")
    held_out_df = scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    outcomes = row_multiset(
        held_out_df.select("verdict.base_failed", "quality", "verdict.kept")
    )
    assert outcomes[False, 0, False] >= 5 and outcomes[False, 1, True] >= 80
    assert outcomes[False, 0, True] + outcomes[False, 1, False] <= 2
