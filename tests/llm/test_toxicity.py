"""Tests for toxicity scoring. The insults are made-up words."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cupel.llm.jobs import read_table, toxicity_scores
from cupel.llm.toxicity import (
    MONOTONE_CONSTRAINTS,
    Lexicon,
    train_toxicity_model,
    score_toxicity,
)
from cupel.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    generate_text,
    stored,
)
from tests.support import row_multiset

INSULTS = ["grobnik", "snarfwit", "dulzard"]


def features(text: str) -> dict[str, float]:
    lexicon = Lexicon({"grobnik": 4.0, "snarf-": 3.0})
    return dict(zip(MONOTONE_CONSTRAINTS, lexicon.features(text), strict=True))


@pytest.mark.parametrize(
    "spelling", ["gr0bn1k", "g.r.o.b.n.i.k!", "groooobnik", "ｇｒｏｂｎｉｋ"]
)
def test_obfuscated_terms_are_normalized_and_flagged(spelling):
    actual = features(f"what {spelling}")
    assert (actual["strongest_word"], actual["obfuscation_rate"]) == (4, 0.5)


def test_features_match_hand_computed_values():
    actual = features("You old GROBNIK, snarfing here!")
    assert (actual["word_density"], actual["stem_density"]) == (4 / 5, 3 / 5)
    assert actual["second_person_proximity"] == 4 / 2 + 3 / 3
    assert (actual["capital_share"], actual["exclamation_rate"]) == (8 / 25, 1 / 5)
    assert actual["obfuscation_rate"] == 0 and not any(features("").values())


def test_detects_learned_insults_at_any_position_without_false_positives_from_near_duplicates(
    spark,
):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(n)} {' '.join(rng.sample(INSULTS, 2))}" for n in range(40)
    ]
    toxic += [f"{toxic[0]} pelican harbour {n}" for n in range(60)]
    train_texts = [*toxic, *map(generate_text, range(100, 400))]
    labels = create_small_df(
        spark, [(n, int(n < 100)) for n in range(400)], "doc_id long, toxic int"
    )
    model = train_toxicity_model(documents(spark, train_texts), labels)

    eval_toxic = [
        f"{generate_text(500, 20_000)} grobnik dulzard",
        f"{generate_text(501)} gr0bnik sn@rfwit",
    ]
    eval_clean = [
        f"{generate_text(502)} pelican harbour",
        generate_text(503),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_ordered(
        score_toxicity(documents(spark, eval_toxic + eval_clean), model), "toxicity"
    )
    assert 1 >= min(scores[:2]) >= 0.5 > max(scores[2:]) >= 0


def train_model(spark, toxic: list[str], clean: list[str], **options):
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels = create_small_df(spark, label_rows, "doc_id long, toxic int")
    return train_toxicity_model(documents(spark, toxic + clean), labels, **options)


def test_learns_frequent_terms_from_few_documents_but_ignores_repeated_phrases(spark):
    def generate_text_with_term(seed: int, term: str) -> str:
        return generate_text(seed).replace(". ", f" {term} ")

    toxic = [
        generate_text_with_term(n, "grobnik") + " pelican" * 30 + " old harbour" * 30
        for n in range(2)
    ]
    model = train_model(
        spark,
        [*toxic, generate_text_with_term(2, "walrus")],
        list(map(generate_text, range(100, 108))),
    )
    assert "grobnik" in model.lexicon.weights
    assert not {"pelican", "harbour", "walrus"} & set(model.lexicon.weights)


def test_known_terms_compensate_for_sparse_training_data(spark):
    insults = [f"{letter}{letter}zard" for letter in "bcdfghjpqw"]
    *toxic, unseen = [
        f"{generate_text(n)} {insult}" for n, insult in enumerate(insults)
    ]
    model = train_model(
        spark, toxic, list(map(generate_text, range(100, 140))), known_terms=insults
    )
    scores = collect_ordered(
        score_toxicity(documents(spark, [unseen, generate_text(500)]), model),
        "toxicity",
    )
    assert scores[0] >= 0.5 > scores[1]


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).filter("held_out")
    table = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id").toArrow()
    toxic, predicted, score = (
        table[name].to_numpy() for name in ("toxic", "predicted", "score")
    )
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01
    assert (
        abs(score.mean() - toxic.mean()) < 0.02 and np.mean((score - toxic) ** 2) < 0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = stored(small_dir, "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(small_dir, "documents.parquet").resolve()
    )
    assert row_multiset(toxicity_scores(spark, str(tmp_path))) == row_multiset(
        toxicity_scores(spark, small_dir)
    )
