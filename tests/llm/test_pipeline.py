"""End-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from cupel.llm import jobs
from cupel.llm.pii import find_spans
from cupel.session import create_small_df
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.llm.support import DOCUMENT_SCHEMA, documents, generate_text, stored


def test_each_stage_transforms_previous_stage_output(spark, space):
    clean = [
        (n, generate_text(n), "xx", "web" if n % 2 else None, len(generate_text(n)))
        for n in range(20)
    ]
    pii_row = (
        20,
        f"{generate_text(20)} Ask kim [at] mail [dot] test.",
        None,
        "web",
        None,
    )
    null_key_row = (None, generate_text(21), "xx", "web", len(generate_text(21)))
    duplicates = [clean[0], (30, generate_text(1).upper(), "xx", "web", 0)]
    rejected = [
        (40 + n, text, None, "web", 0)
        for n, text in enumerate([None, "", "1 2", "中文"])
    ]
    docs = create_small_df(
        spark, [*clean, pii_row, null_key_row, *duplicates, *rejected], DOCUMENT_SCHEMA
    )
    docs = input_df = docs.coalesce(2).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = space.materialize(stage(spark, docs, ""))
        rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert {value for row in rows for value in row[5:]} == {"extra"}
        stage_outputs.append(Counter(row[:5] for row in rows))
    identified, deduplicated, redacted, mixed = stage_outputs

    assert identified == Counter([*clean, pii_row, null_key_row, *duplicates])
    assert deduplicated == Counter([*clean, pii_row, null_key_row])
    redacted_text = f"{generate_text(20)} Ask [EMAIL]."
    assert redacted == Counter(
        [*clean, null_key_row, (20, redacted_text, None, "web", len(redacted_text))]
    )
    words_before, words_after = (
        sum(len(r[1].split()) for r in rows.elements()) for rows in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 1 and all(
        row[4] == len(row[1]) for row in mixed
    )

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_VOCABULARY))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    decoded = Counter((row.doc_id, tokenizer.decode(row.token_ids)) for row in encoded)
    assert decoded == Counter(row[:2] for row in mixed.elements())


@pytest.mark.parametrize("corpus", ["small_dir", "odd_corpus", "empty_corpus"])
def test_full_pipeline_removes_duplicates_and_pii(request, spark, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    originals = {doc["doc_id"]: doc["text"] for doc in stored(corpus_dir, "documents")}
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.BYTE_VOCABULARY))
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert (
        len({originals[doc_id] for doc_id in doc_counts})
        == len(doc_counts)
        >= len(originals) / 2
    )
    assert max(doc_counts.values(), default=0) <= 2 and all(
        row.lossless for row in rows
    )
    assert not any(find_spans(tokenizer.decode(row.token_ids)) for row in rows)


def test_drop_near_duplicates_does_not_broadcast_grid(spark, odd_corpus, grid_joins):
    docs = documents(spark, [generate_text(1), generate_text(2), generate_text(1)])
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, odd_corpus)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1]
    assert grid_joins == ["SortMergeJoin"]
