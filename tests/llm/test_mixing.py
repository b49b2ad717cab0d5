from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from cupel.llm.mixing import MixConfig
from cupel.session import create_small_df
from tests.support import assert_rows, row_multiset, get_physical_plan

SCHEMA = "doc_id bigint, text string, source string"


def corpus(spark):
    rng = random.Random(1)
    sources = ["hot", "hot", "hot", "b", "c", None]
    texts = (" " + " \n".join(map(str, range(rng.randrange(30)))) for _ in range(600))
    rows = [(n, text, rng.choice(sources)) for n, text in enumerate(texts)]
    return create_small_df(spark, rows, SCHEMA)


def test_allocation_matches_sequential_sampling_per_source_in_hash_order(
    either, space_of
):
    allocations_df = MixConfig((5, 2, 1), volume=1.2).allot(
        space_of(either), corpus(either).repartition(5)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(allocations_df))
    rows = allocations_df.select(
        xxhash64(lit(0), "doc_id", "text"), "source", "share.*"
    ).collect()
    remaining = {row.source: round(row.target) for row in rows}
    expected = Counter()
    for row in sorted(rows) * 2:
        num_words = min(row.size, remaining[row.source])
        expected[row] += num_words
        remaining[row.source] -= num_words
    assert not any(remaining.values()) and all(
        row.taken == expected[row] for row in rows
    )


def test_shortfall_from_capped_sources_is_redistributed_iteratively(spark, space):
    sizes = {"a": 10, "b": 70, "c": 200, "d": 0, None: 120}
    docs = create_small_df(
        spark, [(1, "w " * size, source) for source, size in sizes.items()], SCHEMA
    )
    allocations_df = MixConfig((5, 2, 1), volume=1.5).allot(space, docs)
    assert_rows(
        allocations_df.select("source", "share.target", "share.taken"),
        [
            ("a", 20, 20),
            ("b", 140, 140),
            ("c", 200, 200),
            ("d", 0, 0),
            (None, 240, 240),
        ],
    )


def test_mixed_corpus_matches_target_word_counts(spark, space):
    docs = corpus(spark)
    config = MixConfig({"hot": 1, None: 1, "absent": 9}, volume=0.5, seed=3)
    originals = {row.doc_id: row.text for row in docs.collect()}
    mixed = config.apply(space, docs).collect()
    word_counts = Counter()
    for row in mixed:
        assert originals[row.doc_id].startswith(row.text) and row.text.split()
        word_counts[row.source] += len(row.text.split())
    target = sum(len(text.split()) for text in originals.values()) / 4
    assert word_counts == pytest.approx({"hot": target, None: target}, abs=0.5)
    assert sum(row.text != originals[row.doc_id] for row in mixed) <= 2
    assert row_multiset(config.apply(space, docs.repartition(7))) == Counter(
        map(tuple, mixed)
    )


def test_duplicate_rows_get_equal_allocations(spark, space):
    docs = create_small_df(
        spark, [(None, "a b c d", "s")] * 2 + [(1, None, "s")], SCHEMA
    )
    assert_rows(
        MixConfig((1,), 1.5).apply(space, docs).select("text"),
        [("a b c d",), ("a b",)] * 2,
    )


@pytest.mark.parametrize("weights", [(), {}, (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
