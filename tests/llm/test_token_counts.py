from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cupel.llm.jobs import PIECE_MODEL, tokenizer_file
from cupel.llm.token_counts import PieceCounter, count_tokens, pre_token_table
from cupel.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows

FRAGMENTS = [
    " ",
    "   ",
    " " * 40,
    "▁",
    "\n",
    "\r",
    ";",
    "the",
    "ing",
    "é",
    "😀",
    "12",
    "<s>",
    "\0",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def counter():
    return PieceCounter.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_pre_token_piece_counts_sum_to_full_text_token_count(counter, library, texts):
    pre_tokens, text_indices = counter.split(texts)
    token_counts = np.bincount(
        text_indices, counter.count(pre_tokens).to_numpy(), len(texts)
    )
    assert token_counts.tolist() == [len(library.encode(text)) for text in texts]


@pytest.mark.parametrize("max_common", [0, 20, 100_000])
def test_counts_are_independent_of_broadcast_size(
    spark, space, counter, library, max_common
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1)]),
        (5, "two words"),
        (5, "other"),
        (None, "no key"),
    ]
    docs = create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    assert_rows(
        count_tokens(space, docs, counter, max_common=max_common),
        [
            (doc_id, len((text or "").encode()), len(library.encode(text or "")))
            for doc_id, text in rows
        ],
    )


def test_pre_token_table_has_one_row_per_pre_token(spark, counter):
    pre_tokens_df = pre_token_table(
        documents(spark, ["the cat, the hat", "the cat"]), counter
    )
    assert_rows(
        pre_tokens_df, [(b" the", 3, 1), (b" cat", 2, 1), (b",", 1, 1), (b" hat", 1, 1)]
    )
