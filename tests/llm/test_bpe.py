from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm.bpe import (
    END_ID,
    END_OF_TEXT,
    Decoder,
    Encoder,
    Merger,
    Vocabulary,
    decode_tokens,
    encode_texts,
    round_trip_texts,
)
from cupel.llm.jobs import BYTE_VOCABULARY, tokenizer_file
from cupel.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered
from tests.support import get_physical_plan

FRAGMENTS = [
    "'",
    "s",
    "l",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "a",
    "é",
    "中",
    "😀",
    "1",
]
FRAGMENTS += [
    "!",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "the" * 150,
    " " * 300,
    "=" * 500,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    st.randoms(),
)
def test_encoding_matches_reference_for_any_chunking(encoder, library, text, rng):
    stream = text + END_OF_TEXT
    split_points = sorted(rng.choices(range(len(stream)), k=12))
    chunks = [
        stream[start:end]
        for start, end in zip([0, *split_points], [*split_points, None])
    ]
    ids = np.concatenate([encoder.feed(chunk) for chunk in chunks])
    assert (
        ids.tolist() == [*reference_token_ids(library, text), END_ID]
        and encoder.pending == 0
    )


def test_per_character_encoding_matches_reference(encoder, library):
    text = "we'll  'tis x''re\n\n  1234567890123456789012's <|endoftext|>'s !!!!!!!!!!!!!!!!!!!'t  "
    ids = np.concatenate([encoder.feed(character) for character in text + END_OF_TEXT])
    assert ids[:-1].tolist() == reference_token_ids(library, text)


def test_letter_classification_matches_reference_across_unicode_blocks(
    encoder, library
):
    code_points = [
        code for code in range(0, 0x34000, 11) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(f"{chr(code)}'s " for code in code_points)
    assert encoder.encode([text]).to_pylist() == [reference_token_ids(library, text)]


def test_encoder_buffer_stays_bounded_for_very_long_word(vocabulary, encoder, library):
    word = "".join(random.Random(1).choices("etaoinshré", k=30_000))
    ids = []
    for start in range(0, len(word), 500):
        ids += encoder.feed(word[start : start + 500]).tolist()
        assert encoder.pending < 3 * vocabulary.lookahead
    assert ids + encoder.feed(END_OF_TEXT)[:-1].tolist() == reference_token_ids(
        library, word
    )


def test_lookahead_covers_backward_merge_chain():
    # Later bytes have higher merge priority, so appending one byte changes every pair in the chain.
    merges = [(199 - n, 200 - n, 256 + n) for n in range(200)]
    token_bytes = {n: bytes([n]) for n in range(256)} | {
        m[2]: bytes(m[:2]) for m in merges
    }
    chain_vocabulary = Vocabulary(token_bytes, range(256), merges, {})
    merger = Merger(chain_vocabulary)
    data = bytes([255] * 300 + list(range(200)))
    assert merger.whole(data)[300] != merger.whole(data + bytes([200]))[300]
    assert chain_vocabulary.lookahead == 200
    stable_ids, _ = merger.stable(data)
    assert (
        stable_ids
        and stable_ids == merger.whole(data + bytes([200]))[: len(stable_ids)]
    )


def test_incremental_decoding_matches_reference_for_split_characters(
    vocabulary, library
):
    rng = random.Random(2)
    decoder = Decoder(vocabulary)
    for _ in range(300):
        ids = rng.choices([*range(94, 256), 50_256, 60_000, 47_249], k=8)
        chunks = [decoder.feed(np.array([n])) for n in ids] + [
            decoder.feed(np.zeros(0), last=True)
        ]
        assert "".join(chunks) == library.decode(ids, skip_special_tokens=False)


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    decoded_df = decode_tokens(
        encode_texts(documents(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
    )
    rows = sorted(decoded_df.collect())
    assert [row.token_ids for row in rows] == [
        reference_token_ids(library, text) for text in EDGE_CASE_TEXTS
    ]
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_round_trip_uses_one_python_eval_and_matches_encode_then_decode(
    spark, vocabulary
):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    round_trip_df = round_trip_texts(docs_df, vocabulary).select("doc_id", "tokens.*")
    expected_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert get_physical_plan(round_trip_df).count("EvalPython") == 1
    assert (
        round_trip_df.collect()
        == expected_df.select("doc_id", "token_ids", "decoded").collect()
    )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = create_small_df(
        spark, enumerate([None, [64, None, -5, 10**6, 65]]), "n int, ids array<int>"
    )
    assert collect_ordered(
        decode_tokens(ids_df, vocabulary, "ids"), "decoded", "n"
    ) == ["", "ab"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_file("word_bpe_49k.json"))
