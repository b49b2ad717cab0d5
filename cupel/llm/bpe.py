"""Byte-level BPE encoding and decoding with streaming transducers.

Future input can change only the last few tokens of the text read so far. The number of bytes it
can affect is bounded by the merge list (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoder buffers that many bytes and emits the rest, so its state has
constant size even within a word of a million letters.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise, permutations, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Regex
from tokenizers.normalizers import Replace

from cupel.functions.columns import column
from cupel.llm.characters import code_points
from cupel.llm.tasks import slice_bytes, decoded, prepare_workers, text_bytes

# Surrogates never occur in valid text, so they serve as end-of-text and special token markers.
_SURROGATE_RANGE = range(0xD800, 0xE000)
END_OF_TEXT, END_ID = chr(_SURROGATE_RANGE[0]), -1

# A pre-token is one of these contractions or a run of characters of one class. A non-whitespace
# run includes a single leading space. Merges never cross pre-token boundaries.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_OTHER, _LETTER, _NUMBER, _WHITE, _MARKER = range(5)
# Detecting a pre-token boundary takes fewer than this many characters of lookahead.
_SPLIT_LOOKAHEAD = 3

_CHUNK_SIZE = 1 << 21
_WINDOW_STEP = 128
_MAX_VECTORIZED_LENGTH = 32
_NO_MERGE_RANK = 1 << 29


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``merges`` holds (left, right, merged) token ids in priority order."""

    spellings: Mapping[int, bytes]
    byte_ids: Sequence[int]
    merges: Sequence[tuple[int, int, int]]
    specials: Mapping[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        for token in ids.keys() - special_tokens.keys():
            token_bytes[ids[token]] = token.translate(char_to_byte).encode("latin-1")
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            token_bytes, [ids[char] for char in alphabet], merges, special_tokens
        )

    @cached_property
    def lookahead(self) -> int:
        """The number of bytes that must follow a token before more input can no longer change it.

        Apply the merges in order to a text and to an extension of it. The two agree up to some
        boundary, initially the end of the text. Only a merge across that boundary moves it, back by
        the length of its left token. ``max_shift`` tracks how far the boundary can have moved,
        keyed by the token that follows it.
        """
        max_shift = dict.fromkeys(self.byte_ids, 0)
        for left, right, merged in self.merges:
            if left not in max_shift or right not in max_shift or merged in max_shift:
                raise ValueError("each merge must make a new token from earlier ones")
            shift = max_shift[right] + len(self.spellings[left])
            max_shift[left] = max_shift[merged] = max(max_shift[left], shift)
        return max(max_shift.values())


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), splitter.get("type")) == ("BPE", "ByteLevel")
        and splitter.get("use_regex", True)
        and not (config["normalizer"] or splitter["add_prefix_space"])
        and not any(model.get(option) for option in unsupported)
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added
        )
        and len(added) < len(_SURROGATE_RANGE)
        and not any(a["content"] in b["content"] for a, b in permutations(added, 2))
    )


def _byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a vocabulary file."""
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


@cache
def _character_classes() -> np.ndarray:
    """Return the class of every code point, using the Unicode version of ``tokenizers``."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    classes[_SURROGATE_RANGE] = _MARKER
    all_chars = (
        np.flatnonzero(classes == _OTHER).astype("<u4").tobytes().decode("utf-32-le")
    )
    for char_class, exclude in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_WHITE, r"\S+"),
    ):
        classes[code_points(Replace(Regex(exclude), "").normalize_str(all_chars))] = (
            char_class
        )
    return classes


class Merger:
    """Applies BPE merges to pre-tokens, lowest rank first and leftmost first on ties."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lookahead = vocabulary.lookahead
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        left, right, self._merged = (
            np.array(vocabulary.merges, np.int32).reshape(-1, 3).T
        )
        pairs = self._pairs(left, right)
        self._sorted_pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self._sorted_ranks = np.append(pairs.argsort(), _NO_MERGE_RANK).astype(np.int32)

    def stable(self, data: bytes) -> tuple[list[int], bytes]:
        """Return token ids that extending the pre-token cannot change, and the remaining bytes.

        Uses a sliding window slightly wider than the lookahead, so it runs in linear time.
        """
        ids = []
        offset = 0
        window = self._lookahead + _WINDOW_STEP
        while len(data) - offset > window:
            window_start = offset
            stable_end = offset + window - self._lookahead
            for token in self._merge(data[offset : offset + window]):
                end = offset + len(self._vocabulary.spellings[token])
                if end > stable_end:
                    break
                ids.append(token)
                offset = end
            if offset == window_start:
                window += _WINDOW_STEP
        return ids, data[offset:]

    def whole(self, data: bytes) -> list[int]:
        """Return the token ids of a complete pre-token."""
        ids, remaining = self.stable(data)
        return ids + self._merge(remaining)

    def in_bulk(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge short pre-tokens in a vectorized batch, yielding their indices and an id matrix.

        Each step applies one merge to every row. A row is added when the matrix has shrunk to its
        length, and is yielded once no merge applies.
        """
        max_length = lengths.max(initial=1)
        indices = np.zeros(0, np.intp)
        ids = ranks = np.zeros((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_ids = self._byte_ids[data[starts[new_indices, None] + np.arange(width)]]
            new_ranks = np.full_like(new_ids, _NO_MERGE_RANK)
            new_ranks[:, :-1] = self._ranks_of(new_ids[:, :-1], new_ids[:, 1:])
            indices, ids = np.append(indices, new_indices), np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, new_ranks])

            pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(pos)), pos]
            active = best_rank < _NO_MERGE_RANK
            yield indices[~active], ids[~active]

            keep_mask = active[:, None] & (np.arange(width) != pos[:, None])
            indices, pos, merged = (
                indices[active],
                pos[active],
                self._merged[best_rank[active]],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(pos), width - 1)
                for matrix in (ids, ranks)
            )
            ids[np.arange(len(pos)), pos] = merged
            for left in (pos - 1, pos):
                rows = np.flatnonzero((left >= 0) & (left < width - 2))
                left = left[rows]
                ranks[rows, left] = self._ranks_of(ids[rows, left], ids[rows, left + 1])

    @staticmethod
    def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = self._pairs(left, right)
        pos = self._sorted_pairs.searchsorted(pairs)
        return np.where(
            self._sorted_pairs[pos] == pairs, self._sorted_ranks[pos], _NO_MERGE_RANK
        )

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {merge[:2]: rank for rank, merge in enumerate(self._vocabulary.merges)}

    def _merge(self, data: bytes) -> list[int]:
        get_rank = self._rank_by_pair.get
        merges = self._vocabulary.merges
        ids = list(map(self._vocabulary.byte_ids.__getitem__, data))
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE_RANK)))
        while ranks and (rank := min(ranks)) != _NO_MERGE_RANK:
            pos = ranks.index(rank)
            del ids[pos + 1], ranks[pos]
            ids[pos] = merged = merges[rank][2]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged), _NO_MERGE_RANK)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged, ids[pos + 1]), _NO_MERGE_RANK)
        return ids


class Encoder:
    """Streaming encoder that emits each token id as soon as it is stable.

    Every text in the stream is terminated by ``END_OF_TEXT``, which encodes to ``END_ID``. The
    output does not depend on chunk boundaries. Special tokens in a text get their own ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._merger = Merger(vocabulary)
        self._classes = _character_classes()
        self._markers = dict(zip(vocabulary.specials, map(chr, _SURROGATE_RANGE[1:])))
        special_ids = {
            marker: vocabulary.specials[token]
            for token, marker in self._markers.items()
        }
        self._marker_ids = {
            _encode_utf8(c): [n]
            for c, n in {END_OF_TEXT: END_ID, **special_ids}.items()
        }
        self._unsettled = max(map(len, self._markers), default=0) + _SPLIT_LOOKAHEAD
        # Buffers: text with undecided boundaries, and the preceding partial pre-token's unstable bytes.
        self._held, self._open = "", b""

    @property
    def pending(self) -> int:
        """The number of buffered characters and bytes."""
        return len(self._held) + len(self._open)

    def feed(self, chunk: str) -> np.ndarray:
        """Consume the next chunk of the stream and return the token ids that became stable."""
        text = self._held + chunk
        for token, marker in self._markers.items():
            text = text.replace(token, marker)
        bounds = self._boundaries(text)
        stable_end = max(len(text) - self._unsettled, text.rfind(END_OF_TEXT) + 1)
        bounds = bounds[bounds <= stable_end]
        # Resuming well inside a single-class run is safe: the next split starts with the rest of it.
        complete_end = bounds[-1]
        resume = max(bounds[-1], stable_end - _SPLIT_LOOKAHEAD)

        ids = (
            self._close(text[:complete_end], bounds[1:-1])
            if complete_end
            else np.zeros(0, np.int32)
        )
        partial_ids, self._open = self._merger.stable(
            self._open + _encode_utf8(text[complete_end:resume])
        )
        self._held = text[resume:]
        return np.append(ids, np.array(partial_ids, np.int32))

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode complete texts and return one list of token ids per text."""
        stream = END_OF_TEXT.join([*texts, ""])
        chunks = (
            stream[i : i + _CHUNK_SIZE] for i in range(0, len(stream) + 1, _CHUNK_SIZE)
        )
        ids = np.concatenate(list(map(self.feed, chunks)))
        ends = np.flatnonzero(ids == END_ID)
        offsets = np.append(0, ends - np.arange(len(ends)))
        return pa.ListArray.from_arrays(offsets, ids[ids != END_ID])

    def _boundaries(self, text: str) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the end offset of the text."""
        codes = code_points(text)
        classes = self._classes[codes]
        is_start = np.ones(len(text) + 1, bool)
        is_start[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _MARKER)
        is_last_whitespace = (classes[:-1] == _WHITE) & (classes[1:] < _WHITE)
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (codes[:-1] == ord(" ")))
        for contraction in _CONTRACTION.finditer(text):
            if is_start[contraction.start()]:
                is_start[contraction.start() + 1], is_start[contraction.end()] = (
                    False,
                    True,
                )
        return np.flatnonzero(is_start)

    def _close(self, text: str, splits: np.ndarray) -> np.ndarray:
        """Encode complete pre-tokens, prepending the buffered bytes to the first one."""
        data = _encode_utf8(text)
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10)
        pieces = slice_bytes(
            self._open + data, np.append(0, byte_offsets[splits] + len(self._open))
        )
        self._open = b""
        distinct = pieces.dictionary_encode()
        return (
            self._merge_each(distinct.dictionary)
            .take(distinct.indices)
            .flatten()
            .to_numpy()
        )

    def _merge_each(self, pieces: pa.Array) -> pa.ListArray:
        offsets = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1)
        lengths = np.diff(offsets)
        is_marker = pc.is_in(pieces, pa.array(list(self._marker_ids), pieces.type))
        scalar_indices = np.flatnonzero(
            (lengths > _MAX_VECTORIZED_LENGTH) | is_marker.to_numpy(False)
        )
        lengths[scalar_indices] = 0

        scalar_pieces = pieces.take(scalar_indices).to_pylist()
        ids = [
            self._marker_ids.get(piece) or self._merger.whole(piece)
            for piece in scalar_pieces
        ]
        index_chunks = [scalar_indices]
        id_chunks = [pa.array(ids, pa.list_(pa.int32()))]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        for indices, matrix in self._merger.in_bulk(data, offsets, lengths):
            row_offsets = np.arange(len(indices) + 1) * matrix.shape[1]
            index_chunks.append(indices)
            id_chunks.append(pa.ListArray.from_arrays(row_offsets, matrix.ravel()))
        return pa.concat_arrays(id_chunks).take(np.concatenate(index_chunks).argsort())


def _encode_utf8(text: str) -> bytes:
    return text.encode(errors="surrogatepass")


class Decoder:
    """Streaming decoder that buffers at most three bytes of an incomplete UTF-8 character.

    Invalid byte sequences become U+FFFD. Unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._unknown = max(vocabulary.spellings) + 1
        self._spellings = pa.array(
            [
                vocabulary.spellings.get(token_id, b"")
                for token_id in range(self._unknown + 1)
            ]
        )
        self._open = b""

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Consume the next token ids and return the characters that they complete."""
        token_bytes = self._spellings.take(
            np.minimum(ids.astype(np.uint32), self._unknown)
        )
        data = self._open + token_bytes.buffers()[2][: token_bytes.total_values_length]
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self._open = data[consumed:]
        return text

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids."""
        starts = range(0, len(ids), _CHUNK_SIZE)
        return "".join(
            self.feed(ids[i : i + _CHUNK_SIZE], last=i == starts[-1]) for i in starts
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "token_ids"
) -> DataFrame:
    """Add an array column of token ids for texts of any length. It is empty for null or empty text.

    All rows are preserved, including duplicates, and only the ``into`` column changes.
    """
    prepare_workers(docs.sparkSession)
    encoder = Encoder(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        return encoder.encode(decoded(texts))

    return docs.withColumn(into, arrow_udf(encode, "array<int>")(text_bytes(text)))


def decode_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    into: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from each array of token ids, including special tokens.

    A null or empty array decodes to an empty string, and null or unknown ids are skipped.
    All rows are preserved, including duplicates, and only the ``into`` column changes.
    """
    prepare_workers(docs.sparkSession)
    decoder = Decoder(vocabulary)

    def decode(batch: pa.Array) -> pa.Array:
        filled = pa.ListArray.from_arrays(batch.offsets, batch.values.fill_null(END_ID))
        return pa.array(
            [decoder.decode(row.values.to_numpy()) for row in filled], pa.string()
        )

    sequences = coalesce(column(ids), array().cast("array<int>"))
    return docs.withColumn(into, arrow_udf(decode, "string")(sequences))


def round_trip_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    into: str = "tokens",
    packed: bool = False,
) -> DataFrame:
    """Add a struct column with each text's token ``ids`` and the text ``decoded`` from them.

    Equivalent to ``encode_texts`` then ``decode_tokens``, but with one Python process per task
    instead of two. With ``packed``, the ids are binary little-endian uint32, as in token files.
    """
    prepare_workers(docs.sparkSession)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(decoded(texts))
        sequences = [row.values.to_numpy() for row in ids]
        if packed:
            ids = pa.array(
                [seq.astype("<u4").tobytes() for seq in sequences], pa.binary()
            )
        decoded_texts = pa.array(map(decoder.decode, sequences), pa.string())
        return pa.StructArray.from_arrays([ids, decoded_texts], ["ids", "decoded"])

    return_type = f"ids {'binary' if packed else 'array<int>'}, decoded string"
    return docs.withColumn(into, arrow_udf(round_trip, return_type)(text_bytes(text)))
