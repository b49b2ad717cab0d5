"""Token counting without encoding the full corpus.

Tokens never cross pre-token boundaries, and a corpus has far fewer distinct pre-tokens than words,
so each distinct pre-token is tokenized once. A text's token count is the sum of frequency times
piece count over its pre-tokens, so no text is ever converted to token IDs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, floor, inline, length, log2
from sentencepiece import SentencePieceProcessor

from cupel.functions.columns import column
from cupel.llm.tasks import slice_bytes, decoded, prepare_workers, text_bytes
from cupel.sources.workspace import Workspace

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_LONGEST_COMMON_BYTES = 32
_BATCHES_AT_ONCE = 8


class PieceCounter:
    """Token counter for a SentencePiece model with a dummy prefix, byte fallback and no normalisation.

    Texts are split into pre-tokens between any two bytes that are never adjacent within a piece.
    This separates words, punctuation and digits exactly as far as the vocabulary allows.
    """

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        probe_text = " A\t \N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT}\n "
        if processor.normalize(probe_text) != f" {probe_text}".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError(
                "the model must add a leading space and normalise nothing else"
            )

        self._apart = np.ones((256, 256), bool)
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        for piece_id in range(processor.get_piece_size()):
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks):
                piece = list(
                    processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
                )
                self._apart[piece[:-1], piece[1:]] = False
        if not processor.is_byte(processor.encode("\0")[-1]):
            raise ValueError("the model must spell unknown characters as bytes")
        # UTF-8 continuation bytes never start a pre-token.
        self._apart[:, 0x80:0xC0] = False

    @classmethod
    def load(cls, path: str) -> PieceCounter:
        """Load a SentencePiece ``.model`` file."""
        return cls(Path(path).read_bytes())

    def split(self, texts: Iterable[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pre-tokens and return them with the index of each one's source text."""
        prefixed = [
            f" {text.replace(_SPACE_MARK, ' ')}".encode() if text else b""
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, prefixed)])
        joined = b"".join(prefixed)
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        text_indices = np.arange(len(prefixed)).repeat(
            np.diff(starts.searchsorted(offsets))
        )
        return slice_bytes(joined, starts).cast(pa.binary()), text_indices

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of pieces in each pre-token.

        A NUL prefix, which appears in no piece, separates the pre-token from the leading space that
        the model adds.
        """
        prefixed = [b"\0", *(b"\0" + pre_token for pre_token in pre_tokens.to_pylist())]
        prefix_count, *counts = map(
            len, self._processor.encode(prefixed, num_threads=1)
        )
        return pa.array(np.array(counts, np.int32) - prefix_count)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


def pre_token_table(
    docs: DataFrame, counter: PieceCounter, text: str = "text"
) -> DataFrame:
    """Return each distinct ``pre_token`` with its frequency (``uses``) and piece count (``pieces``)."""
    prepare_workers(docs.sparkSession)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            counter.split(decoded(batch["text"]))[0].value_counts() for batch in batches
        )
        for chunk in batched(batch_counts, _BATCHES_AT_ONCE):
            counts = pa.Table.from_struct_array(pa.concat_arrays(chunk))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from totals.rename_columns(["pre_token", "uses"]).to_batches(1 << 16)

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return counter.count(pre_tokens)

    return (
        docs.select(text_bytes(text).alias("text"))
        .mapInArrow(count_pre_tokens, "pre_token binary, uses bigint")
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("pieces", arrow_udf(count_pieces, "int")("pre_token"))
    )


def count_tokens(
    workspace: Workspace,
    docs: DataFrame,
    counter: PieceCounter,
    key: str = "doc_id",
    text: str = "text",
    max_common: int = 1_000_000,
) -> DataFrame:
    """Return each row's key, ``n_bytes`` in UTF-8, and ``n_tokens`` excluding BOS and EOS tokens.

    The join to the pre-token table is split to avoid skew. Up to ``max_common`` short, frequent
    pre-tokens are broadcast and joined map-side, so hot keys never reach a shuffle. The rest use a
    shuffle join. The split does not affect the counts.

    Null and empty texts count as 0. Rows with null or duplicate keys each get their own text's
    count. An empty input returns no rows, and other columns are ignored.
    """
    pre_token_stats = workspace.materialize(pre_token_table(docs, counter, text))
    common_broadcast = workspace.spark.sparkContext.broadcast(
        _most_frequent_pre_tokens(pre_token_stats, max_common)
    )

    def join_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _count_common_tokens(batch, counter, common_broadcast.value)

    texts = docs.select(
        column(key).alias("id"), text_bytes(text).alias("text")
    ).selectExpr(
        "id", "xxhash64(text) AS digest", "bigint(length(text)) AS n_bytes", "text"
    )
    passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
    counts_ddl = (
        "tokens bigint, rare array<struct<pre_token: binary, frequency: bigint>>"
    )
    partial_counts = workspace.materialize(
        texts.mapInArrow(join_common, f"{passthrough_ddl}, {counts_ddl}")
    )
    common_broadcast.destroy()

    rare_counts = (
        partial_counts.select("id", "digest", inline("rare"))
        .join(pre_token_stats, "pre_token")
        .selectExpr("id", "digest", "frequency * pieces AS tokens")
    )
    return (
        partial_counts.drop("rare")
        .unionByName(rare_counts, allowMissingColumns=True)
        .groupBy("id", "digest")
        .agg(F.count("n_bytes"), F.max("n_bytes"), F.sum("tokens"))
        .toDF("id", "digest", "repeats", "n_bytes", "tokens")
        .withColumn("repeat", expr("explode(sequence(1, repeats))"))
        .select(col("id").alias(key), "n_bytes", expr("tokens div repeats AS n_tokens"))
    )


def _count_common_tokens(
    batch: pa.RecordBatch, counter: PieceCounter, common: pa.Table
) -> pa.RecordBatch:
    """Replace each text with its common pre-tokens' token count and its rare pre-tokens' frequencies."""
    pre_tokens, text_indices = counter.split(decoded(batch["text"]))
    encoded = pre_tokens.dictionary_encode()
    pairs, frequency = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    row_indices, dict_indices = np.divmod(pairs, 1 << 32)

    matched = common.filter(pc.is_in(common["pre_token"], encoded.dictionary))
    piece_lookup = matched["pieces"].take(
        pc.index_in(encoded.dictionary, matched["pre_token"])
    )
    piece_counts = piece_lookup.fill_null(0).to_numpy()[dict_indices]
    token_counts = np.bincount(
        row_indices, frequency * piece_counts, len(batch)
    ).astype(np.int64)
    rare = np.flatnonzero(piece_counts == 0)
    rare_entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(dict_indices[rare]), frequency[rare]],
        ["pre_token", "frequency"],
    )
    rare_by_row = pa.ListArray.from_arrays(
        row_indices[rare].searchsorted(np.arange(len(batch) + 1)), rare_entries
    )
    result = batch.drop_columns("text").append_column("tokens", pa.array(token_counts))
    return result.append_column("rare", rare_by_row)


def _most_frequent_pre_tokens(pre_token_stats: DataFrame, limit: int) -> pa.Table:
    """Return the piece counts of at most ``limit`` of the most frequent short pre-tokens.

    The cutoff comes from a log-frequency histogram with a few hundred buckets, so tasks send only
    the selected rows to the driver.
    """
    short_pre_tokens = pre_token_stats.filter(
        length("pre_token") <= _LONGEST_COMMON_BYTES
    )
    bucketed = short_pre_tokens.withColumn("level", floor(8 * log2("uses")))
    cutoff = -1
    for level, count in sorted(
        bucketed.groupBy("level").count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            cutoff = level
            break
    return (
        bucketed.filter(col("level") > cutoff).select("pre_token", "pieces").toArrow()
    )
