"""Near-duplicate text detection by Hamming distance between SimHash fingerprints.

Each fingerprint is split into segments, whose popcounts are the coordinates of a point on a grid.
Flipping a bit moves the point one step, so the Manhattan distance between two points is a lower
bound on the Hamming distance. A range join on the grid therefore finds every close pair, and an
exact Hamming distance check removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cupel.functions.columns import quote_identifiers, column, unique_column_name
from cupel.llm.components import with_components
from cupel.llm.tasks import map_texts, text_bytes
from cupel.session import get_shuffle_partitions
from cupel.sources.workspace import Workspace

_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 60_000

# At distance 2, three blocks cover 38 bits, so chance collisions are rare even among a billion texts.
_SHARED_BLOCKS = 3


def shingle_hashes(text: str, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each ``shingle_size``-word shingle, or of all words if there are fewer.

    Words are split on ASCII whitespace and joined with a single space. Only A to Z are lowercased.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


@dataclass(frozen=True)
class SimHash:
    """Matches texts whose fingerprints are within a Hamming distance of ``max_distance``.

    ``segments`` affects only performance, never the matches. Fewer segments mean fewer neighbouring
    cells to probe but more false positives per cell. With 32, there is less than one false positive
    per text for up to tens of billions of texts.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32

    def __post_init__(self):
        if (
            self.segments not in (4, 8, 16, 32)
            or self.max_distance < 0
            or self.shingle_words < 1
        ):
            raise ValueError(f"{self} needs 4, 8, 16 or 32 segments and positive sizes")

    def fingerprint(self, text: str) -> int:
        """Return the bitwise majority of the shingle hashes as a signed integer, or 0 if no words."""
        hashes = shingle_hashes(text, self.shingle_words)
        votes = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])

    def groups(
        self,
        workspace: Workspace,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return each row's key, ``fingerprint`` and ``component_id``.

        ``component_id`` is the smallest key in the row's connected component. Null and empty texts
        have fingerprint 0 and match like any other. Duplicate rows are preserved. Rows with a null
        key are matched too, but never supply the component ID.
        """
        return self._grouped(workspace, docs, key, text).select(
            col("id").alias(key), col("node").alias("fingerprint"), "component_id"
        )

    def deduplicate(
        self,
        workspace: Workspace,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Keep only the row with the smallest key in each component, with all its columns.

        Null keys sort last. Ties are broken by the row's values, so the result is deterministic.
        """
        identity_col = unique_column_name(docs, "_identity")
        rank_col = unique_column_name(docs, "_place")
        min_key_rows = self._grouped(workspace, docs, key, text).filter(
            "id <=> component_id"
        )
        representatives = min_key_rows.groupBy("root").agg(
            F.min("identity").alias(identity_col)
        )

        tiebreaker = struct(*quote_identifiers(docs.drop(text).columns)).cast("string")
        return (
            docs.withColumn(identity_col, _identity(key, text))
            .withColumn(
                rank_col,
                row_number().over(Window.partitionBy(identity_col).orderBy(tiebreaker)),
            )
            .filter(col(rank_col) == 1)
            .join(representatives, identity_col, "semi")
            .select(quote_identifiers(docs.columns))
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return an edge from each ``node`` to every smaller one (``parent``) within ``max_distance``.

        Two points are in range if and only if they share a cell after each is expanded by half the
        distance, which turns the range join into an equi-join on cells. A sort-merge join is forced:
        Spark estimates one cell per point rather than dozens, and would broadcast gigabytes.
        """
        points = (
            self._without_loners(fingerprints.select("node").distinct())
            .repartition(
                get_shuffle_partitions(fingerprints.sparkSession), xxhash64("node")
            )
            .withColumn("cell", self._point("node"))
        )
        half_distance = self.max_distance // 2
        left_cells = self._walk(points, self.max_distance - half_distance)
        right_cells = self._walk(points, half_distance).toDF("parent", "cell")
        # Fingerprints at the same point match in every neighbouring cell; keep only their own cell.
        origin_cell = self._point("node")
        return (
            left_cells.join(right_cells.hint("merge"), "cell")
            .filter(
                f"node > parent AND bit_count(node ^ parent) <= {self.max_distance}"
            )
            .filter(
                (origin_cell != self._point("parent")) | (origin_cell == col("cell"))
            )
            .select("node", "parent")
            .distinct()
        )

    def _grouped(
        self, workspace: Workspace, docs: DataFrame, key: str, text: str
    ) -> DataFrame:
        texts = docs.select(column(key), _identity(key, text), column(text))
        renamed = texts.toDF("id", "identity", "text")
        fingerprinted = map_texts(renamed, "text", "node", self.fingerprint, "bigint")
        nodes = workspace.materialize(fingerprinted.drop("text"))
        return with_components(workspace, nodes, self.links(nodes))

    def _without_loners(self, nodes: DataFrame) -> DataFrame:
        """Prune distinct fingerprints that cannot match any other, to avoid expanding them to cells.

        The bits are split into ``max_distance + _SHARED_BLOCKS`` blocks. By the pigeonhole principle,
        a matching pair agrees on at least ``_SHARED_BLOCKS`` whole blocks, so no match is lost.
        """
        n_blocks = self.max_distance + _SHARED_BLOCKS
        block_masks = [
            sum(1 << bit for bit in range(start, _BITS, n_blocks))
            for start in range(n_blocks)
        ]
        key_masks = np.array(
            [*map(sum, combinations(block_masks, _SHARED_BLOCKS))], np.uint64
        )
        blocking_keys = [
            col("node").bitwiseAND(mask) for mask in key_masks.view(np.int64).tolist()
        ]
        return (
            nodes.withColumn("part", explode(array(*blocking_keys)))
            .withColumn("sharers", count("*").over(Window.partitionBy("part")))
            .filter("sharers > 1")
            .select("node")
            .distinct()
        )

    def _point(self, fingerprint_col: str) -> Column:
        """Map a fingerprint to its grid point by replacing each segment with its popcount."""
        width = _BITS // self.segments
        popcount_exprs = (
            f"shiftleft(bigint(bit_count(shiftright({fingerprint_col}, {offset}) & {2**width - 1})), {offset})"
            for offset in range(0, _BITS, width)
        )
        return expr(" | ".join(popcount_exprs))

    def _walk(self, points: DataFrame, radius: int) -> DataFrame:
        """Expand each point to one row per cell within a Manhattan distance of ``radius``."""
        width = _BITS // self.segments
        moves = [
            (0, 0),
            *(
                (offset, delta)
                for offset in range(0, _BITS, width)
                for delta in (-1, 1)
            ),
        ]
        moves_sql = ", ".join(
            f"struct({offset} AS axis, {delta}L AS step)" for offset, delta in moves
        )
        for iteration in range(radius):
            points = (
                points.selectExpr("node", "cell", f"inline(array({moves_sql}))")
                .withColumn("bits", expr(f"shiftright(cell, axis) & {2**width - 1}"))
                .filter(f"bits + step BETWEEN 0 AND {width}")
                .selectExpr(
                    "node", "cell ^ shiftleft(bits ^ (bits + step), axis) AS cell"
                )
            )
            points = points.distinct() if iteration else points
        return points


def _identity(key: str, text: str) -> Column:
    """Build a surrogate key that distinguishes rows even if their keys are null or duplicated.

    It is a string because a join would cast a struct and so shuffle the documents a second time.
    """
    parts = (xxhash64(text_bytes(text)), column(key))
    return concat_ws(" ", *(part.cast("string") for part in parts))
