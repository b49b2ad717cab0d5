"""Near-duplicate detection for embeddings using product quantization and exact cosine reranking.

Identical vectors are deduplicated first. Each distinct vector is a member of one inverted list (its
``home``) and a query in every list it must probe. Nearby lists are grouped into a shard (the
``shelf`` column), and a vector is sent to a shard once however many of its lists it probes. Each
shard's queries and members are split into tiles of bounded size, so that even a large cluster of
near-duplicates is distributed over many tasks. A tile emits one row per linked vector with its
link count, never the individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    isnull,
    lit,
    lpad,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.functions.columns import column
from cupel.llm.components import factorize, union_sets, with_components
from cupel.llm.quantizer import SUBSPACE_WIDTH, Quantizer
from cupel.llm.tasks import prepare_workers
from cupel.operators.skew import adaptive_join
from cupel.session import get_shuffle_partitions
from cupel.sources.workspace import Workspace

_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class CosineLinker:
    """Links vectors of the same label and dimension with cosine similarity >= ``min_cosine``.

    The other fields affect only performance, never the result. The index is fitted on a sample of
    at most ``sample_values`` vector elements in total. It has one inverted list per ``list_rows``
    vectors of the largest label, up to ``max_lists``. A tile holds about ``tile_rows`` members and
    four times as many queries.
    """

    min_cosine: float = 0.98
    sample_values: int = 8_000_000
    list_rows: int = 256
    max_lists: int = 16_384
    tile_rows: int = 4096

    def __post_init__(self):
        if not -1 <= self.min_cosine <= 1:
            raise ValueError("a cosine lies between -1 and 1")

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors whose cosine similarity is ``min_cosine``."""
        return math.sqrt(2 - 2 * self.min_cosine)

    def groups(
        self,
        workspace: Workspace,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        label: str | None = "label",
    ) -> DataFrame:
        """Return each row's key, its ``n_links`` to other rows, and its ``component_id``.

        ``component_id`` is the minimum key in the connected component. A row has no links if its
        label is null, or if its vector is null, empty, zero, or has a null, infinite or NaN
        element. Duplicate rows link to each other. A row with a null key is linked too, but never
        supplies the component id. Without ``label``, all vectors of equal dimension are compared.
        """
        prepare_workers(workspace.spark)
        prepared_df = _prepare_vectors(vectors, key, vector, label)
        valid_df = prepared_df.filter("scope IS NOT NULL")
        quantizer = self._fit(valid_df)
        index = workspace.materialize(self._indexed(valid_df, quantizer))

        def compare(tile: pa.Table) -> pa.Table:
            return self._compare(tile, quantizer)

        tile_keys = ["scope", "shelf", "member_block", "query_block"]
        tiles = self._tiles(index).repartition(
            get_shuffle_partitions(workspace.spark), *tile_keys
        )
        matches = workspace.materialize(
            tiles.groupBy(tile_keys).applyInArrow(
                compare, "node string, parent string, n_links bigint"
            )
        )
        degrees = (
            index.filter("copies > 1")
            .selectExpr("node", "copies - 1 AS n_links")
            .unionByName(matches.drop("parent"))
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        row_nodes = workspace.materialize(prepared_df.select("id", "node"))
        grouped = with_components(
            workspace, row_nodes, matches.select("node", "parent").distinct(), degrees
        )
        workspace.release(index, matches)
        n_links = zeroifnull("n_links").alias("n_links")
        return grouped.select(col("id").alias(key), n_links, "component_id")

    def _fit(self, valid_df: DataFrame) -> Quantizer:
        scope_stats = valid_df.groupBy("scope").agg(
            count("*").alias("rows"), F.max(size("vector")).alias("length")
        )
        total_rows, max_scope_rows, dim = scope_stats.selectExpr(
            "sum(rows)", "max(rows)", "max_by(length, rows)"
        ).first()
        if not total_rows:
            return Quantizer.fit(np.zeros((1, SUBSPACE_WIDTH)), lists=1)
        num_lists = min(math.ceil(max_scope_rows / self.list_rows), self.max_lists)
        sample_size = max(
            min(Quantizer.points_needed(num_lists), self.sample_values // dim), 1
        )
        sample_table = (
            valid_df.filter(size("vector") == dim)
            .sample(min(sample_size / total_rows, 1.0), seed=1)
            .select("node", "vector")
            .orderBy("node")
            .limit(sample_size)
            .toArrow()
        )
        width = math.ceil(dim / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
        unique_indices = np.unique(sample_table["node"].to_numpy(), return_index=True)[
            1
        ]
        sample = _to_unit_vectors(
            sample_table["vector"].take(unique_indices).combine_chunks(), width
        )
        return Quantizer.fit(sample if len(sample) else np.zeros((1, width)), num_lists)

    def _indexed(self, valid_df: DataFrame, quantizer: Quantizer) -> DataFrame:
        shard_by_list = quantizer.shelves(max(self.tile_rows // self.list_rows, 1))

        def encode(vectors: pa.Array) -> pa.Array:
            points = _to_unit_vectors(vectors, quantizer.width)
            list_ids, codes, errors = quantizer.encode(points)
            probes = quantizer.probes(points, list_ids, self.radius)
            fields = {
                "home": pa.array(list_ids),
                "probes": pa.array(probes, pa.list_(pa.int32())),
                "home_shelf": pa.array(shard_by_list[list_ids]),
                "shelves": pa.array(
                    [shard_by_list[probed_lists] for probed_lists in probes]
                ),
                "codes": pa.array([code.tobytes() for code in codes]),
                "error": pa.array(errors),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        routing_schema = (
            "home bigint, probes array<int>, home_shelf bigint, shelves array<bigint>"
        )
        encode_udf = arrow_udf(encode, f"{routing_schema}, codes binary, error double")
        return (
            valid_df.groupBy("scope", "node")
            .agg(count("*").alias("copies"), first("vector").alias("vector"))
            .withColumn("entry", encode_udf("vector"))
            .select("scope", "node", "copies", "vector", "entry.*")
            .withColumn("shelves", array_distinct("shelves"))
        )

    def _tiles(self, index: DataFrame) -> DataFrame:
        """Replicate each shard's rows so that every member-query pair is in exactly one tile."""
        exploded_df = index.withColumn("shelf", explode("shelves"))
        block_counts = (
            exploded_df.groupBy("scope", "shelf")
            .agg(
                expr("count_if(shelf = home_shelf) AS members"),
                expr("count(*) AS queries"),
            )
            .filter("members > 0 AND queries > 1")
            .selectExpr(
                "scope",
                "shelf",
                f"int(ceil(members / {self.tile_rows})) AS member_blocks",
                f"int(ceil(queries / {4 * self.tile_rows})) AS query_blocks",
            )
        )
        member_bucket, query_bucket = (
            f"pmod(hash(node), {role}_blocks)" for role in ("member", "query")
        )
        # A vector is a query in one row of the tile grid and, in its own list's shard, a member in
        # one column. Where the two intersect, a single copy serves as both query and member.
        tile_coords = f"""inline(array_union(
            transform(sequence(0, member_blocks - 1),
                n -> struct(n AS member_block, {query_bucket} AS query_block)),
            transform(if(shelf = home_shelf, sequence(0, query_blocks - 1), array()),
                n -> struct({member_bucket} AS member_block, n AS query_block))))"""
        return (
            adaptive_join(exploded_df, block_counts, ["scope", "shelf"], "inner")
            .selectExpr("*", tile_coords)
            .withColumn(
                "member", expr(f"shelf = home_shelf AND member_block = {member_bucket}")
            )
            .withColumn("query", expr(f"query_block = {query_bucket}"))
            .withColumn("codes", when(col("member"), col("codes")))
            .drop("member_blocks", "query_blocks", "home_shelf", "shelves")
        )

    def _compare(self, tile: pa.Table, quantizer: Quantizer) -> pa.Table:
        """Return the link count and minimum reachable node of each vector linked in this tile."""
        nodes, node_indices = factorize(tile["node"].combine_chunks())
        (batch,) = (
            tile.append_column("place", [node_indices]).combine_chunks().to_batches()
        )
        members = batch.filter(batch["member"])
        queries = batch.filter(batch["query"])
        list_ids, (probed_lists, probe_rows) = members[
            "home"
        ].to_numpy(), _flatten_probes(queries)

        roots = np.arange(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        copy_counts = batch["copies"].to_numpy()[node_indices.argsort()]
        for list_id in np.unique(list_ids):
            list_queries = queries.take(probe_rows[probed_lists == list_id])
            list_members = members.filter(list_ids == list_id)
            for left, right, linked in self._search_list(
                list_queries, list_members, quantizer
            ):
                degrees[left] += linked @ copy_counts[right]
                degrees[right] += copy_counts[left] @ linked
                query_idx, member_idx = np.nonzero(linked)
                union_sets(roots, left[query_idx], right[member_idx])
        result = pa.table(
            {"node": nodes, "parent": nodes.take(roots), "n_links": degrees}
        )
        return result.filter(degrees > 0)

    def _search_list(
        self, queries: pa.RecordBatch, members: pa.RecordBatch, quantizer: Quantizer
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search one inverted list, yielding query and member node indices and their link mask."""
        codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8)
        quantized = codes.reshape(len(members), -1), members["error"].to_numpy()
        list_id, (probed_lists, probe_rows) = members["home"][
            0
        ].as_py(), _flatten_probes(members)
        right = members["place"].to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            left = batch["place"].to_numpy()
            points = _to_unit_vectors(batch["vector"], quantizer.width)
            candidates = quantizer.candidates(points, list_id, *quantized, self.radius)
            # Vectors that probe each other's lists are paired twice. Keep the lower index's query.
            query_idx, probe_idx = np.nonzero(
                batch["home"].to_numpy()[:, None] == probed_lists
            )
            candidates[query_idx, probe_rows[probe_idx]] &= (
                left[query_idx] < right[probe_rows[probe_idx]]
            )
            if candidates.any():
                row_mask = candidates.any(axis=1)
                col_mask = candidates.any(axis=0)
                cosines = _cosine_similarities(
                    batch["vector"].filter(row_mask), members["vector"].filter(col_mask)
                )
                linked = candidates[np.ix_(row_mask, col_mask)] & (
                    cosines >= self.min_cosine
                )
                yield left[row_mask], right[col_mask], linked


def _flatten_probes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ``probes`` column into list ids and the row index that each came from."""
    return (
        batch["probes"].flatten().to_numpy(),
        pc.list_parent_indices(batch["probes"]).to_numpy(),
    )


def _prepare_vectors(
    vectors: DataFrame, key: str, vector: str, label: str | None
) -> DataFrame:
    """Return each row's ``id``, ``vector``, comparison ``scope`` and ``node``.

    Identical vectors in a scope share a node, a 128-bit hash. A row with a null scope is isolated.
    """
    values = column(vector)
    label_str = column(label).cast("string") if label else lit("")
    is_finite = forall(values, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists(values, lambda x: x != 0)
    scope = when(is_valid, concat(size(values).cast("string"), lit(" "), label_str))
    hashes = (
        lpad(F.hex(xxhash64(lit(salt), "scope", "vector")), 16, "0") for salt in (1, 2)
    )
    isolated_node = concat_ws(" ", lit("alone"), col("id").cast("string"))
    return vectors.select(
        column(key).alias("id"), values.alias("vector"), scope.alias("scope")
    ).withColumn(
        "node", when(isnull("scope"), isolated_node).otherwise(concat(*hashes))
    )


def _scale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaled by powers of two so squares can't overflow."""
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    a, b = _scale_vectors(left), _scale_vectors(right)
    return a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize vectors, then pad or truncate to ``width``, which never increases distances."""
    points = np.zeros((len(vectors), width))
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = _scale_vectors(vectors.take(rows))
        points[rows, :dim] = matrix[:, :width] / np.linalg.norm(
            matrix, axis=1, keepdims=True
        )
    return points
