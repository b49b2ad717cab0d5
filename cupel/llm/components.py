"""Connected component labeling for near-duplicate graphs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cupel.llm.tasks import prepare_workers
from cupel.operators.linking import connected_components
from cupel.operators.skew import skew_join, force_shuffle_join
from cupel.sources.workspace import Workspace

_BATCHES_IN_MEMORY = 32


def factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    distinct = values.unique().sort()
    return distinct, pc.index_in(values, distinct).to_numpy()


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each index to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of a partition to at most one edge per node, preserving connectivity."""
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        endpoints = [batch[side] for side in ("node", "parent") for batch in chunk]
        nodes, node_indices = factorize(pa.concat_arrays(endpoints))
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "parent": nodes.take(roots)})


def with_components(
    workspace: Workspace,
    df: DataFrame,
    edges: DataFrame,
    node_attrs: DataFrame | None = None,
) -> DataFrame:
    """Add each row's connected component: its ``root`` node and minimum id, ``component_id``.

    ``df`` has an ``id`` and a ``node``, which exact duplicates share. ``edges`` connects a ``node``
    to a ``parent``. The columns of ``node_attrs`` (at most one row per node) are added too.
    Duplicates are collapsed before any shuffle, and skew joins split large components. Nodes,
    edges and components can be as numerous as the input rows, so they are never broadcast.
    """
    prepare_workers(workspace.spark)
    edges = edges.select("node", "parent")
    members = connected_components(
        workspace, edges.mapInArrow(_contract_edges, edges.schema.toNullable())
    )
    nodes = df.groupBy("node").agg(F.min("id").alias("least"))
    nodes = nodes.join(force_shuffle_join(members), "node", "left")
    if node_attrs is not None:
        nodes = nodes.join(force_shuffle_join(node_attrs), "node", "left")
    nodes = workspace.materialize(
        nodes.withColumn("root", coalesce("parent", "node")).drop("parent")
    )
    workspace.release(members)
    # Materialize so the aggregation shares no shuffle with the join and Spark can split skewed keys.
    components = workspace.materialize(
        nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    labeled_nodes = skew_join(nodes.drop("least"), components, ["root"], shuffled=True)
    return skew_join(df, labeled_nodes, ["node"], shuffled=True)
