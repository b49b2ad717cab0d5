"""Entity resolution: cluster ids that are transitively linked by shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from cupel.operators.skew import skew_join
from cupel.sources.workspace import Workspace


def drop_placeholder_values(
    df: DataFrame, value_col: str, user_col: str, max_users: int
) -> DataFrame:
    """Drop values shared by more than ``max_users`` users, since they are not identifying.

    ``df`` must have one row per value and user. Only ``max_users + 1`` rows are needed to tell that
    a value exceeds the limit. Spark applies that cap before the shuffle, so a placeholder's rows
    are never all sent to one partition.
    """
    value_window = Window.partitionBy(value_col)
    return (
        df.withColumn("_place", row_number().over(value_window.orderBy(user_col)))
        .filter(col("_place") <= max_users + 1)
        .withColumn("_users", count("*").over(value_window))
        .filter(col("_users") <= max_users)
        .drop("_place", "_users")
    )


def cluster_by_shared_values(
    workspace: Workspace, df: DataFrame, max_users: int
) -> DataFrame:
    """Assign each id a ``cluster_id`` and ``cluster_size`` from rows of ``id`` and ``value``.

    Ids that share a value are linked, unless the value is null, empty or a placeholder. The
    ``cluster_id`` is the smallest id in the cluster.
    """
    id_values = df.filter("id IS NOT NULL")
    linkable = drop_placeholder_values(
        id_values.filter("value <> ''").distinct(), "value", "id", max_users
    )
    # Linking each id to the smallest id with the same value gives the same components as all pairs.
    edges = linkable.selectExpr(
        "id AS node", "min(id) OVER (PARTITION BY value) AS parent"
    )
    members = connected_components(workspace, edges)

    sizes = members.groupBy("parent").agg((count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", col("parent"))
    clustered = skew_join(members, sizes, ["parent"]).unionByName(roots)
    return (
        id_values.select("id")
        .distinct()
        .join(clustered, col("id") == col("node"), "left")
        .selectExpr(
            "id",
            "coalesce(parent, id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges from ``node`` to ``parent``.

    The root nodes themselves get no row. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until the graph is a star
    forest. Each iteration roughly halves every path and never increases the number of edges.
    """
    oriented_edges = edges.filter("node <> parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    edges = workspace.materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        # Materialize so this shares no shuffle with the join, letting Spark split skewed partitions.
        previous_edges = edges
        min_parents = workspace.materialize(_min_parents(edges))
        edges = workspace.materialize(
            _small_star(_large_star(edges, min_parents), like=edges)
        )
        workspace.release(previous_edges, min_parents)
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if it has one."""
    grandparents = min_parents.withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, ["parent"], shuffled=True)
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    joined = skew_join(edges, _min_parents(edges), ["node"], like=like, shuffled=True)
    new_edges = joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, has_child)"
    )
    violates_star = F.sum("parents") + F.max("has_child") > 1
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
