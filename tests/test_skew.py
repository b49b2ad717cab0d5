"""Tests that skew handling matches plain joins and windows while splitting hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, length, rank, spark_partition_id

from cupel.operators.ranking import sorted_with_rank
from cupel.operators.skew import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    skew_join,
    sample_sorted_rows,
    bloom_prefilter,
)
from cupel.operators.timeline import (
    Timeline,
    following,
    max_before,
    previous,
    sum_before,
)
from cupel.session import temporary_conf
from tests.support import row_multiset

NUM_ROWS = 6_000


def create_skewed_df(spark):
    """Create rows where 50% share a hot key and 25% have a null key. ``at`` is unique, with one null."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 400) END AS key",
        "nullif(id * 7919 % 10007, 0) AS at",
        "if(id % 97 < 3, id % 50, NULL) AS rare",
        "id",
    )


def get_max_partition_fraction(df) -> float:
    with temporary_conf(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(count["counts"].as_py() for count in partition_ids.value_counts()) / len(
        partition_ids
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_join_matches_plain_join(either, how):
    df = create_skewed_df(either)
    values_sql = "('hot', 1), ('5', 2), ('absent', 3), (NULL, 4)"
    lookup_df = either.sql(f"FROM VALUES {values_sql} AS t(key, found)")
    assert row_multiset(skew_join(df, lookup_df, ["key"], how)) == row_multiset(
        df.join(lookup_df, "key", how)
    )


def test_skew_join_splits_hot_key_across_partitions(strained):
    keys_df = create_skewed_df(strained).select("key")
    lookup_df = keys_df.distinct().withColumn("n", length("key"))
    assert get_max_partition_fraction(skew_join(keys_df, lookup_df, ["key"])) < 0.3


def test_skew_join_splits_hot_key_when_input_is_partitioned_by_key(strained):
    partitioned_df = create_skewed_df(strained).repartition("key")
    lookup_df = partitioned_df.select("key").distinct().withColumn("n", length("key"))
    assert (
        get_max_partition_fraction(skew_join(partitioned_df, lookup_df, ["key"])) < 0.3
    )


def test_skew_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(create_skewed_df(spark), create_skewed_df(spark), ["key"], "full")


def test_timeline_matches_plain_windows(either):
    df = create_skewed_df(either)
    sparse_col = col("rare")
    result_df = Timeline(df, ["key"], ["at"]).walk(
        df,
        a=previous(sparse_col),
        b=following(col("id")),
        c=max_before(sparse_col),
        d=sum_before(sparse_col),
    )
    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "a": last(sparse_col, ignorenulls=True).over(preceding_window),
        "b": lead("id").over(window),
        "c": F.max(sparse_col).over(preceding_window),
        "d": F.sum(sparse_col).over(preceding_window),
    }
    assert row_multiset(result_df) == row_multiset(df.withColumns(expected_columns))


def test_timeline_handles_key_hash_collisions(strained):
    # Spark's hash skips nulls, so ("k", null) and (null, "k") collide.
    df = strained.range(400).selectExpr(
        "if(id % 2 = 0, 'k', NULL) AS a", "if(id % 2 = 1, 'k', NULL) AS b", "id"
    )
    result_df = Timeline(df, ["a", "b"], ["id"]).walk(df, last=previous(col("id")))
    assert result_df.filter("last IS DISTINCT FROM if(id > 1, id - 2, NULL)").isEmpty()


def test_timeline_splits_hot_key_across_partitions(strained):
    df = create_skewed_df(strained)
    assert (
        get_max_partition_fraction(
            Timeline(df, ["key"], ["at"]).walk(df, a=previous(col("id")))
        )
        < 0.3
    )


def test_ranks_match_global_window_and_are_sorted(either):
    df = create_skewed_df(either)
    ranked_df = sorted_with_rank(df, ["key", "rare"])
    expected_df = df.withColumn("sort_rank", rank().over(Window.orderBy("key", "rare")))
    assert row_multiset(ranked_df) == row_multiset(expected_df)
    ranks = [row.sort_rank for row in ranked_df.collect()]
    assert ranks == sorted(ranks)


def test_ranking_splits_large_tie_across_partitions(strained):
    assert (
        get_max_partition_fraction(
            sorted_with_rank(create_skewed_df(strained).select("key"), ["key"])
        )
        < 0.3
    )


def test_sample_size_is_bounded(strained):
    assert sample_sorted_rows(strained.range(100_000)).count() == 256


def test_broadcast_size_is_measured_in_bytes(spark):
    with temporary_conf(spark, BROADCAST_BYTES_SETTING, "10000"):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(2).selectExpr("repeat('x', 6000)"))


@pytest.mark.parametrize(
    ("limit", "most_others"), [(1 << 20, 1_000), (600, NUM_ROWS), (0, NUM_ROWS)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark, limit, most_others):
    df = create_skewed_df(spark)
    with temporary_conf(spark, BROADCAST_BYTES_SETTING, str(limit)):
        candidate_ids = row_multiset(
            bloom_prefilter(df, df.filter("id < 1000"), ["key", "at"], 1_000).select(
                "id"
            )
        )
    assert all(candidate_ids[(n,)] == 1 for n in range(1_000))
    assert candidate_ids.total() - 1_000 <= most_others
