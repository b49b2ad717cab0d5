"""Approximate profiling. Each profile scans once and shuffles fixed-size sketches instead of values.

A very large table has so many scan tasks that their sketches alone would overload a single merge
task. Sketches are therefore merged in shards first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from cupel.functions.columns import column

# About the square root of a 100 TB table's scan task count, which balances the two merge stages.
_MERGE_SHARDS = 1_024


def merge_shard() -> Column:
    """Return the extra grouping key for the first stage of the two-stage merge."""
    return spark_partition_id() % _MERGE_SHARDS


def approx_distinct_counts(
    df: DataFrame, group: str, columns: Mapping[str, str], precision_bits: int = 15
) -> DataFrame:
    """Estimate the number of distinct non-null values in each column, per group and ``overall``.

    ``columns`` maps each output column to the input column that it counts. The overall row merges
    the groups' HyperLogLog sketches. The standard error is 1.04 / sqrt(2 ** precision_bits).
    """
    # The sketch ignores empty strings, so hash the values first.
    sketches = [
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision_bits).alias(
            name
        )
        for name, value in zip(columns, map(column, columns.values()))
    ]
    return (
        df.withColumn("_shard", merge_shard())
        .groupBy(column(group), "_shard")
        .agg(count("*").alias("total_rows"), *sketches)
        .rollup(column(group))
        .agg(
            (grouping(column(group)) == 1).alias("overall"),
            F.sum("total_rows").alias("total_rows"),
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns],
        )
        .transform(_with_overall_row, group)
    )


def _with_overall_row(counts: DataFrame, group: str) -> DataFrame:
    """Merge in an overall row of zeros, since Spark's rollup of an empty table has no grand total."""
    measures = counts.drop(group, "overall").columns
    zeros = counts.sparkSession.range(1, numPartitions=1).select(
        lit(None), lit(True), *[lit(0) for _ in measures]
    )
    totals = [F.max(name).alias(name) for name in measures]
    return counts.union(zeros).groupBy("overall", column(group)).agg(*totals)


def sketch_quantile(sketch: Column, probability: float) -> Column:
    """Return a quantile from a KLL sketch of doubles, or null if the sketch is empty."""
    has_values = kll_sketch_get_n_double(sketch) > 0
    return when(has_values, kll_sketch_get_quantile_double(sketch, lit(probability)))


def approx_quantiles(
    df: DataFrame,
    group: str,
    value_col: str,
    quantiles: Mapping[str, float],
    sketch_size: int = 16_384,
) -> DataFrame:
    """Return ``row_count`` and the named quantiles per group, by default within 0.02% rank error."""
    sketch = kll_sketch_agg_double(column(value_col).cast("double"), sketch_size)
    return (
        df.select(column(group), column(value_col), merge_shard().alias("_shard"))
        .groupBy(column(group), "_shard")
        .agg(count("*").alias("_rows"), sketch.alias("_sketch"))
        .groupBy(column(group))
        .agg(
            F.sum("_rows").alias("row_count"),
            kll_merge_agg_double("_sketch").alias("_sketch"),
        )
        .withColumns(
            {name: sketch_quantile(col("_sketch"), q) for name, q in quantiles.items()}
        )
        .drop("_sketch")
    )


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    support: float = 0.01,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return non-null values found in at least ``support`` of a column's rows, with estimated counts.

    There are no false negatives, no value rarer than ``support - tolerance`` is reported, and each
    count's error is less than ``tolerance`` times the table's row count.
    """
    # The frequent-items sketch has an error of at most 3.5 / max_tracked times the row count.
    max_tracked = lit(math.ceil(8 / tolerance))
    k = lit(math.ceil(1 / (support - tolerance)) + 1)
    sketch = call_function("approx_top_k_accumulate", col("value"), max_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_k = call_function("approx_top_k_estimate", merged, k)
    string_cols = [column(name).cast("string").alias(name) for name in columns]
    return (
        df.unpivot([], string_cols, "column_name", "value")
        .withColumn("shard", merge_shard())
        .groupBy("column_name", "shard")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
        .select("rows", "column_name", inline("top"))
        .filter(
            isnotnull("item")
            & (col("count") >= col("rows") * (support - tolerance / 2))
        )
        .selectExpr("column_name", "item AS key_value", "count AS approx_rows")
    )
