"""Global sorting and ranking without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, pmod, rank, struct, when

from cupel.functions.columns import quote_identifiers
from cupel.operators.skew import RangeBoundaries, sample_sorted_rows
from cupel.session import get_shuffle_partitions


def sorted_with_rank(
    df: DataFrame, by: Sequence[str], rank_col: str = "sort_rank"
) -> DataFrame:
    """Sort ascending, nulls first, and add a rank: 1 plus the number of strictly preceding rows.

    Sampled boundaries split the sort order into ranges. A row's rank is its rank within its range
    plus the size of all earlier ranges, so the rows are shuffled once. Rows equal to a boundary form
    their own range. They all share a rank, so a large tie can stay spread over many partitions.
    """
    by = quote_identifiers(by)
    sample = (
        sample_sorted_rows(df.select(by))
        .select(RangeBoundaries.encode(struct("*")))
        .collect()
    )
    boundaries = RangeBoundaries(
        (encoded for (encoded,) in sample), df.select(by).schema
    )

    ranged_df = (
        boundaries.count_passed(
            df.withColumn("_position", struct(*by)), "_position", "_passed"
        )
        .withColumn(
            "_on_cut", boundaries.point(col("_passed") - 1).eqNullSafe(col("_position"))
        )
        .selectExpr(
            *quote_identifiers(df.columns),
            "2 * _passed - int(_on_cut) AS _stretch",
            "if(_on_cut, spark_partition_id(), 0) AS _share",
        )
    )
    # Collects one count per range: at most twice the number of sampled rows, plus one.
    range_sizes = dict(ranged_df.groupBy("_stretch").count().collect())
    counts = [range_sizes.get(n, 0) for n in range(max(range_sizes, default=0) + 1)]
    offset = get(_constant(list(accumulate(counts, initial=0))), "_stretch")
    # The sizes also determine each row's partition, avoiding range partitioning's sampling scan.
    tie_offset = pmod(F.hash("_share"), get(_constant(counts), "_stretch"))
    position = offset + when(col("_stretch") % 2 == 1, tie_offset).otherwise(0)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = (position * num_partitions / (sum(counts) or 1)).cast("int")
    local_rank = rank().over(Window.partitionBy("_task", "_stretch").orderBy(*by))
    return (
        ranged_df.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .withColumn(rank_col, offset + local_rank)
        .sortWithinPartitions("_task", "_stretch", *by)
        .drop("_task", "_stretch", "_share")
    )


def _constant(numbers: list[int]) -> Column:
    return from_json(lit(json.dumps(numbers)), "array<bigint>")
