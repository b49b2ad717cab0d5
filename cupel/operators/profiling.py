"""Exact data profiling of raw tables, for comparison before and after refinement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit, nullifzero
from pyspark.sql.types import StringType

from cupel.functions.columns import all_not_null, quote_identifiers, column
from cupel.operators.dedup import deduplicate_with_counts
from cupel.session import create_small_df


def summarize_load(
    df: DataFrame, key: str, error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row: ``total_rows``, ``distinct_keys``, ``null_keys`` and a count per error condition.

    A condition that matches no rows, including ``null_keys``, is reported as null rather than 0.
    """
    error_conditions = {"null_keys": column(key).isNull(), **error_conditions}
    return df.agg(
        count("*").alias("total_rows"),
        count_distinct(column(key)).alias("distinct_keys"),
        *[
            nullifzero(count_if(cond)).alias(name)
            for name, cond in error_conditions.items()
        ],
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return the row, null, blank and distinct counts and the maximum length of each string column.

    The table is scanned once, and values are partially aggregated before the shuffle.
    """
    names = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    cells = df.unpivot([], quote_identifiers(names), "column_name", "value").withColumn(
        "rows", lit(1)
    )
    # A zero-count row keeps each column in the report when the table is empty.
    placeholders = create_small_df(
        df.sparkSession, [(name, None, 0) for name in names], cells.schema
    )
    by_value = cells.union(placeholders).groupBy("column_name", "value")
    value_counts = by_value.agg(F.sum("rows").alias("rows"))
    return value_counts.groupBy("column_name").agg(
        expr("sum(rows) AS total_rows"),
        expr("sum(if(value IS NULL, rows, 0)) AS null_rows"),
        expr("sum(if(trim(value) = '', rows, 0)) AS blank_rows"),
        expr("count(value) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
    )


def versions_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count keys and exact duplicate rows, grouped by the number of distinct rows per key."""
    return (
        deduplicate_with_counts(df.filter(all_not_null(keys)), "_copies")
        .groupBy(*quote_identifiers(keys))
        .agg(count("*").alias("versions"), F.sum("_copies").alias("_rows"))
        .groupBy("versions")
        .agg(count("*").alias("key_count"), F.sum("_rows").alias("total_rows"))
        .withColumn("repeated_rows", expr("total_rows - versions * key_count"))
    )
