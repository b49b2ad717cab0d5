"""Config-driven column transformations. They need no shuffle and support both batch and streaming.

A step is a mapping with a case-insensitive ``type`` and the fields of that type:

================  ==============================================================================
``rename``        ``source_col``, ``target_col``. Renaming a missing column is a no-op.
``cast``          ``column``, ``target_type``. Values that cannot be cast become null, or fail
                  the job if ``strict`` is true.
``upper``         ``column``
``lower``         ``column``
``trim``          ``column``. Strips surrounding spaces, but not tabs or non-breaking spaces.
``replace_null``  ``column``, ``value``. Empty strings are not treated as null.
``derived``       ``column``, ``expression``: any Spark SQL expression. Adds or overwrites.
``add_audit_cols``  Adds the audit columns early, so that later steps can use them.
================  ==============================================================================
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    count,
    current_timestamp,
    expr,
    ifnull,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from cupel.functions.columns import column, quote_identifier, unique_column_name
from cupel.functions.parsing import safe_cast

Step = Mapping[str, Any]

# Audit column names, and the source layer recorded on refined rows.
INGESTED_AT = "_ingested_at"
SOURCE_LAYER = "_source_layer"
SOURCE_LAYER_NAME = "bronze"
AUDIT_COLUMNS = (INGESTED_AT, SOURCE_LAYER)

TEXT_STEPS = ("upper", "lower", "trim")


def clean(df: DataFrame, steps: Iterable[Step], now: Column | None = None) -> DataFrame:
    """Apply the steps and add the audit columns. This stage is common to every refinement."""
    return with_audit_columns(apply_steps(df, steps), now)


def apply_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply the steps in order, each to the output of the previous one."""
    return reduce(apply_step, steps, df)


def apply_step(df: DataFrame, step: Step) -> DataFrame:
    """Apply one step. An unknown type or a missing field raises ``ValueError``."""
    match step_type(step), step:
        case "rename", {"source_col": source_col, "target_col": target_col}:
            return df.withColumnRenamed(source_col, target_col)
        case "add_audit_cols", _:
            return with_audit_columns(df)
        case "cast", {"column": name, "target_type": target_type}:
            value = cast_column(df, name, target_type)
            if step.get("strict"):
                value = _raise_on_failed_cast(name, target_type, value)
        case function, {"column": name} if function in TEXT_STEPS:
            value = call_function(function, column(name))
        case "replace_null", {"column": name, "value": fill_value}:
            value = ifnull(column(name), lit(fill_value))
        case "derived", {"column": name, "expression": expression}:
            value = expr(expression)
        case _:
            raise ValueError(f"unknown or incomplete column step: {dict(step)}")
    return df.withColumn(name, value)


def step_type(step: Step) -> str:
    """Return the step's type in lowercase."""
    return str(step.get("type", "")).lower()


def with_audit_columns(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Append the processing time and source layer columns, replacing any existing ones.

    The time is ``now`` if given, otherwise the query timestamp (per micro-batch when streaming).
    """
    now = current_timestamp() if now is None else now
    audit_values = {INGESTED_AT: now, SOURCE_LAYER: lit(SOURCE_LAYER_NAME)}
    return df.drop(*AUDIT_COLUMNS).withColumns(audit_values)


def cast_column(df: DataFrame, name: str, target_type: str) -> Column:
    """Cast a column of ``df`` to the target type, returning null where the cast fails."""
    return safe_cast(
        column(name), df.select(quote_identifier(name)).schema[0].dataType, target_type
    )


def _raise_on_failed_cast(name: str, target_type: str, value: Column) -> Column:
    message = concat(
        lit(f"cannot read {name} as {target_type}: "), column(name).cast("string")
    )
    return when(column(name).isNotNull(), coalesce(value, raise_error(message)))


def enforce_strict_casts(df: DataFrame, steps: Iterable[Step]) -> None:
    """Evaluate every strict cast on every row in a single pass, raising if any cast fails.

    Otherwise, Spark's optimizer skips the cast for filtered-out rows and unused columns.
    """
    steps, strict_cols = list(steps), []
    if not any(step.get("strict") for step in steps):
        return
    for step in steps:
        df = apply_step(df, step)
        if step_type(step) == "cast" and step.get("strict"):
            strict_cols.append(unique_column_name(df, "_strict"))
            df = df.withColumn(strict_cols[-1], column(step["column"]))
    df.agg(count("*"), *map(count, strict_cols)).collect()


def conversion_report(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Count the values in each column that would fail to cast to its target type, in a single pass.

    Returns one row per column: ``column_name``, ``non_null_rows``, ``unreadable_rows`` and
    ``greatest_unreadable``, an example invalid value to share with the data producer.
    """
    column_stats = []
    for name, target_type in target_types.items():
        invalid_value = when(
            cast_column(df, name, target_type).isNull(), column(name).cast("string")
        )
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count(column(name)).alias("non_null_rows"),
                count(invalid_value).alias("unreadable_rows"),
                F.max(invalid_value).alias("greatest_unreadable"),
            )
        )
    return df.agg(array(*column_stats).alias("findings")).select(inline("findings"))


def stack(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
