"""Validate a stored silver table against its spec and reconcile it with its source."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, count, count_if, lit, struct

from cupel.functions.columns import all_of, all_not_null, quote_identifiers, column
from cupel.operators.changes import null_safe_join
from cupel.operators.history import (
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    find_invalid_ranges,
)
from cupel.operators.rules import DROP, WARN
from cupel.operators.steps import TEXT_STEPS, clean, step_type
from cupel.plans.outputs import ORIGIN
from cupel.plans.spec import TableSpec
from cupel.session import create_small_df

_REPORT_SCHEMA = (
    "table_name string, source_keys bigint, silver_rows bigint, lost_keys bigint, "
    "duplicate_keys bigint, warned_rows bigint"
)


class VerificationError(Exception):
    """Raised when a stored table is inconsistent with its spec."""


def verify(spec: TableSpec, source: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile source keys with a silver table and return a single row of counts.

    Raises ``VerificationError`` if the table's schema differs from the one the spec produces, or if
    a row violates a drop rule or contains uncleaned text. For an SCD Type 2 table, the validity
    ranges must be consistent, and only the current rows are then checked and counted.
    """
    if spec.scd_type == 2:
        silver = _verify_history_and_get_current(spec, silver)
    cleaned_df = clean(source, spec.transformations).drop(ORIGIN)
    if silver.dtypes != cleaned_df.dtypes:
        raise VerificationError(
            f"{spec.table_name} holds {silver.dtypes}, not {cleaned_df.dtypes}"
        )

    keys = quote_identifiers(spec.primary_keys)
    violation_conditions = {
        "warned_rows": spec.rules.breaks(WARN),
        "invalid_rows": spec.rules.breaks(DROP),
        "uncleaned_rows": ~_is_cleaned(spec),
    }
    silver_counts_df = silver.groupBy(struct(*keys).alias("key")).agg(
        count("*").alias("copies"),
        *[count_if(c).alias(name) for name, c in violation_conditions.items()],
    )
    if deletes := spec.delete_marker:
        # Deleted keys are not expected in silver, so they must not be counted as lost.
        deleted_df = spec.versioning.current(spec.rules.accepted(cleaned_df)).filter(
            deletes.marked
        )
        cleaned_df = null_safe_join(cleaned_df, deleted_df, spec.primary_keys, "anti")
    source_keys_df = cleaned_df.filter(all_not_null(spec.primary_keys)).select(
        struct(*keys).alias("key")
    )
    counts = (
        silver_counts_df.join(
            source_keys_df.distinct().withColumn("offered", lit(True)), "key", "full"
        )
        .selectExpr(
            "count(offered) AS source_keys",
            "zeroifnull(sum(copies)) AS silver_rows",
            "count_if(copies IS NULL) AS lost_keys",
            "count_if(copies > 1) AS duplicate_keys",
            *[f"zeroifnull(sum({name})) AS {name}" for name in violation_conditions],
        )
        .first()
    )
    *report_counts, invalid_count, uncleaned_count = counts
    if invalid_count or uncleaned_count:
        raise VerificationError(
            f"{spec.table_name}: {invalid_count} rows break a drop rule and {uncleaned_count} are uncleaned"
        )
    return create_small_df(
        silver.sparkSession, [(spec.table_name, *report_counts)], _REPORT_SCHEMA
    )


def _verify_history_and_get_current(
    spec: TableSpec, history_df: DataFrame
) -> DataFrame:
    if missing_columns := {VALID_FROM, VALID_TO, IS_CURRENT} - set(history_df.columns):
        raise VerificationError(
            f"{spec.table_name} is no history: it lacks {sorted(missing_columns)}"
        )
    if invalid_count := find_invalid_ranges(
        history_df, spec.primary_keys, spec.deletes is not None
    ).count():
        raise VerificationError(
            f"{spec.table_name}: {invalid_count} ranges do not fit their neighbours"
        )
    current_df = history_df.filter(IS_CURRENT).drop(VALID_TO, IS_CURRENT)
    return current_df.withColumnRenamed(VALID_FROM, spec.versioning.clock)


def _is_cleaned(spec: TableSpec) -> Column:
    """Build a predicate that checks a row against the spec's trim, case and null-fill steps."""
    transforms_by_column: dict[str, dict] = defaultdict(dict)
    for step in spec.transformations:
        transform_type = step_type(step)
        if transform_type == "rename" and step["source_col"] in transforms_by_column:
            transforms_by_column[step["target_col"]] = transforms_by_column.pop(
                step["source_col"]
            )
        elif transform_type in ("cast", "derived"):
            transforms_by_column.pop(step["column"], None)
        elif transform_type in TEXT_STEPS:
            transforms_by_column[step["column"]][
                "padding" if transform_type == "trim" else "case"
            ] = transform_type
        elif transform_type == "replace_null":
            transforms_by_column[step["column"]].setdefault("fill", step["value"])

    conditions = []
    for name, transforms in transforms_by_column.items():
        value = column(name)
        function_names = [
            transforms[category]
            for category in ("padding", "case")
            if category in transforms
        ]
        is_normalized = all_of(
            value.eqNullSafe(call_function(f, value)) for f in function_names
        )
        if transforms.get("fill") is not None:
            is_normalized = value.isNotNull() & (
                is_normalized | (value == transforms["fill"])
            )
        conditions.append(is_normalized)
    return all_of(conditions)
