"""Tests for writing a batch to its output tables. All rows, valid and invalid, are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cupel import Batch, session
from cupel.operators.steps import AUDIT_COLUMNS
from cupel.plans.refinery import Refinery
from cupel.plans.spec import TableSpec
from cupel.session import aggregate_while_writing, create_small_df
from tests.support import assert_rows, with_read_counter

PARCELS_SPEC = TableSpec(
    table_name="parcels",
    primary_keys=["id"],
    sequence_by="seq",
    outputs=["staging", "silver"],
    transformations=[
        {"type": "cast", "column": "pieces", "target_type": "int"},
        {"type": "derived", "column": "share", "expression": "12 div pieces"},
    ],
    expectations=[
        {"name": "has_pieces", "constraint": "pieces > 0", "action": "drop"},
        {"name": "has_id", "constraint": "id IS NOT NULL"},
    ],
)
VALID_ROWS = [
    ("a", 1, "2"),
    ("a", 2, "3"),
    ("a", 2, "3"),
    (None, 1, "4"),
    ("", None, "6"),
]
# The first row would cause a division by zero in the derived column.
INVALID_ROWS = [("a", 3, "0"), ("b", 1, ""), (None, None, None)]


def parcels(spark, rows):
    return create_small_df(spark, rows, "id string, seq int, pieces string").coalesce(1)


def test_raw_batch_is_read_once_for_metrics_staging_and_silver(spark, space):
    raw_df, rows_read = with_read_counter(parcels(spark, VALID_ROWS + INVALID_ROWS))
    refinery = Refinery(space, PARCELS_SPEC)
    metrics = refinery.load(raw_df, Batch("s", 0))
    assert rows_read.value == 8
    assert (metrics.rows, metrics.dropped_rows, *metrics.violations.values()) == (
        8,
        3,
        3,
        2,
    )
    assert refinery.load(raw_df, Batch("s", 0)) == metrics

    latest_rows = [("a", 2, 3, 4), (None, 1, 4, 3), ("", None, 6, 2)]
    assert_rows(refinery.silver.read().drop(*AUDIT_COLUMNS), latest_rows)
    assert_rows(
        refinery.staging.read().drop(*AUDIT_COLUMNS),
        [*latest_rows, latest_rows[0], ("a", 1, 2, 6)],
    )


@pytest.mark.parametrize(
    ("rows", "rule"), [([], "true"), (INVALID_ROWS, "seq > 5"), (VALID_ROWS, "false")]
)
def test_reports_metrics_for_batch_without_valid_rows(spark, space, rows, rule):
    spec = replace(
        PARCELS_SPEC, expectations=[{"name": "r", "constraint": rule, "action": "drop"}]
    )
    refinery = Refinery(space, spec)
    metrics = refinery.load(parcels(spark, rows), Batch("s", 0))
    assert metrics.rows == metrics.dropped_rows == len(rows)
    assert refinery.silver.read().isEmpty()


def test_unobserved_metrics_fall_back_to_separate_aggregation(spark, monkeypatch):
    monkeypatch.setattr(session, "_OBSERVATION_WAIT_SECONDS", 0)
    aggregates = [count("*"), F.sum("id")]
    assert aggregate_while_writing(spark.range(5), aggregates, lambda df: None) == (
        5,
        10,
    )
