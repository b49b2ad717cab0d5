"""Helpers for building rows and comparing results."""

from __future__ import annotations

import inspect
import math
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.shop import discover_jobs

SHOP_TABLES = (
    "bronze_customers",
    "bronze_orders",
    "bronze_order_lines",
    "customer_feed",
    "customer_extracts",
    "order_json_lines",
    "customer_csv_lines",
)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison. Timestamps are in UTC."""
    return Counter(to_tuples(df.toArrow()))


def assert_rows(df: DataFrame, expected) -> None:
    assert row_multiset(df) == Counter(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def files_read(df: DataFrame) -> int:
    """Return the total number of files selected by the plan's scans."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in scans)


def with_read_counter(df: DataFrame):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    return df.rdd.map(count_row).toDF(df.schema), rows_read


def get_shop_jobs() -> dict[str, tuple[Callable, str | None]]:
    """Map each shop job name to its function and its reference SQL, if any."""
    return {
        name: (job, getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
        for name, job in discover_jobs().items()
    }


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the shop tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SHOP_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def drop_processing_time(result: pa.Table) -> pa.Table:
    """Drop the nondeterministic `_ingested_at` column, if present, asserting it has no nulls."""
    if "_ingested_at" not in result.column_names:
        return result
    assert result["_ingested_at"].null_count == 0
    return result.drop_columns("_ingested_at")


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floats are compared with a tolerance because sums of doubles may differ in the last digits.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    for got, wanted in zip(
        to_tuples(actual.sort_by(order)), to_tuples(expected.sort_by(order))
    ):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} is not {wanted}"


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
