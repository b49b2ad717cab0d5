"""Test incremental runs of the streaming jobs: run once, append new rows, then run twice more."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    SHOP_TABLES,
    assert_same_table,
    run_sql,
    get_shop_jobs,
    drop_processing_time,
)

JOBS = get_shop_jobs()

# Jobs that can resume from a previous run, mapped to their streaming source tables.
STREAMING_JOB_SOURCES = {
    "refine_customers": ["bronze_customers"],
    "refine_orders": ["bronze_orders"],
    "refine_configured_tables": ["bronze_customers", "bronze_orders"],
    "refine_added_table": ["bronze_order_lines"],
    "refine_customers_history": ["bronze_customers"],
    "stage_customers": ["bronze_customers"],
    "stream_raw_copy": ["bronze_orders"],
    "upsert_two_sources": ["bronze_customers", "customer_extracts"],
    "apply_change_feed": ["customer_feed"],
    "stream_drop_redelivered_rows": ["bronze_orders"],
    "stream_dedup_order_lines": ["bronze_order_lines"],
    "stream_quality_by_day": ["bronze_orders"],
    "stream_country_counts": ["customer_feed"],
    "stream_daily_revenue": ["bronze_orders"],
    "stream_enrich_orders": ["bronze_orders"],
}


def run_on_schedule(spark, name: str, source_dir: str, scratch: Path) -> pa.Table:
    def write_source_file(table: str, file_name: str, rows: pa.Table) -> None:
        table_dir = scratch / "data" / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, table_dir / file_name)

    def run_job() -> pa.Table:
        job, _ = JOBS[name]
        return job(
            spark.newSession(), str(scratch / "data"), str(scratch / "work")
        ).toArrow()

    tables = {
        table: pq.read_table(f"{source_dir}/{table}.parquet") for table in SHOP_TABLES
    }
    for table, rows in tables.items():
        write_source_file(
            table,
            "early.parquet",
            rows[:400] if table in STREAMING_JOB_SOURCES[name] else rows,
        )
    run_job()
    for table in STREAMING_JOB_SOURCES[name]:
        write_source_file(table, "late.parquet", tables[table][400:])
    run_job()
    return run_job()


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, tmp_path_factory):
    """Run the selected jobs in a thread pool, since each is mostly idle on inputs this small."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                run_on_schedule, spark, name, odd_dir, tmp_path_factory.mktemp(name)
            )
            for name in (item.callspec.params["name"] for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAMING_JOB_SOURCES)
def test_incremental_runs_match_full_batch_result(results, odd_dir, name):
    _, sql = JOBS[name]
    assert_same_table(
        drop_processing_time(results[name].result()), run_sql(sql, odd_dir)
    )
