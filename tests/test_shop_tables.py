"""Tests for the output tables and physical plans of the shop jobs."""

from __future__ import annotations

import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cupel.shop import discover_jobs, feeds, files, quality, refine
from tests.support import (
    assert_rows,
    row_multiset,
    files_read,
    get_physical_plan,
    run_sql,
    to_tuples,
)


def test_rerun_in_same_workspace_is_idempotent(spark, space, small_dir):
    first_run = row_multiset(refine.stage_orders(spark, small_dir, space.root))
    assert row_multiset(refine.stage_orders(spark, small_dir, space.root)) == first_run
    metrics_df = space.table("orders_rule_metrics").read().drop("batch_no")
    expected = run_sql(quality.QUALITY_METRICS_SQL, small_dir)
    assert_rows(
        metrics_df, [row[1:5] for row in to_tuples(expected) if row[0] == "orders"]
    )


def test_file_ingestion_loads_only_new_files(spark, space, small_dir, tmp_path):
    lines = pq.read_table(f"{small_dir}/order_json_lines.parquet")
    first_file_lines = lines.filter(pc.field("file_name") == lines["file_name"][0])
    pq.write_table(first_file_lines, tmp_path / "order_json_lines.parquet")
    files.ingest_order_json_files(spark, str(tmp_path), space.root)
    resumed_df = files.ingest_order_json_files(spark, small_dir, space.root)
    assert_rows(
        resumed_df, to_tuples(run_sql(files.INGEST_ORDER_JSON_FILES_SQL, small_dir))
    )


def test_rule_counts_include_dropped_rows(spark, space, odd_dir):
    quality.expect_rule_set(spark, odd_dir, space.root)
    metrics_df = (
        space.table("order_lines_rule_metrics").read().filter("rule_name = 'has_sku'")
    )
    expected = run_sql(
        "SELECT count(sku), count(*) - count(sku) FROM bronze_order_lines", odd_dir
    )
    assert_rows(metrics_df.select("passed_rows", "failed_rows"), to_tuples(expected))


def test_purge_affects_only_deleted_customers(either, space_of, odd_dir):
    workspace = space_of(either)
    purged_ids = {
        row[0]
        for row in row_multiset(
            feeds.purge_deleted_customers(either, odd_dir, workspace.root)
        )
    }
    customers = to_tuples(run_sql("FROM bronze_customers", odd_dir))
    orders = to_tuples(run_sql("FROM bronze_orders", odd_dir))
    assert purged_ids
    retained_customers = [
        customer for customer in customers if customer[0] not in purged_ids
    ]
    assert_rows(workspace.table("customers_purged").read(), retained_customers)
    assert_rows(
        workspace.table("orders_purged").read(),
        [
            (order_id, None if customer_id in purged_ids else customer_id, *rest)
            for order_id, customer_id, *rest in orders
        ],
    )


def test_date_range_read_prunes_partitions(spark, small_dir):
    assert (
        0
        < files_read(discover_jobs()["read_silver_date_range"](spark, small_dir))
        <= 28
    )


@pytest.mark.parametrize(
    "name", ["dedup_latest", "dedup_apply_deletes", "dedup_soft_delete"]
)
def test_dedup_applies_partial_group_limit_before_single_shuffle(
    spark, small_dir, name
):
    plan = get_physical_plan(discover_jobs()[name](spark, small_dir))
    plan_nodes = re.findall(r"Exchange|WindowGroupLimit.*Partial", plan)
    assert [node[:8] for node in plan_nodes] == ["Exchange", "WindowGr"]


@pytest.mark.parametrize(
    "name", ["detect_changed_versions", "sequence_conflicts", "feed_gap_audit"]
)
def test_version_windows_shuffle_once_without_hot_keys(spark, small_dir, name):
    assert (
        get_physical_plan(discover_jobs()[name](spark, small_dir)).count("Exchange")
        == 1
    )


def test_list_order_versions_shuffles_once(strained, odd_dir):
    plan = get_physical_plan(discover_jobs()["list_order_versions"](strained, odd_dir))
    assert plan.count("Exchange") == 1


def test_projections_and_filters_are_pushed_down(spark, small_dir):
    profile_plan = get_physical_plan(
        discover_jobs()["profile_bronze_customers"](spark, small_dir)
    )
    assert "ReadSchema: struct<cust_id:string,email:string>" in profile_plan
    assert "IsNotNull(cust_id)" in get_physical_plan(
        discover_jobs()["customers_as_of"](spark, small_dir)
    )
