"""Downstream jobs that stream the pipeline's output tables, depending only on their names."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cupel.operators.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    UNCHANGED,
    diff_snapshots,
)
from cupel.operators.feeds import ChangeFeed
from cupel.operators.steps import AUDIT_COLUMNS
from cupel.plans.refinery import Refinery, refine
from cupel.plans.spec import CHANGES, STAGING, TableSpec
from cupel.plans.verify import VerificationError
from cupel.session import run_concurrently, create_small_df
from cupel.shop.tables import (
    CUSTOMERS_SQL,
    NEWEST_CUSTOMER_SQL,
    NEWEST_ORDER_SQL,
    ORDERS_SQL,
    Shop,
    start_of_day,
    order_time,
)
from cupel.sources.stored import Batch
from cupel.sources.workspace import Workspace
from cupel.streaming.runner import process_available, files_per_batch, stream_table
from cupel.streaming.sinks import merge_aggregates, apply_feed, get_changed_rows_since

_SECOND_RUN_FROM = "2025-03-01"


def follow_order_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging table to track the first and last timestamp per order and status.

    The producer and consumer each run twice with their own checkpoint. More orders land in between.
    """
    orders = Shop(spark, data_dir).raw("orders")
    workspace = Workspace(spark)
    landing = Shop(spark, workspace.path("landing"))
    spans = workspace.table("order_status_spans")
    staging_specs = [landing.spec("orders").storing(STAGING)]
    config = replace(landing.configuration(space=workspace), tables=staging_specs)

    def merge_spans(batch_df: DataFrame, batch: Batch) -> None:
        batch_spans = batch_df.groupBy("order_id", "status").agg(
            F.min("order_timestamp").alias("first_at"),
            F.max("order_timestamp").alias("last_at"),
            count("*").alias("staged_rows"),
        )
        merge_funcs = {"first_at": F.min, "last_at": F.max}
        merge_aggregates(spans, batch_spans, ["order_id", "status"], batch, merge_funcs)

    in_first_run = (order_time() < start_of_day(_SECOND_RUN_FROM)).eqNullSafe(True)
    for run_filter in (in_first_run, ~in_first_run):
        landing.deliver("orders", orders.filter(run_filter))
        staging = refine(workspace, config)["orders"].catalog_name(STAGING)
        process_available(
            stream_table(spark, staging),
            workspace.progress("order_status_spans"),
            merge_spans,
        )
    return spans.read()


FOLLOW_ORDER_STAGING_SQL = f"""
WITH {ORDERS_SQL}
SELECT order_id, status, min(order_timestamp) AS first_at, max(order_timestamp) AS last_at,
    count(*) AS staged_rows
FROM valid_orders GROUP BY ALL
"""


def mirror_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror each silver table using only its change feed, and count the changes in each run.

    The first run loads the rows before March and the second loads the rest. The third is a full
    refresh in multiple batches, with warn-only rules changed to drop rows.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    landing = Shop(spark, workspace.path("landing"))
    config = landing.configuration(space=workspace)
    run_stats = []
    event_times = {"customers": col("updated_at"), "orders": order_time()}

    def land_rows(name: str, run_no: int) -> None:
        assigned_run = when(
            event_times[name] < start_of_day(_SECOND_RUN_FROM), 1
        ).otherwise(2)
        landing.deliver(name, shop.raw(name).filter(assigned_run == run_no))

    def sync_mirrors(run_no: int, tables: dict[str, Refinery]) -> list[tuple]:
        return run_concurrently(
            spark,
            [partial(_sync_mirror, workspace, run_no, t) for t in tables.values()],
        )

    for run_no in (1, 2):
        run_concurrently(
            spark, [partial(land_rows, name, run_no) for name in event_times]
        )
        tables = refine(workspace, config)
        run_stats += sync_mirrors(run_no, tables)
    strict_config = replace(
        config, tables=[_build_strict_spec(spark, table) for table in tables.values()]
    )
    run_stats += sync_mirrors(3, refine(workspace, strict_config, full_refresh=True))

    count_cols = ("inserted", "updated", "deleted", "mirror_rows", "feed_rows")
    schema_fields = [
        "table_name string",
        "run_no int",
        *(f"{name} bigint" for name in count_cols),
    ]
    return create_small_df(spark, run_stats, ", ".join(schema_fields))


def _build_strict_spec(spark: SparkSession, table: Refinery) -> TableSpec:
    """Return the spec with all rules set to drop and at most half of the raw files per batch."""
    num_files = len(spark.read.parquet(table.raw_path).inputFiles())
    return replace(
        table.spec,
        expectations=[{**rule, "action": "drop"} for rule in table.spec.expectations],
        source_options={
            "maxFilesPerTrigger": str(files_per_batch(spark, num_files, batches=2))
        },
    )


def _sync_mirror(space: Workspace, run_no: int, table: Refinery) -> tuple:
    """Apply new changes to a table's mirror, verify it against silver, and return change counts."""
    name = table.spec.table_name
    keys = table.spec.primary_keys
    mirror = space.table(f"mirror_{name}")
    batch_sizes = []

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_sizes.append(batch_df.count())
        apply_feed(mirror, batch_df, ChangeFeed(keys), batch)

    previous_batches = mirror.batches()
    feed = stream_table(space.spark, table.catalog_name(CHANGES))
    process_available(feed, space.progress(f"mirror_{name}"), apply_batch)

    silver_df = table.silver.read(by_key=True).drop(*AUDIT_COLUMNS)
    mirror_df = mirror.read(by_key=True).select(silver_df.columns)
    is_match = col(CHANGE_TYPE) == UNCHANGED
    diff_df = diff_snapshots(mirror_df, silver_df, keys, unchanged=True)
    old_rows, new_rows = get_changed_rows_since(mirror, previous_batches)
    changes = diff_snapshots(old_rows, new_rows.select(silver_df.columns), keys)
    aggs = [count_if(col(CHANGE_TYPE) == op) for op in (INSERT, POSTIMAGE, DELETE)]
    jobs = [
        diff_df.agg(count_if(is_match), count_if(~is_match)).first,
        changes.agg(*aggs).first,
    ]
    (row_count, mismatch_count), change_counts = run_concurrently(space.spark, jobs)
    if mismatch_count:
        raise VerificationError(
            f"after run {run_no}, the mirror of {name} differs from silver"
        )
    return name, run_no, *change_counts, row_count, sum(batch_sizes)


MIRROR_SILVER_TABLES_SQL = f"WITH {CUSTOMERS_SQL}, {ORDERS_SQL}" + "UNION ALL".join(
    f"""
    FROM (
        WITH states AS (
            SELECT run, {key} AS id, version FROM valid_{table} version, range(1, 4) AS runs(run)
            WHERE CASE run WHEN 1 THEN {time_col} < TIMESTAMPTZ '{_SECOND_RUN_FROM} 00:00:00+00'
                WHEN 2 THEN true ELSE {strict_filter} END
            QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY {order_by}) = 1)
        SELECT '{table}' AS table_name, {run} AS run_no, count(*) - count(o.id) AS inserted,
            count(*) FILTER (o.id = n.id AND o.version IS DISTINCT FROM n.version) AS updated,
            count(*) - count(n.id) AS deleted, count(n.id) AS mirror_rows,
            inserted + deleted + 2 * updated AS feed_rows
        FROM (FROM states WHERE run = {run} - 1) o
        FULL JOIN (FROM states WHERE run = {run}) n ON o.id = n.id)
    """
    for run in (1, 2, 3)
    for table, key, time_col, order_by, strict_filter in [
        (
            "customers",
            "customer_id",
            "updated_at",
            NEWEST_CUSTOMER_SQL,
            "age BETWEEN 1 AND 149",
        ),
        (
            "orders",
            "order_id",
            "order_timestamp",
            NEWEST_ORDER_SQL,
            "status IS NOT NULL",
        ),
    ]
)
