"""Upserts into stored tables: incremental loads, backfills, partition moves and file rollbacks."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, to_date, when

from cupel.functions.columns import null_safe_equal
from cupel.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)
from cupel.operators.steps import AUDIT_COLUMNS, stack
from cupel.plans.outputs import ORIGIN
from cupel.plans.refinery import Refinery
from cupel.plans.spec import CHANGES, SILVER, STAGING
from cupel.shop.files import ORDER_RECORDS_SQL
from cupel.shop.tables import (
    COUNTRY_SQL,
    CUSTOMERS_SQL,
    NEWEST_CUSTOMER_SQL,
    NEWEST_ORDER_SQL,
    ORDER_COLUMNS_SQL,
    ORDER_FILE_FORMAT,
    ORDERS_SQL,
    Shop,
    start_of_day,
)
from cupel.sources.stored import Batch
from cupel.sources.workspace import Workspace
from cupel.streaming.replay import TableReplay
from cupel.streaming.runner import process_available
from cupel.streaming.sinks import upsert


def merge_order_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed order files into silver orders, and report the ``action`` on each order."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    spec = shop.spec("orders")
    silver = workspace.table("silver_orders", spec.partition_by)
    merge_log = workspace.table("merge_log")
    upsert(silver, shop.valid("orders"), spec.versioning)
    increment_df = spec.valid(
        ORDER_FILE_FORMAT.records(shop.read("order_json_lines"), "line_text")
    )

    def log_outcomes(outcomes_df: DataFrame) -> None:
        merge_log.append(outcomes_df.hint("rebalance"))

    upsert(silver, increment_df, spec.versioning, on_outcomes=log_outcomes)
    change_type = col(CHANGE_TYPE)
    action = when(change_type == INSERT, "inserted").when(
        change_type == POSTIMAGE, "updated"
    )
    merged_df = merge_log.read().filter(change_type != PREIMAGE).drop("order_date")
    return merged_df.withColumn("action", action.otherwise("unchanged")).drop(
        CHANGE_TYPE
    )


MERGE_ORDER_INCREMENT_SQL = f"""
WITH {ORDERS_SQL}, {ORDER_RECORDS_SQL},
rivals AS (
    SELECT *, false AS landed FROM current_orders
    UNION ALL
    SELECT *, true FROM (SELECT {ORDER_COLUMNS_SQL} FROM order_records)
    WHERE order_id IS NOT NULL AND amount > 0)
SELECT * EXCLUDE (order_date, landed),
    CASE WHEN bool_and(landed) OVER own THEN 'inserted' WHEN landed THEN 'updated'
        ELSE 'unchanged' END AS action
FROM rivals WINDOW own AS (PARTITION BY order_id)
QUALIFY bool_or(landed) OVER own AND row_number() OVER (own ORDER BY {NEWEST_ORDER_SQL}, landed) = 1
"""


def upsert_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers from February onward, then backfill older rows, which only add missing keys.

    ``loaded_in`` identifies which of the two loads each current row came from.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    spec = shop.spec("customers")
    silver = workspace.table("silver_customers", spec.partition_by)
    versioning = replace(spec.versioning, bookkeeping=["loaded_in"])

    def upsert_batch(load_number: int, batch_df: DataFrame, batch: Batch) -> None:
        upsert(
            silver,
            batch_df.withColumn("loaded_in", lit(load_number)),
            versioning,
            batch,
        )

    load_number_col = when(
        col("updated_at") >= start_of_day("2025-02-01"), 1
    ).otherwise(2)
    replay = TableReplay(workspace, shop.raw("customers"), load_number_col)
    for load_number in replay:
        process_available(
            spec.valid(replay.stream()),
            workspace.progress("customers"),
            partial(upsert_batch, load_number),
        )
    return silver.read()


UPSERT_LATE_BACKFILL_SQL = f"""
WITH {CUSTOMERS_SQL}
SELECT *, if(updated_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00', 1, 2) AS loaded_in
FROM current_customers
"""


def upsert_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load placed orders, upsert later updates, and reconcile row counts per date partition."""
    shop = Shop(spark, data_dir)
    spec = shop.spec("orders")
    orders_df = shop.valid("orders")
    silver = Workspace(spark).table("silver_orders", spec.partition_by)
    is_placed = col("status").eqNullSafe("PLACED")
    upsert(silver, orders_df.filter(is_placed), spec.versioning)
    before_df = silver.read().select("order_id", struct("order_date").alias("old"))
    upsert(silver, orders_df.filter(~is_placed), spec.versioning)
    after_df = silver.read().select("order_id", struct("order_date").alias("new"))

    # Unpivot so that each order is counted once in its old partition and once in its new one.
    order_partitions_df = before_df.join(after_df, "order_id", "full").selectExpr(
        "stack(2, old, false, new, true) AS (place, now)",
        "old <> new AS moved",
        "old IS NULL AS fresh",
    )
    return (
        order_partitions_df.filter("place IS NOT NULL")
        .groupBy("place.order_date")
        .agg(
            expr("count_if(NOT now) AS rows_before"),
            expr("count_if(NOT now AND moved) AS moved_out"),
            expr("count_if(now AND moved) AS moved_in"),
            expr("count_if(fresh) AS inserted"),
            expr("count_if(now) AS rows_after"),
        )
    )


UPSERT_PARTITION_MOVES_SQL = f"""
WITH {ORDERS_SQL},
placed AS (
    FROM valid_orders WHERE status = 'PLACED'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_ORDER_SQL}) = 1),
pairs AS (
    SELECT p.order_id IS NULL AS fresh, p.order_date AS old, c.order_date AS new,
        NOT fresh AND old IS DISTINCT FROM new AS moved
    FROM current_orders c LEFT JOIN placed p ON c.order_id = p.order_id),
places AS (
    SELECT old AS order_date, false AS now, * FROM pairs WHERE NOT fresh
    UNION ALL SELECT new, true, * FROM pairs)
SELECT order_date, count(*) FILTER (NOT now) AS rows_before,
    count(*) FILTER (NOT now AND moved) AS moved_out, count(*) FILTER (now AND moved) AS moved_in,
    count(*) FILTER (fresh) AS inserted, count(*) FILTER (now) AS rows_after
FROM places GROUP BY order_date
"""


def upsert_two_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert both customer sources into one table, keeping each customer's latest row in full.

    Both sources feed one streaming query with separate offsets, so the table has a single writer.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    spec = shop.spec("customers")
    bronze_df = shop.stream("bronze_customers").withColumn("source", lit("bronze"))
    extract_df = shop.stream("customer_extracts").withColumn("source", lit("extract"))
    combined_df = spec.valid(
        stack(bronze_df, extract_df.withColumnRenamed("customer_id", "cust_id"))
    )
    silver = workspace.table("silver_all_customers", spec.partition_by)
    process_available(
        combined_df.select(
            "customer_id", "email", "age", "country", "updated_at", "tier", "source"
        ),
        workspace.progress("all_customers"),
        lambda batch_df, batch: upsert(silver, batch_df, spec.versioning, batch),
    )
    return silver.read()


UPSERT_TWO_SOURCES_SQL = f"""
WITH {CUSTOMERS_SQL},
rivals AS (
    SELECT *, NULL AS tier, 'bronze' AS source FROM valid_customers
    UNION ALL
    SELECT customer_id, trim(email, ' '), NULL, {COUNTRY_SQL}, updated_at, tier, 'extract'
    FROM customer_extracts WHERE customer_id IS NOT NULL AND email IS NOT NULL)
FROM rivals
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY {NEWEST_CUSTOMER_SQL}, tier DESC NULLS LAST, source DESC) = 1
"""


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customers change feed from upserting rows dated March onward."""
    shop = Shop(spark, data_dir)
    raw_df = shop.raw("customers")
    is_recent = (col("updated_at") >= start_of_day("2025-03-01")).eqNullSafe(True)
    workspace = Workspace(spark)
    spec = shop.spec("customers")
    Refinery(workspace, spec.storing(SILVER)).load(raw_df.filter(~is_recent))
    pipeline = Refinery(workspace, spec.storing(SILVER, CHANGES))
    pipeline.load(raw_df.filter(is_recent))
    return pipeline.changes.read().drop(
        *AUDIT_COLUMNS, COMMIT_VERSION, COMMIT_TIMESTAMP
    )


SILVER_CHANGE_FEED_SQL = f"""
WITH {CUSTOMERS_SQL},
earlier AS (
    FROM valid_customers WHERE (updated_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00') IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_CUSTOMER_SQL}) = 1)
SELECT *, if(customer_id IN (SELECT customer_id FROM earlier), 'update_postimage', 'insert')
    AS _change_type
FROM (FROM current_customers EXCEPT FROM earlier)
UNION ALL SELECT *, 'update_preimage' FROM (FROM earlier EXCEPT FROM current_customers)
"""


WITHDRAWN_DAY = "2025-04-03"


def withdraw_order_files(
    spark: SparkSession, data_dir: str, day: str = WITHDRAWN_DAY
) -> DataFrame:
    """Merge the order files, roll back one day's files, and report each order's ``outcome``.

    An order is ``reverted`` to its latest remaining version, ``removed`` if none remains, or
    ``kept`` if it is unchanged.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    lines_df = shop.read("order_json_lines").withColumnRenamed("file_name", ORIGIN)
    pipeline = Refinery(workspace, shop.spec("orders").storing(STAGING, SILVER))
    with workspace:
        records_df = workspace.materialize(
            ORDER_FILE_FORMAT.records(lines_df, "line_text", ORIGIN)
        )
        pipeline.load(stack(shop.raw("orders"), records_df))
    before_df = pipeline.silver.read().alias("old")

    landing_dates_df = lines_df.groupBy(ORIGIN).agg(
        to_date(F.min("landed_at")).alias("day")
    )
    pipeline.withdraw(landing_dates_df.filter(col("day") == day).select(ORIGIN))
    after_df = pipeline.silver.read().withColumn("remains", lit(True)).alias("new")

    value_cols = ["customer_id", "amount", "status", "order_timestamp"]
    outcome = when(isnull("remains"), "removed").when(
        null_safe_equal("old", "new", value_cols), "kept"
    )
    report_cols = [
        *(f"new.{name}" for name in value_cols),
        outcome.otherwise("reverted").alias("outcome"),
    ]
    return before_df.join(after_df, "order_id", "left").select("order_id", *report_cols)


WITHDRAW_ORDER_FILES_SQL = f"""
WITH {ORDER_RECORDS_SQL},
withdrawn AS (
    SELECT file_name FROM order_json_lines GROUP BY file_name
    HAVING CAST(min(landed_at) AT TIME ZONE 'UTC' AS DATE) = DATE '{WITHDRAWN_DAY}'),
versions AS (
    FROM (SELECT {ORDER_COLUMNS_SQL}, file_name
        FROM (FROM bronze_orders UNION ALL BY NAME FROM order_records))
    WHERE order_id IS NOT NULL AND amount > 0),
held AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_ORDER_SQL}) = 1),
remaining AS (
    FROM versions ANTI JOIN withdrawn USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_ORDER_SQL}) = 1)
SELECT h.order_id, r.customer_id, r.amount, r.status, r.order_timestamp,
    CASE WHEN r.order_id IS NULL THEN 'removed'
        WHEN (h.customer_id, h.amount, h.status, h.order_timestamp)
            IS DISTINCT FROM (r.customer_id, r.amount, r.status, r.order_timestamp) THEN 'reverted'
        ELSE 'kept' END AS outcome
FROM held h LEFT JOIN remaining r ON h.order_id = r.order_id
"""
