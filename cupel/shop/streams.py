"""Streaming jobs that maintain deduplicated rows, aggregates and enriched orders per micro-batch.

When rerun with the same ``work_dir``, a job processes only the rows that arrived since its last run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, trunc, upper

from cupel.functions.hashing import ROW_HASH
from cupel.operators.changes import COMMIT_TIMESTAMP, DELETE, PREIMAGE
from cupel.operators.dedup import Prefer, Versioning, with_fingerprint
from cupel.operators.feeds import is_change_type
from cupel.operators.rules import DROP
from cupel.operators.skew import skew_join
from cupel.shop.dedup import DEDUP_COMPOSITE_SQL, LINE_KEY
from cupel.shop.feeds import CUSTOMER_FEED
from cupel.shop.tables import COUNTRY_SQL, CUSTOMERS_SQL, ORDERS_SQL, Shop, order_time
from cupel.sources.stored import Batch
from cupel.sources.workspace import Workspace
from cupel.streaming.runner import process_available, stream_in_batches
from cupel.streaming.sinks import (
    merge_aggregates,
    append_deduplicated,
    upsert,
    upsert_with_summary,
)


def stream_drop_redelivered_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw order rows across batches, no matter how late a duplicate arrives."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    orders_table = workspace.table("orders_delivered", ["order_week"])

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        with_week_df = batch_df.withColumn("order_week", trunc(order_time(), "week"))
        append_deduplicated(orders_table, with_week_df, batch)

    process_available(
        shop.stream("bronze_orders"),
        workspace.progress("orders_delivered"),
        append_batch,
    )
    return orders_table.read().drop("order_week")


STREAM_DROP_REDELIVERED_ROWS_SQL = "SELECT DISTINCT * FROM bronze_orders"


def stream_dedup_order_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each order line, matching the result of batch deduplication."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    deduplicated_table = workspace.table("order_lines_deduplicated")
    order_by = ["updated_at", "version_number", Prefer(ROW_HASH, highest=False)]

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        keyed_df = batch_df.dropna(subset=LINE_KEY)
        upsert(
            deduplicated_table,
            with_fingerprint(keyed_df),
            Versioning(LINE_KEY, order_by),
            batch,
        )

    lines_stream = stream_in_batches(workspace, shop.path("bronze_order_lines"))
    process_available(
        lines_stream, workspace.progress("order_lines_deduplicated"), upsert_batch
    )
    return deduplicated_table.read()


STREAM_DEDUP_ORDER_LINES_SQL = f"""
FROM ({DEDUP_COMPOSITE_SQL}) WHERE order_id IS NOT NULL AND line_item_id IS NOT NULL
"""


def stream_quality_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count data quality violations per order date to help detect bad upstream releases."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    spec = shop.spec("orders")
    quality_table = workspace.table("order_quality_by_day")
    column_by_rule = {
        "valid_order_id": "null_key_rows",
        "positive_amount": "bad_amount_rows",
        "valid_status": "null_status_rows",
    }

    def update_violation_counts(batch_df: DataFrame, batch: Batch) -> None:
        counts_df = (
            spec.cleaned(batch_df)
            .groupBy("order_date")
            .agg(
                count("*").alias("total_rows"),
                *[
                    count_if(rule.violated).alias(column_by_rule[rule.name])
                    for rule in spec.rules.rules
                ],
                count_if(spec.rules.breaks(DROP)).alias("dropped_rows"),
            )
        )
        merge_aggregates(quality_table, counts_df, ["order_date"], batch)

    process_available(
        shop.stream("bronze_orders"),
        workspace.progress("order_quality_by_day"),
        update_violation_counts,
    )
    return quality_table.read()


STREAM_QUALITY_BY_DAY_SQL = f"""
WITH {ORDERS_SQL}
SELECT order_date, count(*) AS total_rows, total_rows - count(order_id) AS null_key_rows,
    total_rows - count(*) FILTER (amount > 0) AS bad_amount_rows,
    total_rows - count(status) AS null_status_rows,
    total_rows - count(order_id) FILTER (amount > 0) AS dropped_rows
FROM cleaned_orders GROUP BY order_date
"""


def stream_country_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count customers added to and removed from each country in the deduplicated change feed."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    seen_table = workspace.table("feed_rows_seen", ["commit_week"])
    counts_table = workspace.table("country_counts")
    country = coalesce(upper("country"), lit("UNKNOWN")).alias("country")
    is_removal = is_change_type(DELETE) | is_change_type(PREIMAGE)

    def update_counts(batch: Batch, new_rows_df: DataFrame) -> None:
        added = count_if(~is_removal)
        removed = count_if(is_removal)
        counts_df = new_rows_df.groupBy(country).agg(
            added.alias("added"),
            removed.alias("removed"),
            (added - removed).alias("net_customers"),
        )
        merge_aggregates(counts_table, counts_df, ["country"], batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with_week_df = batch_df.withColumn(
            "commit_week", trunc(COMMIT_TIMESTAMP, "week")
        )
        append_deduplicated(
            seen_table,
            CUSTOMER_FEED.keyed(with_week_df),
            batch,
            on_new=partial(update_counts, batch),
        )

    process_available(
        shop.stream("customer_feed"),
        workspace.progress("country_counts"),
        process_batch,
    )
    return counts_table.read()


STREAM_COUNTRY_COUNTS_SQL = f"""
WITH moves AS (
    SELECT {COUNTRY_SQL} AS country,
        (_change_type IN ('delete', 'update_preimage')) IS TRUE AS leaves
    FROM (SELECT DISTINCT * FROM customer_feed WHERE customer_id IS NOT NULL))
SELECT country, count(*) FILTER (NOT leaves) AS added, count(*) FILTER (leaves) AS removed,
    added - removed AS net_customers
FROM moves GROUP BY country
"""


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain order counts and revenue per day and status as newer order versions are upserted."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    spec = shop.spec("orders")
    revenue_table = workspace.table("daily_revenue")
    orders_table = workspace.table("orders_counted", spec.partition_by)

    def aggregate_revenue(orders_df: DataFrame) -> DataFrame:
        return orders_df.groupBy("order_date", "status").agg(
            count("*").alias("order_count"), F.sum("amount").alias("total_amount")
        )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_with_summary(
            orders_table,
            spec.valid(batch_df),
            spec.versioning,
            revenue_table,
            aggregate_revenue,
            batch,
        )

    process_available(
        stream_in_batches(workspace, spec.bronze_path),
        workspace.progress("daily_revenue"),
        upsert_batch,
    )
    return revenue_table.read()


STREAM_DAILY_REVENUE_SQL = f"""
WITH {ORDERS_SQL}
SELECT order_date, status, count(*) AS order_count, sum(amount) AS total_amount
FROM current_orders GROUP BY ALL
"""


def stream_enrich_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich each valid order row with its customer's current country and age, and store it."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    customers_table = workspace.table("current_buyers")
    enriched_table = workspace.table("orders_enriched")
    customers_table.replace(shop.current("customers"))
    customers_df = customers_table.read().selectExpr(
        "customer_id", "true AS customer_known", "country", "age"
    )

    def enrich_batch(batch_df: DataFrame, batch: Batch) -> None:
        joined_df = skew_join(
            shop.spec("orders").valid(batch_df),
            customers_df,
            ["customer_id"],
            like=batch_df,
        )
        enriched_df = joined_df.fillna({"customer_known": False})
        enriched_table.append(
            enriched_df.select(*batch_df.columns, "customer_known", "country", "age"),
            batch,
        )

    process_available(
        shop.stream("bronze_orders"),
        workspace.progress("orders_enriched"),
        enrich_batch,
    )
    return enriched_table.read()


STREAM_ENRICH_ORDERS_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}
SELECT o.* EXCLUDE (order_date), c.customer_id IS NOT NULL AS customer_known, c.country, c.age
FROM valid_orders o LEFT JOIN current_customers c ON o.customer_id = c.customer_id
"""
