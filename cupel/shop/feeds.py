"""Jobs for the external customer systems: one sends a change feed, the other full exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when, zeroifnull

from cupel.operators.changes import COMMIT_TIMESTAMP, diff_exports
from cupel.operators.dedup import Versioning
from cupel.operators.feeds import ChangeFeed
from cupel.operators.skew import skew_join
from cupel.session import run_concurrently
from cupel.shop.tables import NEWEST_CUSTOMER_SQL, Shop, start_of_day
from cupel.sources.stored import Batch
from cupel.sources.workspace import Workspace
from cupel.streaming.runner import process_available, stream_in_batches
from cupel.streaming.sinks import apply_feed

CUSTOMER_FEED = ChangeFeed(keys=["customer_id"], tie_break=["updated_at"])

_EVENTS_SQL = """
events AS (
    SELECT *, _change_type IS NOT DISTINCT FROM 'delete' AS deleted FROM customer_feed
    WHERE customer_id IS NOT NULL AND _change_type IS DISTINCT FROM 'update_preimage')"""
_DECIDING_SQL = f"ORDER BY _commit_version DESC, deleted DESC, {NEWEST_CUSTOMER_SQL}"
_VALUES_SQL = "customer_id, email, age, country, updated_at"


def apply_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the customer change feed to a replica table and return the active customers."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    replica = workspace.table("customer_replica")

    def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
        apply_feed(replica, batch_df, CUSTOMER_FEED, batch)

    feed = stream_in_batches(workspace, shop.path("customer_feed"))
    process_available(feed, workspace.progress("customer_replica"), apply_batch)
    return CUSTOMER_FEED.live(replica.read()).drop(COMMIT_TIMESTAMP)


APPLY_CHANGE_FEED_SQL = f"""
WITH {_EVENTS_SQL}
SELECT {_VALUES_SQL}, _commit_version FROM events
QUALIFY NOT deleted AND row_number() OVER (PARTITION BY customer_id {_DECIDING_SQL}) = 1
"""


def feed_history_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history with commit version ranges. A delete closes the range."""
    return CUSTOMER_FEED.history(Shop(spark, data_dir).read("customer_feed"))


FEED_HISTORY_WITH_DELETES_SQL = f"""
WITH {_EVENTS_SQL},
commits AS (
    FROM events
    QUALIFY row_number() OVER (PARTITION BY customer_id, _commit_version {_DECIDING_SQL}) = 1)
SELECT {_VALUES_SQL}, _commit_version AS from_version, lead(_commit_version) OVER own AS to_version,
    lead(if(deleted, 'delete', 'update')) OVER own AS ended_by
FROM commits WINDOW own AS (PARTITION BY customer_id ORDER BY _commit_version) QUALIFY NOT deleted
"""


def feed_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change per customer to catch up a consumer that stopped after January."""
    is_consumed = col(COMMIT_TIMESTAMP) < start_of_day("2025-02-01")
    return CUSTOMER_FEED.net_changes(
        Shop(spark, data_dir).read("customer_feed"), is_consumed
    )


FEED_NET_CHANGES_SQL = f"""
WITH {_EVENTS_SQL},
earlier AS (
    SELECT {_VALUES_SQL} FROM events WHERE _commit_timestamp < TIMESTAMPTZ '2025-02-01 00:00:00+00'
    QUALIFY NOT deleted AND row_number() OVER (PARTITION BY customer_id {_DECIDING_SQL}) = 1),
later AS (
    SELECT {_VALUES_SQL} FROM events
    QUALIFY NOT deleted AND row_number() OVER (PARTITION BY customer_id {_DECIDING_SQL}) = 1)
SELECT *, if(customer_id IN (SELECT customer_id FROM earlier), 'update', 'insert') AS net_change
FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'delete' FROM earlier ANTI JOIN later USING (customer_id)
"""


def feed_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that indicate missing change feed rows, for review before applying the feed."""
    return CUSTOMER_FEED.gaps(Shop(spark, data_dir).read("customer_feed"))


FEED_GAP_AUDIT_SQL = """
WITH commits AS (
    SELECT customer_id, _commit_version, list(DISTINCT coalesce(_change_type, 'insert')) AS kinds
    FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY ALL),
facts AS (
    SELECT *, 'update_preimage' IN kinds AS pre, 'update_postimage' IN kinds AS post,
        lag('delete' NOT IN kinds, 1, false)
            OVER (PARTITION BY customer_id ORDER BY _commit_version) AS existed
    FROM commits),
findings AS (
    SELECT customer_id, _commit_version, unnest([
        if(post AND NOT pre, 'missing_preimage', NULL),
        if(pre AND NOT post, 'missing_postimage', NULL),
        if((pre OR post OR 'delete' IN kinds) AND NOT existed, 'change_without_row', NULL),
        if('insert' IN kinds AND existed, 'insert_over_row', NULL)]) AS problem
    FROM facts)
FROM findings WHERE problem IS NOT NULL
"""


def extract_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes by diffing consecutive full customer exports."""
    exports = Shop(spark, data_dir).read("customer_extracts")
    tracked_cols = ["country", "email", "tier", "record_state"]
    versioning = Versioning("customer_id", "updated_at")
    changes = diff_exports(exports, "extract_date", versioning, tracked_cols)
    return changes.select("extract_date", "customer_id", "_change_type", *tracked_cols)


EXTRACT_CHANGE_FEED_SQL = """
WITH listed AS (
    SELECT extract_date, customer_id, struct_pack(country, email, tier, record_state) AS state
    FROM customer_extracts WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY extract_date, customer_id
        ORDER BY updated_at DESC NULLS LAST, country DESC NULLS LAST, email DESC NULLS LAST,
            tier DESC NULLS LAST, record_state DESC NULLS LAST) = 1),
exports AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM customer_extracts GROUP BY extract_date),
carried AS (
    SELECT next_date AS extract_date, customer_id, state AS old
    FROM listed JOIN exports USING (extract_date) WHERE next_date IS NOT NULL),
changed AS (
    FROM listed FULL JOIN carried USING (extract_date, customer_id)
    WHERE state IS DISTINCT FROM old)
SELECT extract_date, customer_id, if(old IS NULL, 'insert', 'update_postimage') AS _change_type,
    state.*
FROM changed WHERE state IS NOT NULL
UNION ALL
SELECT extract_date, customer_id, if(state IS NULL, 'delete', 'update_preimage'), old.*
FROM changed WHERE old IS NOT NULL
"""


def purge_deleted_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write copies of the raw tables without the customers whose latest feed event is a delete.

    Their customer rows are removed and their orders are kept with a null ``customer_id``. Returns
    the affected row counts for each purged customer.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    customers = shop.raw("customers")
    orders = shop.raw("orders")
    deleted_keys = workspace.materialize(
        CUSTOMER_FEED.deleted_keys(shop.read("customer_feed"))
    )

    def remove_customers() -> None:
        ids = deleted_keys.selectExpr("customer_id AS cust_id")
        workspace.table("customers_purged").replace(
            skew_join(customers, ids, ["cust_id"], "anti")
        )

    def detach_orders() -> None:
        masked_id = when(isnull("deleted_in_version"), col("customer_id"))
        masked_df = skew_join(orders, deleted_keys, ["customer_id"]).withColumn(
            "customer_id", masked_id
        )
        workspace.table("orders_purged").replace(masked_df.select(orders.columns))

    run_concurrently(spark, [remove_customers, detach_orders])
    version_counts = (
        customers.groupBy(col("cust_id").alias("customer_id")).count().alias("versions")
    )
    order_counts = orders.groupBy("customer_id").count().alias("bought")
    return (
        deleted_keys.join(version_counts, "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .select(
            *deleted_keys.columns,
            zeroifnull("versions.count").alias("customer_rows_removed"),
            zeroifnull("bought.count").alias("order_rows_detached"),
        )
    )


PURGE_DELETED_CUSTOMERS_SQL = """
WITH purged AS (
    SELECT DISTINCT customer_id, _commit_version AS deleted_in_version
    FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY _change_type = 'delete'
        AND _commit_version = max(_commit_version) OVER (PARTITION BY customer_id))
SELECT *,
    (SELECT count(*) FROM bronze_customers WHERE cust_id = p.customer_id) AS customer_rows_removed,
    (SELECT count(*) FROM bronze_orders WHERE customer_id = p.customer_id) AS order_rows_detached
FROM purged p
"""
