"""Deduplication of raw rows by key, covering each ordering and delete-handling mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from cupel.operators.dedup import FEED_DELETES, Dedup, Deletes, Prefer, with_fingerprint
from cupel.operators.steps import stack
from cupel.session import run_concurrently
from cupel.shop.tables import DATE_SQL, TIME_SQL, Shop, order_time
from cupel.sources.workspace import Workspace

LINE_KEY = ("order_id", "line_item_id")


def _with_row_hash_sql(source: str, columns: str, times: str = "") -> str:
    """Build SQL that adds a row hash to ``source``. Column lists are space-separated."""

    def to_string_sql(name: str) -> str:
        tz_clause = " AT TIME ZONE 'UTC'" if name in times.split() else ""
        return f"coalesce(CAST({name}{tz_clause} AS VARCHAR), 'NULL')"

    fields = ", ".join(map(to_string_sql, columns.split()))
    return f"SELECT *, md5(concat_ws('||', {fields})) AS _dedup_row_hash FROM {source}"


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row hash to each order line for downstream change detection."""
    return with_fingerprint(Shop(spark, data_dir).raw("order_lines"))


ROW_HASH_SQL = _with_row_hash_sql(
    "bronze_order_lines",
    "order_id line_item_id sku quantity unit_price note updated_at version_number is_deleted",
    times="updated_at",
)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row for each customer, breaking ties by the smallest row hash."""
    return (
        Shop(spark, data_dir).raw("customers").transform(Dedup("cust_id", "updated_at"))
    )


DEDUP_LATEST_SQL = f"""
{_with_row_hash_sql("bronze_customers", "cust_id email age country updated_at", "updated_at")}
QUALIFY row_number() OVER (
    PARTITION BY cust_id ORDER BY updated_at DESC NULLS LAST, _dedup_row_hash) = 1
"""


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest order row. Null or unparseable timestamps sort last."""
    orders = (
        Shop(spark, data_dir).raw("orders").withColumn("order_timestamp", order_time())
    )
    return orders.transform(
        Dedup("customer_id", Prefer("order_timestamp", highest=False))
    )


_ORDER_COLUMNS = "order_id customer_id amount status order_timestamp"

DEDUP_EARLIEST_SQL = f"""
WITH timed AS (SELECT * REPLACE ({TIME_SQL} AS order_timestamp) FROM bronze_orders)
{_with_row_hash_sql("timed", _ORDER_COLUMNS, "order_timestamp")}
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY order_timestamp NULLS LAST, _dedup_row_hash) = 1
"""


def dedup_hash_tiebreak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row from each order's latest day, breaking the frequent ties deterministically."""
    orders = (
        Shop(spark, data_dir)
        .raw("orders")
        .withColumn("order_date", to_date(order_time()))
    )
    return orders.transform(Dedup("order_id", "order_date"))


DEDUP_HASH_TIEBREAK_SQL = f"""
WITH dated AS (SELECT *, {DATE_SQL} AS order_date FROM bronze_orders)
{_with_row_hash_sql("dated", _ORDER_COLUMNS + " order_date")}
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY order_date DESC NULLS LAST, _dedup_row_hash) = 1
"""


def dedup_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line, by update time and then by version number."""
    order_lines = Shop(spark, data_dir).raw("order_lines")
    return order_lines.transform(Dedup(LINE_KEY, ["updated_at", "version_number"]))


DEDUP_COMPOSITE_SQL = f"""
{ROW_HASH_SQL}
QUALIFY row_number() OVER (PARTITION BY order_id, line_item_id
    ORDER BY updated_at DESC NULLS LAST, version_number DESC NULLS LAST, _dedup_row_hash) = 1
"""


def dedup_null_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line, treating a null update time as the latest."""
    ordering = [Prefer("updated_at", null_wins=True), "version_number"]
    return Shop(spark, data_dir).raw("order_lines").transform(Dedup(LINE_KEY, ordering))


DEDUP_NULL_WINS_SQL = f"""
{ROW_HASH_SQL}
QUALIFY row_number() OVER (PARTITION BY order_id, line_item_id
    ORDER BY updated_at DESC NULLS FIRST, version_number DESC NULLS LAST, _dedup_row_hash) = 1
"""


def dedup_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each order line's latest active version, and all soft deletes for consumers to apply."""
    order_lines = Shop(spark, data_dir).raw("order_lines")
    return order_lines.transform(Dedup(LINE_KEY, "updated_at", Deletes("is_deleted")))


DEDUP_SOFT_DELETE_SQL = f"""
{ROW_HASH_SQL} WHERE NOT is_deleted
QUALIFY row_number() OVER (
    PARTITION BY order_id, line_item_id ORDER BY updated_at DESC NULLS LAST, _dedup_row_hash) = 1
UNION ALL SELECT *, NULL FROM bronze_order_lines WHERE is_deleted
"""


def dedup_hard_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest non-delete change feed row, plus all delete rows."""
    feed = Shop(spark, data_dir).read("customer_feed")
    return feed.transform(Dedup("customer_id", "updated_at", FEED_DELETES))


_FEED_COLUMNS = "customer_id email age country updated_at _change_type _commit_version _commit_timestamp"

DEDUP_HARD_DELETE_SQL = f"""
{_with_row_hash_sql("customer_feed", _FEED_COLUMNS, "updated_at _commit_timestamp")}
WHERE _change_type <> 'delete'
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _dedup_row_hash) = 1
UNION ALL SELECT *, NULL FROM customer_feed WHERE _change_type = 'delete'
"""


def dedup_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active order lines, dropping any line whose latest version is a delete."""
    deletes = Deletes("is_deleted", remove_key=True, null_is_live=True)
    order_lines = Shop(spark, data_dir).raw("order_lines")
    return order_lines.transform(
        Dedup(LINE_KEY, ["version_number", "updated_at"], deletes)
    )


DEDUP_APPLY_DELETES_SQL = f"""
{ROW_HASH_SQL}
QUALIFY is_deleted IS NOT TRUE AND row_number() OVER (PARTITION BY order_id, line_item_id
    ORDER BY version_number DESC NULLS LAST, updated_at DESC NULLS LAST, _dedup_row_hash) = 1
"""

EXPORT_DEDUP_CONFIG = {
    "keys": ["customer_id"],
    "sequence": ["updated_at", {"column": "extract_date", "highest": False}],
    "deletes": {"column": "record_state", "value": "D"},
    "fingerprint": False,
}


def dedup_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest export of each customer's latest update, plus all exported deletes.

    No row hash is added, so any remaining ties are broken nondeterministically.
    """
    exports = Shop(spark, data_dir).read("customer_extracts")
    return exports.transform(Dedup.from_config(EXPORT_DEDUP_CONFIG))


def split_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feed deletes and upserts to separate tables and return both, tagged by ``route``."""
    ws = Workspace(spark)
    deletes, upserts = FEED_DELETES.split(Shop(spark, data_dir).read("customer_feed"))
    routes = {
        "delete": ws.table("customer_deletes"),
        "upsert": ws.table("customer_upserts"),
    }
    run_concurrently(
        spark,
        [
            lambda: routes["delete"].append(deletes),
            lambda: routes["upsert"].append(upserts),
        ],
    )
    return stack(
        *[table.read().withColumn("route", lit(name)) for name, table in routes.items()]
    )


SPLIT_DELETES_SQL = """
SELECT *, if(_change_type = 'delete', 'delete', 'upsert') AS route
FROM customer_feed WHERE _change_type IS NOT NULL
"""
