"""Point-in-time queries and change analysis over customer and order version history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import history
from cupel.shop.tables import (
    CUSTOMERS_SQL,
    NEWEST_CUSTOMER_SQL,
    NEWEST_ORDER_SQL,
    ORDERS_SQL,
    Shop,
    start_of_day,
)
from cupel.sources.workspace import Workspace

MONTH_STARTS = (date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1))
QUARTER = (date(2025, 1, 1), date(2025, 3, 31))

_CUSTOMER_VERSIONS_SQL = f"""
versions AS (
    FROM valid_customers WHERE updated_at IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at ORDER BY {NEWEST_CUSTOMER_SQL}) = 1)"""


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the customer table as of the start of each month of the quarter."""
    shop = Shop(spark, data_dir)
    customers = shop.valid("customers")
    versioning = shop.spec("customers").versioning
    return history.snapshots_as_of(customers, versioning, MONTH_STARTS)


CUSTOMERS_AS_OF_SQL = f"WITH {CUSTOMERS_SQL}" + "UNION ALL".join(f"""
    SELECT DATE '{day}' AS as_of_date, * FROM valid_customers
    WHERE updated_at <= TIMESTAMPTZ '{day} 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_CUSTOMER_SQL}) = 1
    """ for day in MONTH_STARTS)


def orders_with_customer_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current order to its customer's email and country as of the order timestamp."""
    shop = Shop(spark, data_dir)
    orders = Workspace(spark).materialize(
        shop.current("orders").drop("status", "order_date")
    )
    customer_columns = {
        "email": "email",
        "country": "country",
        "customer_updated_at": "updated_at",
    }
    customers = shop.valid("customers")
    versioning = shop.spec("customers").versioning
    return history.as_of_join(
        orders, "order_timestamp", customers, versioning, customer_columns
    )


ORDERS_WITH_CUSTOMER_AT_ORDER_TIME_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}, {_CUSTOMER_VERSIONS_SQL}
SELECT order_id, o.customer_id, amount, order_timestamp, email, country,
    updated_at AS customer_updated_at
FROM current_orders o
ASOF LEFT JOIN versions v ON o.customer_id = v.customer_id AND order_timestamp >= updated_at
"""


def detect_changed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer versions that changed the email, age or country, not just the timestamp."""
    shop = Shop(spark, data_dir)
    customers = shop.valid("customers")
    versioning = shop.spec("customers").versioning
    return history.changed_versions(customers, versioning, ["email", "age", "country"])


DETECT_CHANGED_VERSIONS_SQL = f"""
WITH {CUSTOMERS_SQL}, {_CUSTOMER_VERSIONS_SQL}
SELECT *,
    md5(concat_ws('||', email, coalesce(CAST(age AS VARCHAR), 'NULL'), country)) AS content_hash,
    lag(content_hash) OVER (PARTITION BY customer_id ORDER BY updated_at) AS previous_hash
FROM versions QUALIFY content_hash IS DISTINCT FROM previous_hash
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of transitions between each pair of order statuses."""
    shop = Shop(spark, data_dir)
    return history.transitions(
        shop.valid("orders"), shop.spec("orders").versioning, "status"
    )


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH {ORDERS_SQL},
versions AS (
    FROM valid_orders WHERE order_timestamp IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_timestamp ORDER BY {NEWEST_ORDER_SQL}) = 1),
moves AS (
    SELECT lag(status) OVER own AS from_status, status AS to_status,
        (epoch_us(order_timestamp) - lag(epoch_us(order_timestamp)) OVER own) / 1e6 AS took
    FROM versions WINDOW own AS (PARTITION BY order_id ORDER BY order_timestamp))
SELECT from_status, to_status, count(*) AS transitions, avg(took) AS mean_seconds,
    max(took) AS max_seconds
FROM moves WHERE from_status <> to_status GROUP BY ALL
"""


def daily_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status as of the end of each day of the quarter."""
    shop = Shop(spark, data_dir)
    versioning = shop.spec("orders").versioning
    counts = history.daily_state_counts(
        shop.valid("orders"), versioning, "status", *QUARTER
    )
    return counts.withColumnRenamed("keys", "order_count")


DAILY_ORDERS_BY_STATUS_SQL = f"""
WITH {ORDERS_SQL},
days AS (SELECT DATE '2025-01-01' + CAST(range AS INT) AS report_date FROM range(90)),
states AS (
    SELECT report_date, status FROM days JOIN valid_orders ON order_date <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, order_id ORDER BY {NEWEST_ORDER_SQL}) = 1)
SELECT *, count(*) AS order_count FROM states GROUP BY ALL
"""


def compact_version_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a compacted order log: each order's latest pre-March version and all later versions."""
    shop = Shop(spark, data_dir)
    order_log = shop.valid("orders").drop("order_date")
    versioning = shop.spec("orders").versioning
    compacted_table = Workspace(spark, work_dir).table("orders_compacted")
    compacted_table.replace(
        history.compact_log(order_log, versioning, start_of_day("2025-03-01"))
    )
    return compacted_table.read()


COMPACT_VERSION_LOG_SQL = f"""
WITH {ORDERS_SQL}
SELECT * EXCLUDE (order_date), count(*) AS source_rows
FROM valid_orders WHERE order_date >= DATE '2025-03-01' GROUP BY ALL
UNION ALL
SELECT * EXCLUDE (order_date), count(*) OVER (PARTITION BY order_id)
FROM valid_orders WHERE order_date IS NULL OR order_date < DATE '2025-03-01'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_ORDER_SQL}) = 1
"""


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting versions of an order with the same timestamp, to investigate upstream."""
    shop = Shop(spark, data_dir)
    return history.find_version_conflicts(
        shop.valid("orders"), shop.spec("orders").versioning
    )


SEQUENCE_CONFLICTS_SQL = f"""
WITH {ORDERS_SQL}
SELECT order_id, order_timestamp, count(DISTINCT (customer_id, amount, status)) AS variants,
    count(*) AS row_count,
    order_timestamp IS NOT DISTINCT FROM max(order_timestamp) OVER (PARTITION BY order_id)
        AS decides_current
FROM valid_orders GROUP BY order_id, order_timestamp QUALIFY variants > 1
"""
