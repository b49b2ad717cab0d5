"""Data profiling for the raw tables: counts, version listings and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, to_date

from cupel.operators import sketches
from cupel.operators.profiling import (
    summarize_load,
    profile_text_columns,
    versions_per_key,
)
from cupel.operators.ranking import sorted_with_rank
from cupel.shop.tables import (
    AMOUNT_SQL,
    Shop,
    parse_order_amount,
    order_time,
    union_table_reports,
)


def profile_bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity-check a customer load by counting rows, distinct IDs, null IDs and null emails."""
    customers = Shop(spark, data_dir).raw("customers")
    summary = summarize_load(customers, "cust_id", {"null_emails": isnull("email")})
    return union_table_reports(
        {"customers": summary.withColumnRenamed("distinct_keys", "distinct_cust_ids")}
    )


PROFILE_BRONZE_CUSTOMERS_SQL = """
SELECT 'customers' AS table_name, count(*) AS total_rows,
    count(DISTINCT cust_id) AS distinct_cust_ids,
    nullif(total_rows - count(cust_id), 0) AS null_keys,
    nullif(total_rows - count(email), 0) AS null_emails
FROM bronze_customers
"""


def profile_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity-check an order load by counting rows, distinct IDs, null IDs and invalid amounts."""
    is_invalid_amount = isnull("amount") | (parse_order_amount() <= 0)
    orders = Shop(spark, data_dir).raw("orders")
    summary = summarize_load(orders, "order_id", {"bad_amounts": is_invalid_amount})
    return union_table_reports(
        {"orders": summary.withColumnRenamed("distinct_keys", "distinct_order_ids")}
    )


PROFILE_BRONZE_ORDERS_SQL = f"""
SELECT 'orders' AS table_name, count(*) AS total_rows,
    count(DISTINCT order_id) AS distinct_order_ids,
    nullif(total_rows - count(order_id), 0) AS null_keys,
    nullif(count(*) FILTER (amount IS NULL OR ({AMOUNT_SQL}) <= 0), 0) AS bad_amounts
FROM bronze_orders
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality and length of raw string columns to guide a table spec."""
    shop = Shop(spark, data_dir)
    return union_table_reports(
        {name: profile_text_columns(shop.raw(name)) for name in ("customers", "orders")}
    )


_TEXT_COLUMNS = {
    "customers": ["cust_id", "email", "age", "country"],
    "orders": ["order_id", "customer_id", "amount", "status", "order_timestamp"],
}

PROFILE_COLUMNS_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows,
        count(*) FILTER (trim({column}, ' ') = '') AS blank_rows,
        count(DISTINCT {column}) AS distinct_values, CAST(max(length({column})) AS INT) AS max_length
    FROM bronze_{table}
    """ for table, columns in _TEXT_COLUMNS.items() for column in columns)


def profile_versions_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of versions per customer and order, with duplicate row counts."""
    shop = Shop(spark, data_dir)
    keys = {"customers": "cust_id", "orders": "order_id"}
    return union_table_reports(
        {name: versions_per_key(shop.raw(name), [key]) for name, key in keys.items()}
    )


PROFILE_VERSIONS_PER_KEY_SQL = """
WITH per_key AS (
    SELECT 'customers' AS table_name, count(DISTINCT c) AS versions, count(*) AS n
    FROM bronze_customers c WHERE cust_id IS NOT NULL GROUP BY cust_id
    UNION ALL
    SELECT 'orders', count(DISTINCT o), count(*)
    FROM bronze_orders o WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT table_name, versions, count(*) AS key_count, CAST(sum(n) AS BIGINT) AS total_rows,
    CAST(sum(n - versions) AS BIGINT) AS repeated_rows
FROM per_key GROUP BY ALL
"""


def list_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw customer rows, sorted and ranked by customer ID and update time."""
    return sorted_with_rank(
        Shop(spark, data_dir).raw("customers"), ["cust_id", "updated_at"]
    )


LIST_CUSTOMER_VERSIONS_SQL = """
SELECT *, rank() OVER (ORDER BY cust_id NULLS FIRST, updated_at NULLS FIRST) AS sort_rank
FROM bronze_customers ORDER BY sort_rank
"""


def list_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order rows, sorted and ranked by order ID and unparsed timestamp string."""
    return sorted_with_rank(
        Shop(spark, data_dir).raw("orders"), ["order_id", "order_timestamp"]
    )


LIST_ORDER_VERSIONS_SQL = """
SELECT *, rank() OVER (ORDER BY order_id NULLS FIRST, order_timestamp NULLS FIRST) AS sort_rank
FROM bronze_orders ORDER BY sort_rank
"""


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers in raw orders, per ``day`` and overall (``all``)."""
    orders = (
        Shop(spark, data_dir)
        .raw("orders")
        .withColumn("order_date", to_date(order_time()))
    )
    count_columns = {"approx_orders": "order_id", "approx_customers": "customer_id"}
    return sketches.approx_distinct_counts(
        orders, "order_date", count_columns
    ).selectExpr(
        "if(overall, 'all', 'day') AS scope", "order_date", "total_rows", *count_columns
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p01, p50 and p99 order amounts, for setting thresholds and detecting drift."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return sketches.approx_quantiles(
        Shop(spark, data_dir).valid("orders"), "order_date", "amount", quantiles
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in at least 1% of a raw table's rows, e.g. from a shared account or retry loop."""
    shop = Shop(spark, data_dir)
    customer_hot_keys = sketches.frequent_values(shop.raw("customers"), ["cust_id"])
    order_hot_keys = sketches.frequent_values(
        shop.raw("orders"), ["order_id", "customer_id"]
    )
    return customer_hot_keys.union(order_hot_keys)
