"""Reports that join the refined tables.

Each side is reduced to a few rows per join key before the join, which avoids skew from a guest
account that holds a large share of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    isnull,
    trunc,
    when,
    zeroifnull,
)

from cupel.operators.dedup import Versioning
from cupel.shop.dedup import LINE_KEY
from cupel.shop.tables import CUSTOMERS_SQL, ORDERS_SQL, Shop

_AMOUNT_TOLERANCE = 0.005


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by month and current buyer country (null if unknown)."""
    shop = Shop(spark, data_dir)
    customer_totals_df = (
        shop.current("orders")
        .groupBy("customer_id", trunc("order_date", "month").alias("order_month"))
        .agg(count("*").alias("orders"), F.sum("amount").alias("amount"))
    )
    return (
        customer_totals_df.join(shop.current("customers"), "customer_id", "left")
        .groupBy("country", "order_month")
        .agg(
            F.sum("orders").alias("order_count"),
            count("customer_id").alias("buyer_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


REVENUE_BY_COUNTRY_MONTH_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}
SELECT country, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS buyer_count, sum(amount) AS total_amount
FROM current_orders LEFT JOIN current_customers USING (customer_id) GROUP BY ALL
"""


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current order totals for each customer missing from silver, and why it is missing."""
    shop = Shop(spark, data_dir)
    spec = shop.spec("customers")
    source_customers_df = (
        spec.cleaned(shop.raw("customers"))
        .groupBy("customer_id")
        .agg(bool_and(spec.rules.breaks("drop")).alias("dropped"))
    )
    reason = when(isnull("customer_id"), "no_id").when(col("dropped"), "dropped")
    return (
        shop.current("orders")
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"), F.sum("amount").alias("total_amount"))
        .join(source_customers_df, "customer_id", "left")
        .filter("dropped IS NOT FALSE")
        .withColumn("reason", reason.otherwise("never_seen"))
        .select("customer_id", "reason", "order_count", "total_amount")
    )


ORPHAN_ORDERS_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}
SELECT customer_id,
    CASE WHEN customer_id IS NULL THEN 'no_id'
        WHEN customer_id IN (SELECT cust_id FROM bronze_customers) THEN 'dropped'
        ELSE 'never_seen' END AS reason,
    count(*) AS order_count, sum(amount) AS total_amount
FROM current_orders ANTI JOIN current_customers USING (customer_id) GROUP BY customer_id
"""


def reconcile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current order with lines, check whether its non-deleted lines sum to its amount."""
    shop = Shop(spark, data_dir)
    order_by = ["version_number", "updated_at", "is_deleted", "quantity", "unit_price"]
    lines_df = (
        shop.raw("order_lines").dropna(subset=LINE_KEY).select(*LINE_KEY, *order_by)
    )
    is_active = ~col("is_deleted").eqNullSafe(True)
    line_totals_df = (
        Versioning(LINE_KEY, order_by)
        .current(lines_df)
        .groupBy("order_id")
        .agg(
            count_if(is_active).alias("live_lines"),
            zeroifnull(F.sum(when(is_active, expr("quantity * unit_price")))).alias(
                "line_total"
            ),
        )
    )
    orders_df = shop.current("orders").select("order_id", "amount")
    is_balanced = F.abs(col("amount") - col("line_total")) < _AMOUNT_TOLERANCE
    return orders_df.join(line_totals_df, "order_id").withColumn(
        "balanced", is_balanced
    )


RECONCILE_ORDER_LINES_SQL = f"""
WITH {ORDERS_SQL},
lines AS (
    SELECT order_id, is_deleted IS NOT TRUE AS live,
        quantity * CAST(unit_price AS DECIMAL(19, 2)) AS total
    FROM bronze_order_lines WHERE line_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, line_item_id
        ORDER BY version_number DESC NULLS LAST, updated_at DESC NULLS LAST,
            is_deleted DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) = 1)
SELECT order_id, amount, count(*) FILTER (live) AS live_lines,
    CAST(coalesce(sum(total) FILTER (live), 0) AS DECIMAL(31, 2)) AS line_total,
    abs(amount - line_total) < 0.005 AS balanced
FROM current_orders JOIN lines USING (order_id) GROUP BY order_id, amount
"""
