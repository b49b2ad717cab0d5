"""Audits for data quality issues that pass row-level rules but silently corrupt keyed tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from cupel.functions.emails import address
from cupel.operators import audits
from cupel.operators.rules import DROP
from cupel.operators.steps import step_type
from cupel.shop.feeds import APPLY_CHANGE_FEED_SQL, CUSTOMER_FEED
from cupel.shop.tables import (
    AGE_SQL,
    CUSTOMERS_SQL,
    NEWEST_CUSTOMER_SQL,
    ORDERS_SQL,
    Shop,
    union_table_reports,
)


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that differ only in case or padding, and so produce duplicate rows in silver."""
    shop = Shop(spark, data_dir)
    keys = {"customers": "cust_id", "orders": "order_id"}
    return union_table_reports(
        {name: audits.find_key_variants(shop.raw(name), keys[name]) for name in keys}
    )


KEY_SPELLING_VARIANTS_SQL = """
WITH spelt AS (
    SELECT 'customers' AS table_name, cust_id AS id, count(*) AS n
    FROM bronze_customers GROUP BY ALL
    UNION ALL SELECT 'orders', order_id, count(*) FROM bronze_orders GROUP BY ALL)
SELECT table_name, lower(trim(id, ' ')) AS folded_key, count(*) AS spellings,
    first(id ORDER BY n DESC, id) AS usual_spelling, max(n) AS usual_rows,
    CAST(sum(n) - max(n) AS BIGINT) AS stray_rows
FROM spelt WHERE folded_key <> '' GROUP BY table_name, folded_key HAVING spellings > 1
"""


def future_dated_keys(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Find customers and orders with a future-dated row that takes precedence over real updates.

    ``as_of`` is the cutoff date or timestamp, and defaults to the current time.
    """
    cutoff = lit(as_of or datetime.now(timezone.utc)).cast("timestamp")
    shop = Shop(spark, data_dir)

    def audit_table(name: str) -> DataFrame:
        return audits.find_future_dated_keys(
            shop.valid(name), shop.spec(name).versioning, cutoff
        )

    return union_table_reports(
        {
            "customers": audit_table("customers").withColumnRenamed(
                "customer_id", "key_value"
            ),
            "orders": audit_table("orders").withColumnRenamed("order_id", "key_value"),
        }
    )


FUTURE_DATED_KEYS_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL},
times (table_name, key_value, moment) AS (
    SELECT 'customers', customer_id, updated_at FROM valid_customers
    UNION ALL SELECT 'orders', order_id, order_timestamp FROM valid_orders),
judged AS (SELECT DISTINCT *, moment > now() AS ahead FROM times)
SELECT table_name, key_value, max(moment) AS frozen_until,
    count(*) FILTER (NOT ahead) AS hidden_versions,
    max(moment) FILTER (NOT ahead) AS latest_hidden_at
FROM judged GROUP BY ALL HAVING bool_or(ahead)
"""


def unusual_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose order row count or drop rate is anomalous compared with previous weeks."""
    shop = Shop(spark, data_dir)
    spec = shop.spec("orders")
    metrics = {
        "rows": count("*"),
        "dropped_share": avg(spec.rules.breaks(DROP).cast("int")),
    }
    return audits.find_anomalous_days(
        spec.cleaned(shop.raw("orders")), "order_date", metrics
    )


UNUSUAL_ORDER_DAYS_SQL = f"""
WITH {ORDERS_SQL},
seen AS (
    SELECT order_date, CAST(count(*) AS DOUBLE) AS "rows",
        count(*) FILTER ((order_id IS NOT NULL AND amount > 0) IS NOT TRUE) / count(*)
            AS dropped_share
    FROM cleaned_orders WHERE order_date IS NOT NULL GROUP BY order_date),
calendar AS (
    SELECT CAST(unnest(range(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) order_date
    FROM (FROM seen QUALIFY count(*) OVER (PARTITION BY date_trunc('week', order_date)) > 3)),
days AS (
    FROM seen UNION ALL SELECT order_date, 0, NULL FROM calendar ANTI JOIN seen USING (order_date))
SELECT order_date, measure, observed, median(observed) OVER weeks AS usual,
    mad(observed) OVER weeks AS spread
FROM days UNPIVOT (observed FOR measure IN ("rows", dropped_share))
WINDOW weeks AS (PARTITION BY measure ORDER BY order_date
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY count(*) OVER weeks >= 7 AND abs(observed - usual) > greatest(8 * spread, usual / 2)
"""


def compare_customer_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current customers with the change feed's active customers, column by column.

    Values are compared before nulls are filled. Emails are compared case-insensitively.
    """
    shop = Shop(spark, data_dir)
    spec = shop.spec("customers")
    steps = [step for step in spec.transformations if step_type(step) != "replace_null"]
    no_fill_spec = replace(spec, transformations=steps)
    shop_df = no_fill_spec.current(shop.raw("customers"))
    feed_df = no_fill_spec.cleaned(CUSTOMER_FEED.current(shop.read("customer_feed")))
    normalized_dfs = (
        df.withColumn("email", address(col("email"))) for df in (shop_df, feed_df)
    )
    return audits.reconcile_tables(
        *normalized_dfs, ["customer_id"], ["email", "age", "country"]
    )


COMPARE_CUSTOMER_SYSTEMS_SQL = f"""
WITH versions AS (
    SELECT cust_id AS customer_id, trim(email, ' ') AS email, {AGE_SQL} AS age,
        upper(replace(country, 'ß', 'SS')) AS country, updated_at
    FROM bronze_customers WHERE cust_id IS NOT NULL AND email IS NOT NULL),
ours AS (
    SELECT * REPLACE (lower(email) AS email) FROM (
        FROM versions
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_CUSTOMER_SQL}) = 1)),
theirs AS (
    SELECT customer_id, lower(trim(email, ' ')) AS email, age,
        upper(replace(country, 'ß', 'SS')) AS country
    FROM ({APPLY_CHANGE_FEED_SQL}))
""" + "UNION ALL".join(
    f"""
    SELECT '{name}' AS column_name,
        CASE WHEN t.customer_id IS NULL THEN 'key_only_ours'
            WHEN o.customer_id IS NULL THEN 'key_only_theirs'
            WHEN o.{name} IS NOT DISTINCT FROM t.{name} THEN 'same'
            WHEN t.{name} IS NULL THEN 'value_only_ours'
            WHEN o.{name} IS NULL THEN 'value_only_theirs'
            ELSE 'different' END AS outcome,
        count(*) AS key_count
    FROM ours o FULL JOIN theirs t ON o.customer_id = t.customer_id GROUP BY ALL
    """ for name in ("email", "age", "country")
)
