"""Data quality enforcement: warn, drop and fail rules, and quarantine of rejected rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    lit,
    trunc,
    unix_date,
    when,
)

from cupel.operators.audits import find_lost_or_stale_keys
from cupel.operators.changes import CHANGE_TYPE, INSERT, PREIMAGE
from cupel.operators.rules import FAILED_RULES, RuleSet, RuleViolation
from cupel.plans.outputs import SOURCE_ROW
from cupel.plans.refinery import Refinery
from cupel.plans.spec import CHANGES, QUARANTINE, SILVER, STAGING, TableSpec
from cupel.session import run_concurrently, create_small_df
from cupel.shop.tables import (
    AMOUNT_SQL,
    CUSTOMERS_SQL,
    NEWEST_ORDER_SQL,
    ORDER_COLUMNS_SQL,
    ORDERS_SQL,
    Shop,
    union_table_reports,
)
from cupel.sources.workspace import Workspace
from cupel.streaming.replay import TableReplay

LINE_RULES = [
    {
        "name": "has_key",
        "constraint": "order_id IS NOT NULL AND line_item_id IS NOT NULL",
        "action": "drop",
    },
    {"name": "positive_quantity", "constraint": "quantity > 0", "action": "DROP"},
    {"name": "has_sku", "constraint": "sku IS NOT NULL", "action": "warn"},
    {"name": "positive_price", "constraint": "unit_price > 0"},
    {"name": "has_time", "constraint": "updated_at IS NOT NULL", "action": "notify"},
]


def expect_rule_set(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store rule metrics and return the order lines that pass the drop rules, with ``warnings``."""
    order_lines = Shop(spark, data_dir).raw("order_lines")
    rules = RuleSet.from_config(LINE_RULES)
    Workspace(spark, work_dir).table("order_lines_rule_metrics").replace(
        rules.metrics(order_lines)
    )
    return rules.with_warnings(rules.accepted(order_lines))


EXPECT_RULE_SET_SQL = """
SELECT *, concat_ws(',', if(sku IS NULL, 'has_sku', NULL),
    if(unit_price > 0, NULL, 'positive_price'),
    if(updated_at IS NULL, 'has_time', NULL)) AS warnings
FROM bronze_order_lines WHERE order_id IS NOT NULL AND line_item_id IS NOT NULL AND quantity > 0
"""

FAIL_RULES_BY_TABLE = {
    "orders": [
        {
            "name": "has_order_id",
            "constraint": "order_id IS NOT NULL",
            "action": "fail",
        },
        {"name": "positive_amount", "constraint": "amount > 0", "action": "drop"},
    ],
    "order_lines": [
        {
            "name": "valid_version",
            "constraint": "version_number IS NULL OR version_number > 0",
            "action": "fail",
        },
        {
            "name": "has_order_id",
            "constraint": "order_id IS NOT NULL",
            "action": "drop",
        },
    ],
}


def expect_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and order lines independently with fail rules. A failed load writes no rows."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    transformations = {"orders": shop.spec("orders").transformations, "order_lines": []}

    def try_load(name: str) -> tuple:
        rules = FAIL_RULES_BY_TABLE[name]
        spec = TableSpec(
            name,
            transformations=transformations[name],
            expectations=rules,
            outputs=STAGING,
        )
        pipeline = Refinery(workspace, spec)
        try:
            outcome = (pipeline.load(shop.raw(name)).rows, 0, "published")
        except RuleViolation as error:
            outcome = (error.rows, sum(error.violations.values()), "failed")
        return (
            name,
            *outcome,
            pipeline.staging.read().count() if pipeline.staging.exists() else 0,
        )

    return create_small_df(
        spark,
        run_concurrently(
            spark, [partial(try_load, name) for name in FAIL_RULES_BY_TABLE]
        ),
        "table_name string, input_rows long, violations long, outcome string, stored_rows long",
    )


EXPECT_FAIL_GATE_SQL = f"""
WITH loads (table_name, input_rows, violations, passing) AS (
    SELECT 'orders', count(*), count(*) - count(order_id), count(*) FILTER (({AMOUNT_SQL}) > 0)
    FROM bronze_orders
    UNION ALL
    SELECT 'order_lines', count(*), count(*) FILTER (version_number <= 0), count(order_id)
    FROM bronze_order_lines)
SELECT table_name, input_rows, violations, if(violations > 0, 'failed', 'published') AS outcome,
    if(violations > 0, 0, passing) AS stored_rows
FROM loads
"""

AGE_FAIL_RULES = [
    {
        "name": "age_not_negative",
        "constraint": "age IS NULL OR age >= 0",
        "action": "fail",
    }
]


def stream_fail_rule_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer feed by month until a negative age halts it, and report batch outcomes.

    The failed batch is not committed, so every restart retries it until the violation is resolved.
    """
    feed = Shop(spark, data_dir).read("customer_feed")
    workspace = Workspace(spark)
    commit_month = trunc("_commit_timestamp", "month").alias("batch_month")
    replay = TableReplay(workspace, feed, delivery=unix_date(commit_month))
    spec = TableSpec("customer_feed", expectations=AGE_FAIL_RULES, outputs=STAGING)
    pipeline = Refinery(workspace, spec, source=replay.stream())
    failed_epoch_day = None
    for epoch_day in replay:
        try:
            pipeline.run()
        except RuleViolation:
            failed_epoch_day = epoch_day
            break

    staged_df = (
        pipeline.staging.read()
        if pipeline.staging.exists()
        else create_small_df(spark, [], feed.schema)
    )
    failed_month = date_from_unix_date(lit(failed_epoch_day))
    batch_month = col("batch_month")
    outcome = when(batch_month == failed_month, "failed").when(
        batch_month > failed_month, "not_run"
    )
    return (
        feed.select(commit_month, lit(False).alias("stored"))
        .union(staged_df.select(commit_month, lit(True)))
        .groupBy("batch_month")
        .agg(
            count_if(~col("stored")).alias("input_rows"),
            outcome.otherwise("stored").alias("outcome"),
            count_if("stored").alias("stored_rows"),
        )
    )


STREAM_FAIL_RULE_HALT_SQL = """
WITH months AS (
    SELECT CAST(date_trunc('month', _commit_timestamp AT TIME ZONE 'UTC') AS DATE) AS batch_month,
        count(*) AS input_rows, bool_or(age < 0) AS broken
    FROM customer_feed GROUP BY 1),
halt AS (SELECT min(batch_month) FROM months WHERE broken)
SELECT batch_month, input_rows,
    CASE WHEN batch_month = (FROM halt) THEN 'failed' WHEN batch_month > (FROM halt) THEN 'not_run'
        ELSE 'stored' END AS outcome,
    if(batch_month >= (FROM halt), 0, input_rows) AS stored_rows
FROM months
"""


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that pass and fail each rule in the table specs."""
    shop = Shop(spark, data_dir)
    specs = {spec.table_name: spec for spec in shop.configuration().tables}
    return union_table_reports(
        {
            name: spec.rules.metrics(spec.cleaned(shop.raw(name)))
            for name, spec in specs.items()
        }
    )


_SPEC_RULES = [
    ("customers", "valid_customer_id", "drop", "customer_id IS NOT NULL"),
    ("customers", "valid_email", "drop", "email IS NOT NULL"),
    ("customers", "valid_age", "warn", "age BETWEEN 1 AND 149"),
    ("orders", "valid_order_id", "drop", "order_id IS NOT NULL"),
    ("orders", "positive_amount", "drop", "amount > 0"),
    ("orders", "valid_status", "warn", "status IS NOT NULL"),
]

QUALITY_METRICS_SQL = f"WITH {CUSTOMERS_SQL}, {ORDERS_SQL}" + "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{action}' AS action,
        count(*) FILTER ({condition}) AS passed_rows, count(*) - passed_rows AS failed_rows,
        failed_rows / nullif(count(*), 0) AS failed_share
    FROM cleaned_{table}
    """ for table, rule, action, condition in _SPEC_RULES)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw orders to staging or quarantine, and return the rejected rows in their raw form."""
    shop = Shop(spark, data_dir)
    pipeline = Refinery(
        Workspace(spark), shop.spec("orders").storing(STAGING, QUARANTINE)
    )
    pipeline.load(shop.raw("orders"))
    return pipeline.quarantine.read().select(f"{SOURCE_ROW}.*", FAILED_RULES)


QUARANTINE_ORDERS_SQL = f"""
SELECT *, concat_ws(',', if(order_id IS NULL, 'valid_order_id', NULL),
    if(({AMOUNT_SQL}) > 0, NULL, 'positive_amount')) AS failed_rules
FROM bronze_orders WHERE failed_rules <> ''
"""

AMOUNT_REPAIR_STEPS = [
    {"type": "derived", "column": "amount", "expression": "replace(amount, '$', '')"},
    {"type": "derived", "column": "amount", "expression": "replace(amount, ',', '.')"},
]


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined amounts like ``$4.10`` and ``12,50``, and return the upserted orders."""
    shop = Shop(spark, data_dir)
    raw_orders = shop.raw("orders")
    workspace = Workspace(spark)
    spec = shop.spec("orders")
    Refinery(workspace, spec.storing(QUARANTINE, SILVER)).load(raw_orders)
    # Enable the change feed after the initial load so it captures only the replay's changes.
    pipeline = Refinery(workspace, spec.storing(QUARANTINE, SILVER, CHANGES))
    pipeline.replay_quarantine(AMOUNT_REPAIR_STEPS)
    action = when(col(CHANGE_TYPE) == INSERT, "inserted").otherwise("updated")
    upserted_orders = pipeline.changes.read().filter(col(CHANGE_TYPE) != PREIMAGE)
    return upserted_orders.select(*raw_orders.columns, action.alias("action"))


QUARANTINE_REPAIR_REPLAY_SQL = f"""
WITH {ORDERS_SQL},
mended AS (
    SELECT * REPLACE (replace(replace(amount, '$', ''), ',', '.') AS amount)
    FROM ({QUARANTINE_ORDERS_SQL})),
rivals AS (
    SELECT *, false AS recovered FROM current_orders
    UNION ALL
    SELECT *, true FROM (SELECT {ORDER_COLUMNS_SQL} FROM mended)
    WHERE order_id IS NOT NULL AND amount > 0)
SELECT * EXCLUDE (order_date, recovered),
    if(bool_and(recovered) OVER (PARTITION BY order_id), 'inserted', 'updated') AS action
FROM rivals
QUALIFY recovered
    AND row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_ORDER_SQL}, recovered) = 1
"""


def stale_or_lost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are missing or stale in silver because drop rules rejected their rows."""
    shop = Shop(spark, data_dir)
    spec = shop.spec("orders")
    return find_lost_or_stale_keys(
        spec.cleaned(shop.raw("orders")), spec.rules, spec.versioning
    )


STALE_OR_LOST_KEYS_SQL = f"""
WITH {ORDERS_SQL},
per_order AS (
    SELECT order_id, count(*) FILTER (amount > 0) AS valid_rows,
        count(*) - valid_rows AS rejected_rows,
        max(order_timestamp) FILTER (amount > 0) AS latest_valid_at,
        max(order_timestamp) FILTER ((amount > 0) IS NOT TRUE) AS latest_rejected_at
    FROM cleaned_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, if(valid_rows = 0, 'lost', 'stale') AS problem, * EXCLUDE (order_id, valid_rows)
FROM per_order
WHERE valid_rows = 0 OR latest_rejected_at > coalesce(latest_valid_at, '-infinity')
"""
