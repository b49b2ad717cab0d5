"""Config-driven column transformations on the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.steps import apply_steps, clean, stack
from cupel.plans.strict import write_with_strict_cast
from cupel.session import run_concurrently
from cupel.shop.tables import AGE_SQL, AMOUNT_SQL, TIME_SQL, Shop, union_table_reports
from cupel.sources.workspace import Workspace

CONTACT_STEPS = [
    {"type": "rename", "source_col": "cust_id", "target_col": "customer_id"},
    {"type": "rename", "source_col": "phone", "target_col": "phone_number"},
    {"type": "trim", "column": "email"},
    {"type": "lower", "column": "email"},
    {"type": "trim", "column": "country"},
    {"type": "upper", "column": "country"},
    {"type": "replace_null", "column": "country", "value": "Unlisted"},
    {"type": "derived", "column": "_source_layer", "expression": "'manual'"},
]


def transform_text_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer contact details. Audit columns overwrite any value set by a step."""
    return clean(Shop(spark, data_dir).raw("customers"), CONTACT_STEPS)


TRANSFORM_TEXT_CHAIN_SQL = """
SELECT cust_id AS customer_id, lower(trim(email, ' ')) AS email, age,
    coalesce(upper(replace(trim(country, ' '), 'ß', 'SS')), 'Unlisted') AS country,
    updated_at, 'bronze' AS _source_layer
FROM bronze_customers
"""


def _copy_and_cast_steps(
    target_col: str, source_col: str, type_name: str
) -> list[dict[str, str]]:
    return [
        {"type": "derived", "column": target_col, "expression": source_col},
        {"type": "cast", "column": target_col, "target_type": type_name},
    ]


CAST_STEPS = [
    *_copy_and_cast_steps("amount_double", "amount", "double"),
    *_copy_and_cast_steps("amount_float", "amount", "float"),
    *_copy_and_cast_steps("amount_int", "amount", "integer"),
    *_copy_and_cast_steps("amount_long", "amount_double", "long"),
    *_copy_and_cast_steps("order_time", "order_timestamp", "timestamp"),
    *_copy_and_cast_steps("time_text", "order_time", "string"),
]


def transform_cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast order amounts and timestamps to each supported type. Failed casts produce null."""
    typed_df = apply_steps(Shop(spark, data_dir).raw("orders"), CAST_STEPS)
    return typed_df.drop("customer_id", "status", "order_timestamp")


TRANSFORM_CAST_TYPES_SQL = rf"""
SELECT order_id, amount, {AMOUNT_SQL} AS amount_double,
    CASE WHEN abs(amount_double) < 3.4028235e38 THEN TRY_CAST(amount AS FLOAT) END AS amount_float,
    CASE WHEN regexp_full_match(amount, ' *[+-]?\d+ *') THEN TRY_CAST(amount AS INT) END
        AS amount_int,
    TRY_CAST(trunc(amount_double) AS BIGINT) AS amount_long,
    {TIME_SQL} AS order_time, CAST(order_time AT TIME ZONE 'UTC' AS VARCHAR) AS time_text
FROM bronze_orders
"""

STRICT_TYPES = {
    "customers": {"age": "int"},
    "orders": {"amount": "double", "order_timestamp": "timestamp"},
    "order_lines": {"line_item_id": "int"},
}


def transform_strict_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed copies of the tables that cast losslessly, and return a report on each cast."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    write_jobs = [
        partial(
            write_with_strict_cast,
            workspace.table(f"{name}_typed"),
            shop.raw(name),
            types,
        )
        for name, types in STRICT_TYPES.items()
    ]
    return union_table_reports(
        dict(zip(STRICT_TYPES, run_concurrently(spark, write_jobs)))
    )


TRANSFORM_STRICT_CAST_SQL = f"""
WITH cells AS (
    SELECT 'age' AS column_name, age AS text, ({AGE_SQL}) IS NULL AS lost FROM bronze_customers
    UNION ALL SELECT 'amount', amount, ({AMOUNT_SQL}) IS NULL FROM bronze_orders
    UNION ALL SELECT 'order_timestamp', order_timestamp, ({TIME_SQL}) IS NULL FROM bronze_orders
    UNION ALL SELECT 'line_item_id', CAST(line_item_id AS VARCHAR),
        TRY_CAST(line_item_id AS INT) IS NULL FROM bronze_order_lines),
conversions (table_name, column_name) AS (
    VALUES ('customers', 'age'), ('orders', 'amount'), ('orders', 'order_timestamp'),
        ('order_lines', 'line_item_id'))
SELECT table_name, column_name, count(text) AS non_null_rows,
    count(text) FILTER (lost) AS unreadable_rows, max(text) FILTER (lost) AS greatest_unreadable,
    max(unreadable_rows) OVER (PARTITION BY table_name) = 0 AS published
FROM conversions LEFT JOIN cells USING (column_name) GROUP BY table_name, column_name
"""

LINE_MEASURE_STEPS = [
    {"type": "derived", "column": "quantity", "expression": "abs(bigint(quantity))"},
    {"type": "derived", "column": "line_total", "expression": "quantity * unit_price"},
    {"type": "derived", "column": "is_large", "expression": "line_total >= 100"},
    {"type": "derived", "column": "updated_date", "expression": "to_date(updated_at)"},
    {"type": "derived", "column": "note_length", "expression": "length(note)"},
]


def transform_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive order line measures from configured expressions that can reference earlier ones."""
    derived_df = apply_steps(
        Shop(spark, data_dir).raw("order_lines"), LINE_MEASURE_STEPS
    )
    derived_cols = [step["column"] for step in LINE_MEASURE_STEPS]
    return derived_df.select(
        "order_id", "line_item_id", "version_number", *derived_cols
    )


TRANSFORM_DERIVED_COLUMNS_SQL = """
SELECT order_id, line_item_id, version_number, units AS quantity,
    CAST(units * CAST(unit_price AS DECIMAL(19, 2)) AS DECIMAL(31, 2)) AS line_total,
    line_total >= 100 AS is_large, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS updated_date,
    CAST(length(note) AS INT) AS note_length
FROM (SELECT *, abs(CAST(quantity AS BIGINT)) AS units FROM bronze_order_lines)
"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of both customer systems by column name, filling missing columns with null."""
    shop = Shop(spark, data_dir)
    customers = shop.raw("customers").withColumnRenamed("cust_id", "customer_id")
    return stack(customers, shop.read("customer_extracts"))


UNION_BY_NAME_SQL = """
SELECT * RENAME (cust_id AS customer_id) FROM bronze_customers
UNION ALL BY NAME SELECT * FROM customer_extracts
"""
