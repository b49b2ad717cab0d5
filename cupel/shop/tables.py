"""The shop's tables, table specs and common views shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel.functions.parsing import read_text
from cupel.operators.steps import stack
from cupel.plans.spec import Configuration, TableSpec
from cupel.session import get_parquet_codec
from cupel.sources.workspace import Workspace
from cupel.streaming.ingest import LineFormat
from cupel.streaming.runner import stream_parquet

ORDER_FILE_FORMAT = LineFormat.json(
    "order_id string, customer_id string, amount string, status string, order_timestamp string"
)
CUSTOMER_FILE_FORMAT = LineFormat.csv(
    "cust_id string, email string, age string, country string, updated_at timestamp",
    time_format="yyyy-MM-dd HH:mm:ss",
)


class Shop:
    """Access to the tables in a data directory. Sets the session to UTC, the reporting time zone."""

    def __init__(self, spark: SparkSession, data_dir: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        return f"{self.data_dir}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table as a batch DataFrame, without transformations."""
        return self.spark.read.parquet(self.path(table_name))

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_parquet(self.spark, self.path(table_name))

    def deliver(self, table_name: str, df: DataFrame) -> None:
        """Simulate an upstream append to a bronze table. Meant for a job's own landing directory."""
        codec = get_parquet_codec(self.spark)
        df.write.mode("append").parquet(
            self.path(f"bronze_{table_name}"), compression=codec
        )

    def configuration(
        self, name: str = "shop", space: Workspace | None = None
    ) -> Configuration:
        """Load a JSON configuration from ``config``, substituting this data directory.

        If a workspace is given, tables are published to its schema to avoid name collisions
        with other runs.
        """
        config_json = (
            files(__package__)
            .joinpath("config", f"{name}.json")
            .read_text(encoding="utf-8")
        )
        config = Configuration.parse(config_json, {"data_dir": self.data_dir})
        return replace(config, schema=space.schema(config.schema)) if space else config

    def spec(self, table_name: str) -> TableSpec:
        """Return the table spec for ``customers`` or ``orders``."""
        return self.configuration().table(table_name)

    def raw(self, table_name: str) -> DataFrame:
        """Read all bronze records for ``customers``, ``orders`` or ``order_lines``."""
        return self.read(f"bronze_{table_name}")

    def valid(self, table_name: str) -> DataFrame:
        """Return all cleaned customer or order versions that pass the drop rules."""
        return self.spec(table_name).valid(self.raw(table_name))

    def current(self, table_name: str) -> DataFrame:
        """Return the latest valid version of each customer or order."""
        return self.spec(table_name).current(self.raw(table_name))


def order_time() -> Column:
    """Parse a raw order's timestamp, returning null if it is malformed."""
    return read_text(col("order_timestamp"), "timestamp")


def parse_order_amount() -> Column:
    """Parse a raw order's amount, returning null if it is malformed."""
    return read_text(col("amount"), "double")


def start_of_day(date_str: str) -> Column:
    """Return the midnight timestamp for a date such as ``2025-03-01``."""
    return lit(date_str).cast("timestamp")


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding ``table_name`` as the first column."""
    return stack(
        *[df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()]
    )


# Shared fragments for the SQL queries that define each job's expected result.
AGE_SQL = r"CASE WHEN regexp_full_match(age, ' *[+-]?\d+ *') THEN TRY_CAST(age AS INTEGER) END"
AMOUNT_SQL = r"""CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(TRY_CAST(amount AS DOUBLE)) THEN TRY_CAST(amount AS DOUBLE) END"""
TIME_SQL = r"""CASE WHEN regexp_full_match(order_timestamp,
        '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
    THEN TRY_CAST(order_timestamp AS TIMESTAMPTZ) END"""
DATE_SQL = f"CAST(({TIME_SQL}) AT TIME ZONE 'UTC' AS DATE)"

# DuckDB's upper() does not expand a sharp s to "SS" as the Unicode casing rules require.
COUNTRY_SQL = "coalesce(upper(replace(country, 'ß', 'SS')), 'UNKNOWN')"
CUSTOMER_COLUMNS_SQL = f"""cust_id AS customer_id, trim(email, ' ') AS email, {AGE_SQL} AS age,
    {COUNTRY_SQL} AS country, updated_at"""
ORDER_COLUMNS_SQL = f"""order_id, customer_id, {AMOUNT_SQL} AS amount,
    upper(replace(status, 'ß', 'SS')) AS status, {TIME_SQL} AS order_timestamp,
    {DATE_SQL} AS order_date"""

NEWEST_CUSTOMER_SQL = (
    "updated_at DESC NULLS LAST, email DESC NULLS LAST, age DESC NULLS LAST, "
    "country DESC NULLS LAST"
)
NEWEST_ORDER_SQL = (
    "order_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST, "
    "status DESC NULLS LAST"
)

CUSTOMERS_SQL = f"""
cleaned_customers AS (SELECT {CUSTOMER_COLUMNS_SQL} FROM bronze_customers),
valid_customers AS (FROM cleaned_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL),
current_customers AS (
    FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_CUSTOMER_SQL}) = 1)"""

ORDERS_SQL = f"""
cleaned_orders AS (SELECT {ORDER_COLUMNS_SQL} FROM bronze_orders),
valid_orders AS (FROM cleaned_orders WHERE order_id IS NOT NULL AND amount > 0),
current_orders AS (
    FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_ORDER_SQL}) = 1)"""
