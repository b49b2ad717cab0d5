"""Loading and reading catalog tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from cupel.operators.dedup import deduplicate_with_counts
from cupel.plans.refinery import SILVER_PROPERTIES
from cupel.session import run_concurrently, create_small_df
from cupel.shop.tables import ORDERS_SQL, Shop
from cupel.sources.catalog import append_rows, create_table, register_external_table
from cupel.sources.workspace import Workspace
from cupel.streaming.runner import start_parquet_sink

LAYER_COMMENTS = {
    "bronze": "Rows as the senders delivered them",
    "silver": "Refined tables",
    "quarantine": "Rows held back by drop rules",
}

LANDING_COLUMNS = {
    "customers": """
        cust_id string COMMENT 'The customer; repeats once per version',
        email string COMMENT 'As typed, in any case and perhaps padded',
        age string COMMENT 'In years; not always a number',
        country string COMMENT 'Name, in any case',
        updated_at timestamp COMMENT 'Orders the versions of a customer'
    """,
    "orders": """
        order_id string COMMENT 'The order; repeats once per version',
        customer_id string COMMENT 'The buyer',
        amount string COMMENT 'Order total; not always a number',
        status string COMMENT 'Stage of the order, in any case',
        order_timestamp string COMMENT 'ISO date or time; orders the versions of an order'
    """,
}


def load_landing(shop: Shop, workspace: Workspace) -> dict[str, str]:
    """Create any missing schemas and landing tables, then append the raw rows.

    Returns the qualified catalog name of each table.
    """
    schemas = {
        layer: workspace.schema(layer, comment)
        for layer, comment in LAYER_COMMENTS.items()
    }
    qualified_names = {
        table: f"{schemas['bronze']}.{table}" for table in LANDING_COLUMNS
    }
    for table, columns in LANDING_COLUMNS.items():
        create_table(
            shop.spark,
            qualified_names[table],
            columns,
            f"Every delivered version of the {table}",
        )
    append_tasks = [
        partial(append_rows, shop.raw(table), name)
        for table, name in qualified_names.items()
    ]
    run_concurrently(shop.spark, append_tasks)
    return qualified_names


def load_landing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing load twice and count total and distinct rows to show it is append-only."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)

    def count_rows(table: str, run_no: int, qualified_name: str) -> tuple:
        deduplicated = deduplicate_with_counts(spark.table(qualified_name), "copies")
        return (
            table,
            run_no,
            *deduplicated.agg(zeroifnull(F.sum("copies")), count("*")).first(),
        )

    counts = []
    for run_no in (1, 2):
        loaded_tables = load_landing(shop, workspace).items()
        count_tasks = [
            partial(count_rows, table, run_no, name) for table, name in loaded_tables
        ]
        counts += run_concurrently(spark, count_tasks)
    return create_small_df(
        spark,
        counts,
        "table_name string, run_no int, stored_rows long, distinct_rows long",
    )


LOAD_LANDING_TABLES_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, {run} AS run_no, {run} * count(*) AS stored_rows,
        count(DISTINCT t) AS distinct_rows
    FROM bronze_{table} t
    """ for table in LANDING_COLUMNS for run in (1, 2))


def stream_raw_copy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy landed orders unchanged into a raw catalog table that downstream stages can stream.

    The first run copies all existing rows; later runs copy only newly appended rows.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    schema = workspace.schema("bronze", LAYER_COMMENTS["bronze"])
    columns = LANDING_COLUMNS["orders"]
    landing_table = f"{schema}.landed_orders"
    raw_table = f"{schema}.orders_copy"
    raw_path = workspace.path("orders_copy")
    checkpoint = workspace.progress("orders_copy")
    register_external_table(
        spark, landing_table, columns, shop.path("bronze_orders"), "Orders as they land"
    )
    create_table(
        spark,
        raw_table,
        columns,
        f"Every row of {landing_table}, unchanged",
        location=raw_path,
    )
    start_parquet_sink(
        spark.readStream.table(landing_table), checkpoint, raw_path
    ).awaitTermination()
    spark.catalog.refreshTable(raw_table)
    return spark.table(raw_table)


STREAM_RAW_COPY_SQL = "SELECT * FROM bronze_orders"


def read_silver_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current orders to a date-partitioned table and read back the February partitions."""
    orders = Shop(spark, data_dir).current("orders")
    table_name = (
        f"{Workspace(spark).schema('silver', LAYER_COMMENTS['silver'])}.silver_orders"
    )
    create_table(
        spark,
        table_name,
        orders.schema,
        "Current orders",
        SILVER_PROPERTIES,
        ["order_date"],
    )
    append_rows(orders, table_name, partition_by=["order_date"])
    february_orders = spark.table(table_name).filter(
        "order_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'"
    )
    return february_orders.select("order_id", "amount", "status", "order_date")


READ_SILVER_DATE_RANGE_SQL = f"""
WITH {ORDERS_SQL}
SELECT order_id, amount, status, order_date FROM current_orders
WHERE order_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
"""
