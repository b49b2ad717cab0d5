"""Incremental pipelines whose source gains rows, columns or files between runs.

Each job writes the shop's rows to a landing directory in increments, and each run resumes using
only the state in the workspace.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, pmod, when, xxhash64, zeroifnull

from cupel.plans.refinery import Refinery, refine
from cupel.plans.spec import RAW, SILVER, STAGING
from cupel.session import run_concurrently, create_small_df
from cupel.shop.files import (
    INGEST_CUSTOMER_CSV_FILES_SQL,
    ORDER_RECORDS_SQL,
    order_records_sql,
)
from cupel.shop.tables import (
    AMOUNT_SQL,
    NEWEST_ORDER_SQL,
    ORDER_COLUMNS_SQL,
    ORDER_FILE_FORMAT,
    Shop,
    start_of_day,
)
from cupel.sources.workspace import Workspace
from cupel.streaming.replay import FileReplay

_SECOND_RUN_FROM = "2025-04-08"


def _refine_lines_in_two_runs(shop: Shop, **spec_overrides) -> DataFrame:
    """Load the order lines in two runs, split by row hash so versions can arrive out of order."""
    lines_df = shop.raw("order_lines")
    workspace = Workspace(shop.spark)
    landing = Shop(shop.spark, workspace.path("landing"))
    config = landing.configuration("live_order_lines", workspace)
    spec = replace(config.table("live_order_lines"), **spec_overrides)
    for bucket in range(2):
        landing.deliver(
            "order_lines", lines_df.filter(pmod(xxhash64("*"), 2) == bucket)
        )
        refineries = refine(workspace, replace(config, tables=[spec]))
    return refineries[spec.table_name].silver.read()


_VALID_LINES_SQL = """
lines AS (
    SELECT * REPLACE (upper(replace(sku, 'ß', 'SS')) AS sku, is_deleted IS TRUE AS is_deleted),
        CAST(quantity * CAST(unit_price AS DECIMAL(19, 2)) AS DECIMAL(21, 2)) AS line_total,
        'bronze' AS _source_layer
    FROM bronze_order_lines WHERE order_id IS NOT NULL AND line_item_id IS NOT NULL)"""


def refine_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active order lines after two runs. Late-arriving older rows do not undo a delete.

    The table is defined entirely in ``config/live_order_lines.json``.
    """
    return _refine_lines_in_two_runs(Shop(spark, data_dir))


REFINE_WITH_DELETES_SQL = f"""
WITH {_VALID_LINES_SQL}
SELECT * FROM lines
QUALIFY NOT is_deleted AND row_number() OVER (PARTITION BY order_id, line_item_id
    ORDER BY updated_at DESC NULLS LAST, version_number DESC NULLS LAST, is_deleted DESC,
        quantity ASC NULLS LAST, sku DESC NULLS LAST, unit_price DESC NULLS LAST,
        note DESC NULLS LAST) = 1
"""


def refine_history_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of order lines in which a delete closes the validity interval.

    A deleted line has no current row, and a reinserted line has a gap between its intervals. The
    table therefore supports point-in-time queries regardless of which run received the delete.
    """
    sequence_cols = ["updated_at", "version_number", "is_deleted"]
    return _refine_lines_in_two_runs(
        Shop(spark, data_dir),
        table_name="order_line_history",
        scd_type=2,
        sequence_by=sequence_cols,
    )


REFINE_HISTORY_WITH_DELETES_SQL = f"""
WITH {_VALID_LINES_SQL},
versions AS (
    SELECT * RENAME (updated_at AS valid_from) FROM lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_item_id, updated_at
        ORDER BY version_number DESC NULLS LAST, is_deleted DESC, sku DESC NULLS LAST,
            quantity DESC NULLS LAST, unit_price DESC NULLS LAST, note DESC NULLS LAST) = 1)
SELECT *, lead(valid_from) OVER line AS valid_to, valid_to IS NULL AS is_current
FROM versions WINDOW line AS (PARTITION BY order_id, line_item_id ORDER BY valid_from NULLS FIRST)
QUALIFY NOT is_deleted
"""


def refine_after_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders after schema evolution adds ``channel``, without a full refresh.

    The first run processes the raw table. The second processes the records from the order files,
    which include the new column. Orders they do not update are unchanged, with a null ``channel``.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    landing = Shop(spark, workspace.path("landing"))
    spec = landing.spec("orders").storing(RAW, STAGING, SILVER)
    merge_schema_spec = replace(spec, source_options={"mergeSchema": "true"})
    config = replace(landing.configuration(space=workspace), tables=[merge_schema_spec])
    evolved_format = replace(
        ORDER_FILE_FORMAT, columns=f"{ORDER_FILE_FORMAT.columns}, channel string"
    )
    for orders_df in (
        shop.raw("orders"),
        evolved_format.records(shop.read("order_json_lines"), "line_text"),
    ):
        landing.deliver("orders", orders_df)
        refineries = refine(workspace, config)
    return refineries["orders"].silver.read()


REFINE_AFTER_ADDED_COLUMN_SQL = f"""
WITH {order_records_sql("channel")},
versions AS (
    SELECT {ORDER_COLUMNS_SQL}, channel
    FROM (FROM bronze_orders UNION ALL BY NAME FROM order_records))
SELECT * EXCLUDE (order_date), order_date, 'bronze' AS _source_layer
FROM versions WHERE order_id IS NOT NULL AND amount > 0
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY {NEWEST_ORDER_SQL}, channel DESC NULLS LAST) = 1
"""


def refine_configured_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing directories in ``config/folders.json`` and report metrics for three runs.

    The first week's files arrive for the first run and the rest for the second. The third run has
    no new data.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    config = Shop(spark, workspace.root).configuration("folders", workspace)
    arrival_run = when(col("landed_at") < start_of_day(_SECOND_RUN_FROM), 1).otherwise(
        2
    )
    source_tables = {"customers": "customer_csv_lines", "orders": "order_json_lines"}

    def create_replay(table_name: str) -> FileReplay:
        header = config.table(table_name).line_format.header
        return FileReplay(
            workspace,
            shop.read(source_tables[table_name]),
            arrival_run,
            header,
            table_name,
        )

    def collect_metrics(run_no: int, refinery: Refinery) -> tuple:
        file_stats_df = refinery.files.last_run().agg(
            count_distinct("file_name"), zeroifnull(F.sum("malformed_lines"))
        )
        dropped_rows = sum(counts.dropped_rows for counts in refinery.tallies)
        staged_rows = sum(counts.rows for counts in refinery.tallies) - dropped_rows
        silver_rows = refinery.silver.read().count()
        return (
            refinery.spec.table_name,
            run_no,
            *file_stats_df.first(),
            dropped_rows,
            staged_rows,
            silver_rows,
        )

    replays = run_concurrently(
        spark, [partial(create_replay, name) for name in source_tables]
    )
    run_metrics = []
    for run_no in (1, 2, 3):
        for replay in replays:
            replay.land(run_no)
        refineries = refine(workspace, config).values()
        run_metrics += run_concurrently(
            spark,
            [partial(collect_metrics, run_no, refinery) for refinery in refineries],
        )
    count_cols = (
        "files_read",
        "malformed_lines",
        "dropped_rows",
        "staged_rows",
        "silver_rows",
    )
    schema_fields = [
        "table_name string",
        "run_no int",
        *(f"{name} bigint" for name in count_cols),
    ]
    return create_small_df(spark, run_metrics, ", ".join(schema_fields))


REFINE_CONFIGURED_FOLDERS_SQL = f"WITH {ORDER_RECORDS_SQL}" + "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, {run} AS run_no,
        count(DISTINCT file_name) FILTER (due = {run}) AS files_read,
        count(malformed_line) FILTER (due = {run}) AS malformed_lines,
        count(*) FILTER (due = {run} AND malformed_line IS NULL AND NOT valid) AS dropped_rows,
        count(*) FILTER (due = {run} AND valid) AS staged_rows,
        count(DISTINCT {key}) FILTER (due <= {run} AND valid) AS silver_rows
    FROM (
        SELECT file_name,
            if(min(landed_at) < TIMESTAMPTZ '{_SECOND_RUN_FROM} 00:00:00+00', 1, 2) AS due
        FROM {lines} GROUP BY file_name)
    LEFT JOIN (SELECT *, ({key} IS NOT NULL AND {rule}) IS TRUE AS valid FROM {records})
        USING (file_name)
    """
    for run in (1, 2, 3)
    for table, lines, records, key, rule in [
        (
            "orders",
            "order_json_lines",
            "order_records",
            "order_id",
            f"({AMOUNT_SQL}) > 0",
        ),
        (
            "customers",
            "customer_csv_lines",
            f"({INGEST_CUSTOMER_CSV_FILES_SQL})",
            "cust_id",
            "email IS NOT NULL",
        ),
    ]
)
