"""File ingestion from source systems, with schema drift and late-arrival monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    unix_micros,
    unix_seconds,
    when,
)

from cupel.functions.json_lines import json_field_types
from cupel.operators.history import flag_out_of_order
from cupel.operators.skew import adaptive_join
from cupel.operators.steps import AUDIT_COLUMNS
from cupel.plans.refinery import Refinery
from cupel.plans.spec import SILVER
from cupel.shop.tables import (
    CUSTOMER_COLUMNS_SQL,
    CUSTOMER_FILE_FORMAT,
    NEWEST_CUSTOMER_SQL,
    ORDER_FILE_FORMAT,
    TIME_SQL,
    Shop,
    order_time,
)
from cupel.sources.folders import SharedPath
from cupel.sources.workspace import Workspace
from cupel.streaming.ingest import FILE_NAME, FileIngest, LineFormat
from cupel.streaming.replay import FileReplay, get_landing_folder
from cupel.streaming.runner import BatchHandler

_ORDER_FIELDS = ("order_id", "customer_id", "amount", "status", "order_timestamp")
_LATE_AFTER_SECONDS = 24 * 60 * 60


def _ingest(
    workspace: Workspace,
    lines: DataFrame,
    name: str,
    line_format: LineFormat,
    batch_handler: BatchHandler | None = None,
) -> FileIngest:
    """Replay and ingest archived files in two runs, split at the midpoint of the landing period.

    Files already landed in the workspace by a previous call are skipped.
    """
    landing_dir = get_landing_folder(workspace, name)
    landed_seconds = unix_seconds("landed_at")
    ingest = FileIngest(workspace, name, landing_dir, line_format, {"lineSep": "\n"})
    if SharedPath(workspace.spark, landing_dir).exists():
        ingest.run(batch_handler)
        ingested_files = ingest.ledger.read().select(FILE_NAME).distinct()
        lines = adaptive_join(lines, ingested_files, [FILE_NAME], "anti")
    midpoint = lines.agg((F.min(landed_seconds) + F.max(landed_seconds)) / 2).first()[0]
    batch_number = when(landed_seconds <= lit(midpoint), 1).otherwise(2)
    for _ in FileReplay(workspace, lines, batch_number, line_format.header, name):
        ingest.run(batch_handler)
    return ingest


def ingest_order_json_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest JSON Lines order files, returning string records and malformed lines."""
    lines = Shop(spark, data_dir).read("order_json_lines")
    return _ingest(
        Workspace(spark, work_dir), lines, "orders", ORDER_FILE_FORMAT
    ).all_lines()


_OBJECT_SQL = """
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\\s*[{]') THEN line_text END"""


def order_records_sql(*extra_fields: str) -> str:
    """Build the ``order_records`` CTE, which parses the declared and extra fields of each line."""
    fields = ", ".join(
        rf"""CASE WHEN json_type(object, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN regexp_extract(object, '"{name}"\s*:\s*([-+.\deE]+)', 1)
            ELSE json_extract_string(object, '{name}') END AS {name}"""
        for name in (*_ORDER_FIELDS, *extra_fields)
    )
    return f"""
    order_records AS (
        SELECT file_name, landed_at, {fields}, if(object IS NULL, line_text, NULL) AS malformed_line
        FROM (SELECT *, {_OBJECT_SQL} AS object FROM order_json_lines)
        WHERE trim(line_text, ' ') <> '')"""


ORDER_RECORDS_SQL = order_records_sql()

INGEST_ORDER_JSON_FILES_SQL = f"""
WITH {ORDER_RECORDS_SQL} SELECT * EXCLUDE (landed_at) FROM order_records
"""


def ingest_customer_csv_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest customer CSV files, returning parsed records and malformed lines."""
    lines = Shop(spark, data_dir).read("customer_csv_lines")
    return _ingest(
        Workspace(spark, work_dir), lines, "customers", CUSTOMER_FILE_FORMAT
    ).all_lines()


INGEST_CUSTOMER_CSV_FILES_SQL = r"""
WITH split AS (
    SELECT file_name, line_text,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS parts
    FROM customer_csv_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND trim(line_text, ' ') <> ''),
unquoted AS (
    SELECT *, [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN parts] AS f
    FROM split),
checked AS (
    SELECT file_name, line_text,
        CASE WHEN len(f) = 5 AND array_to_string(parts, ',') = line_text AND (f[5] IS NULL
            OR strftime(try_strptime(f[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[5])
        THEN f END AS f
    FROM unquoted)
SELECT file_name, f[1] AS cust_id, f[2] AS email, f[3] AS age, f[4] AS country,
    CAST(f[5] AS TIMESTAMP) AT TIME ZONE 'UTC' AS updated_at,
    if(f IS NULL, line_text, NULL) AS malformed_line
FROM checked
"""


def refine_landed_customer_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load raw customers into silver, upsert CSV files as they land, and return current customers.

    CSV records go through the same transformations and quality rules as the raw table's rows.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    pipeline = Refinery(workspace, shop.spec("customers").storing(SILVER))
    pipeline.run()
    _ingest(
        workspace,
        shop.read("customer_csv_lines"),
        "customers",
        CUSTOMER_FILE_FORMAT,
        pipeline.load,
    )
    return pipeline.silver.read().drop(*AUDIT_COLUMNS)


REFINE_LANDED_CUSTOMER_FILES_SQL = f"""
WITH versions AS (FROM bronze_customers UNION ALL BY NAME FROM ({INGEST_CUSTOMER_CSV_FILES_SQL}))
FROM (SELECT {CUSTOMER_COLUMNS_SQL} FROM versions)
WHERE customer_id IS NOT NULL AND email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_CUSTOMER_SQL}) = 1
"""


def ingest_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each field and JSON type first appeared in order files, and if it is expected."""
    lines = Shop(spark, data_dir).read("order_json_lines")
    fields = lines.select(
        "file_name", "landed_at", inline(json_field_types(col("line_text")))
    )
    is_expected = col("field_name").isin(*_ORDER_FIELDS) & col("json_type").isin(
        "string", "null"
    )
    return fields.groupBy("field_name", "json_type").agg(
        count("*").alias("line_count"),
        count_distinct("file_name").alias("file_count"),
        F.min("landed_at").alias("first_landed_at"),
        is_expected.alias("expected"),
    )


INGEST_SCHEMA_DRIFT_SQL = f"""
WITH members AS (
    SELECT file_name, landed_at, member.key AS field_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(member.type) END AS json_type
    FROM (SELECT *, {_OBJECT_SQL} AS object FROM order_json_lines), json_each(object) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY file_name, line_no, member.key))
SELECT field_name, json_type, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    min(landed_at) AS first_landed_at,
    field_name IN {_ORDER_FIELDS} AND json_type IN ('string', 'null') AS expected
FROM members GROUP BY field_name, json_type
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per order file that arrived over a day late or after a newer version."""
    lines = Shop(spark, data_dir).read("order_json_lines")
    parsed = ORDER_FILE_FORMAT.records(lines, "line_text", "file_name", "landed_at")
    order_times = parsed.select(
        "order_id", "landed_at", order_time().alias("ordered_at"), "file_name"
    )
    # Materialize these four narrow columns: re-reading them is far cheaper than re-parsing.
    records = Workspace(spark).materialize(order_times.dropna())
    lag_seconds = (unix_micros("landed_at") - unix_micros("ordered_at")) / 1e6
    return (
        flag_out_of_order(
            records, ["order_id"], clock="ordered_at", arrival="landed_at"
        )
        .withColumn("lag", lag_seconds)
        .groupBy("file_name")
        .agg(
            expr("sum(copies) AS record_count"),
            expr(f"sum(if(lag > {_LATE_AFTER_SECONDS}, copies, 0)) AS late_records"),
            expr("sum(if(overtaken, copies, 0)) AS out_of_order_records"),
            expr("max(lag) AS max_lag_seconds"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {ORDER_RECORDS_SQL},
timed AS (
    SELECT file_name, landed_at, order_id, {TIME_SQL} AS ordered_at,
        (epoch_us(landed_at) - epoch_us(ordered_at)) / 1e6 AS lag
    FROM order_records WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL),
compared AS (
    SELECT *, max(ordered_at) OVER (PARTITION BY order_id ORDER BY epoch_us(landed_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM timed)
SELECT file_name, count(*) AS record_count, count(*) FILTER (lag > 86400) AS late_records,
    count(*) FILTER (newest_before > ordered_at) AS out_of_order_records,
    max(lag) AS max_lag_seconds
FROM compared GROUP BY file_name
"""
