"""Bronze-to-silver pipelines for the configured tables, with restart, rebuild and validation jobs."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
    zeroifnull,
)

from cupel.functions.columns import null_safe_equal
from cupel.operators.rules import RuleCounts
from cupel.operators.steps import AUDIT_COLUMNS
from cupel.plans.refinery import Refinery, refine
from cupel.plans.spec import QUARANTINE, RAW, SILVER, STAGING
from cupel.plans.verify import verify
from cupel.session import run_concurrently, create_small_df
from cupel.shop.tables import (
    CUSTOMERS_SQL,
    NEWEST_CUSTOMER_SQL,
    NEWEST_ORDER_SQL,
    ORDERS_SQL,
    Shop,
    start_of_day,
    order_time,
    union_table_reports,
)
from cupel.sources.workspace import Workspace
from cupel.streaming.replay import TableReplay
from cupel.streaming.runner import stream_in_batches


def _run_refinery(
    shop: Shop, table_name: str, work_dir: str | None, *outputs: str
) -> Refinery:
    refinery = Refinery(
        Workspace(shop.spark, work_dir), shop.spec(table_name).storing(*outputs)
    )
    refinery.run()
    return refinery


def _run_configuration(
    shop: Shop, config_name: str, work_dir: str | None
) -> dict[str, Refinery]:
    workspace = Workspace(shop.spark, work_dir)
    return refine(workspace, shop.configuration(config_name, workspace))


def refine_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream raw customers into a silver table of current customers, partitioned by country."""
    return _run_refinery(
        Shop(spark, data_dir), "customers", work_dir, SILVER
    ).silver.read()


REFINE_CUSTOMERS_SQL = f"""
WITH {CUSTOMERS_SQL} SELECT *, 'bronze' AS _source_layer FROM current_customers
"""


def refine_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream raw orders into a silver table of current orders, partitioned by date."""
    return _run_refinery(
        Shop(spark, data_dir), "orders", work_dir, SILVER
    ).silver.read()


REFINE_ORDERS_SQL = (
    f"WITH {ORDERS_SQL} SELECT *, 'bronze' AS _source_layer FROM current_orders"
)


def stage_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream customers through the raw layer into a staging table of all valid versions."""
    return _run_refinery(
        Shop(spark, data_dir), "customers", work_dir, RAW, STAGING
    ).staging.read()


STAGE_CUSTOMERS_SQL = f"""
WITH {CUSTOMERS_SQL} SELECT *, 'bronze' AS _source_layer FROM valid_customers
"""


def stage_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream orders through the raw layer into a staging table of all valid versions."""
    return _run_refinery(
        Shop(spark, data_dir), "orders", work_dir, RAW, STAGING
    ).staging.read()


STAGE_ORDERS_SQL = (
    f"WITH {ORDERS_SQL} SELECT *, 'bronze' AS _source_layer FROM valid_orders"
)


def refine_configured_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the shop configuration and report each table's layer row counts and silver partitions."""

    def get_layer_counts(refinery: Refinery) -> DataFrame:
        raw_df = spark.read.parquet(refinery.raw_path)
        staging_df = refinery.staging.read()
        silver_counts_df = refinery.silver.read().agg(
            count("*").alias("silver_rows"),
            count_distinct(struct(*refinery.spec.partition_by)).alias(
                "silver_partitions"
            ),
        )
        return silver_counts_df.select(
            raw_df.groupBy().count().scalar().alias("raw_rows"),
            staging_df.groupBy().count().scalar().alias("staging_rows"),
            "*",
        )

    refineries = _run_configuration(Shop(spark, data_dir), "shop", work_dir)
    return union_table_reports(
        {name: get_layer_counts(refinery) for name, refinery in refineries.items()}
    )


REFINE_CONFIGURED_TABLES_SQL = f"WITH {CUSTOMERS_SQL}, {ORDERS_SQL}" + "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM bronze_{table}) AS raw_rows,
        (SELECT count(*) FROM valid_{table}) AS staging_rows, count(*) AS silver_rows,
        count(DISTINCT [{partition}]) AS silver_partitions
    FROM current_{table}
    """ for table, partition in [("customers", "country"), ("orders", "order_date")]
)


def refine_added_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the current order lines table, defined entirely in ``config/order_lines.json``."""
    refineries = _run_configuration(Shop(spark, data_dir), "order_lines", work_dir)
    return refineries["order_lines"].silver.read()


REFINE_ADDED_TABLE_SQL = """
WITH lines AS (
    SELECT * REPLACE (upper(replace(sku, 'ß', 'SS')) AS sku, is_deleted IS TRUE AS is_deleted)
    FROM bronze_order_lines WHERE order_id IS NOT NULL AND line_item_id IS NOT NULL)
SELECT *, CAST(quantity * CAST(unit_price AS DECIMAL(19, 2)) AS DECIMAL(21, 2)) AS line_total,
    'bronze' AS _source_layer
FROM lines
QUALIFY row_number() OVER (PARTITION BY order_id, line_item_id
    ORDER BY version_number DESC NULLS LAST, sku DESC NULLS LAST, quantity DESC NULLS LAST,
        unit_price DESC NULLS LAST, note DESC NULLS LAST, updated_at DESC NULLS LAST,
        is_deleted DESC) = 1
"""


def refine_customers_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream customers into an SCD Type 2 table that stores each version's validity interval."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    spec = replace(shop.spec("customers"), table_name="customer_history", scd_type=2)
    source = stream_in_batches(workspace, spec.bronze_path)
    refinery = Refinery(workspace, spec.storing(SILVER), source=source)
    refinery.run()
    return refinery.silver.read().drop(*AUDIT_COLUMNS)


REFINE_CUSTOMERS_HISTORY_SQL = f"""
WITH {CUSTOMERS_SQL},
versions AS (
    FROM valid_customers QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at ORDER BY {NEWEST_CUSTOMER_SQL}) = 1)
SELECT * RENAME (updated_at AS valid_from),
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST) AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
"""


def resume_orders_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the orders pipeline three times and report input counts and silver totals per run.

    Orders before March arrive for the first run and the rest for the second. Each run resumes
    using only the state in the workspace, and the third has no new data.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    arrival_run = when(order_time() < start_of_day("2025-03-01"), 1).otherwise(2)
    replay = TableReplay(workspace, shop.raw("orders"), arrival_run)
    run_metrics = []
    for run_no in (1, 2, 3):
        replay.land(run_no)
        refinery = Refinery(
            workspace, shop.spec("orders").storing(SILVER), source=replay.stream()
        )
        batch_counts = refinery.run()
        rows_read = sum(c.rows for c in batch_counts)
        rows_dropped = sum(c.dropped_rows for c in batch_counts)
        silver_totals = (
            refinery.silver.read().agg(count("*"), zeroifnull(F.sum("amount"))).first()
        )
        run_metrics.append((run_no, rows_read, rows_dropped, *silver_totals))
    schema = "run_no int, rows_read long, rows_dropped long, silver_rows long, silver_amount double"
    return create_small_df(spark, run_metrics, schema)


RESUME_ORDERS_AFTER_STOP_SQL = f"""
WITH {ORDERS_SQL},
due AS (
    SELECT *, if(order_date < DATE '2025-03-01', 1, 2) AS run,
        (order_id IS NOT NULL AND amount > 0) IS TRUE AS valid
    FROM cleaned_orders)
""" + "UNION ALL".join(
    f"""
    SELECT {run} AS run_no, (SELECT count(*) FROM due WHERE run = {run}) AS rows_read,
        (SELECT count(*) FROM due WHERE run = {run} AND NOT valid) AS rows_dropped,
        count(*) AS silver_rows, coalesce(sum(amount), 0) AS silver_amount
    FROM (FROM due WHERE valid AND run <= {run}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_ORDER_SQL}) = 1)
    """ for run in (1, 2, 3)
)


class _InjectedFailure(Exception):
    """Raised to simulate a crash when testing recovery."""


def _inject_failure(_: RuleCounts) -> None:
    raise _InjectedFailure(
        "recovery drill: stopping before the batch's progress is recorded"
    )


def recover_customers_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash, restart the customers pipeline, and count the output rows per country.

    The first batch fails after its outputs are written but before its checkpoint is committed. The
    restart reprocesses that batch and must not write duplicates.
    """
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    spec = shop.spec("customers").storing(STAGING, QUARANTINE, SILVER)
    source = stream_in_batches(workspace, spec.bronze_path)
    with suppress(_InjectedFailure):
        Refinery(workspace, spec, source=source).run(after_batch=_inject_failure)
    refinery = Refinery(workspace, spec, source=source)
    refinery.run()

    outputs = {
        "staging_rows": refinery.staging,
        "quarantined_rows": refinery.quarantine,
        "silver_rows": refinery.silver,
    }
    countries_df = union_table_reports(
        {name: table.read().select("country") for name, table in outputs.items()}
    )
    return countries_df.groupBy("country").agg(
        *[count_if(col("table_name") == name).alias(name) for name in outputs]
    )


RECOVER_CUSTOMERS_AFTER_CRASH_SQL = f"""
WITH {CUSTOMERS_SQL}
SELECT country, count(*) FILTER (customer_id IS NOT NULL AND email IS NOT NULL) AS staging_rows,
    count(*) - staging_rows AS quarantined_rows,
    (SELECT count(*) FROM current_customers s WHERE s.country = c.country) AS silver_rows
FROM cleaned_customers c GROUP BY country
"""


def rebuild_after_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver customers with the age rule set to drop, and return the affected customers."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark)
    lenient_refinery = _run_refinery(shop, "customers", workspace.root, SILVER)
    old_df = lenient_refinery.silver.read().drop(*AUDIT_COLUMNS)

    strict_rules = [
        {**rule, "action": "drop"} if rule["name"] == "valid_age" else rule
        for rule in lenient_refinery.spec.expectations
    ]
    strict_refinery = Refinery(
        workspace, replace(lenient_refinery.spec, expectations=strict_rules)
    )
    strict_refinery.run(full_refresh=True)
    new_df = strict_refinery.silver.read()
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), expr("old.customer_id = new.customer_id"), "left")
        .filter(~null_safe_equal("old", "new", old_df.columns))
        .selectExpr(
            "old.customer_id",
            "if(new.customer_id IS NULL, 'removed', 'replaced') AS outcome",
            "old.age AS old_age",
            "old.updated_at AS old_updated_at",
            "new.age AS new_age",
            "new.updated_at AS new_updated_at",
        )
    )


REBUILD_AFTER_RULE_CHANGE_SQL = f"""
WITH {CUSTOMERS_SQL},
rebuilt AS (
    FROM valid_customers WHERE age BETWEEN 1 AND 149
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_CUSTOMER_SQL}) = 1)
SELECT o.customer_id, if(n.customer_id IS NULL, 'removed', 'replaced') AS outcome,
    o.age AS old_age, o.updated_at AS old_updated_at,
    n.age AS new_age, n.updated_at AS new_updated_at
FROM current_customers o LEFT JOIN rebuilt n ON o.customer_id = n.customer_id
WHERE (o.age BETWEEN 1 AND 149) IS NOT TRUE
"""


def verify_silver_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the silver customers and orders tables and reconcile their keys against the source."""
    shop = Shop(spark, data_dir)
    workspace = Workspace(spark, work_dir)

    def verify_table(table_name: str) -> DataFrame:
        refinery = _run_refinery(shop, table_name, workspace.root, SILVER)
        return verify(refinery.spec, refinery.read_source(), refinery.silver.read())

    customer_report_df, order_report_df = run_concurrently(
        spark, [partial(verify_table, "customers"), partial(verify_table, "orders")]
    )
    return customer_report_df.union(order_report_df)


VERIFY_SILVER_TABLES_SQL = f"WITH {CUSTOMERS_SQL}, {ORDERS_SQL}" + "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name,
        (SELECT count(DISTINCT {key}) FROM cleaned_{table}) AS source_keys,
        count(*) AS silver_rows,
        (SELECT count(DISTINCT {key}) FROM cleaned_{table} ANTI JOIN current_{table} USING ({key}))
            AS lost_keys,
        count(*) - count(DISTINCT {key}) AS duplicate_keys,
        count(*) FILTER ({warn_condition}) AS warned_rows
    FROM current_{table}
    """
    for table, key, warn_condition in [
        ("customers", "customer_id", "(age BETWEEN 1 AND 149) IS NOT TRUE"),
        ("orders", "order_id", "status IS NULL"),
    ]
)
