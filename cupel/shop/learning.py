"""Quality rules, imputation models and table specs inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, upper

from cupel.functions.emails import extract_domain
from cupel.operators.learning import ModeImputer, fit_outlier_bounds
from cupel.operators.rules import Rule
from cupel.operators.skew import skew_join
from cupel.plans.suggest import build_suggestion_report
from cupel.shop.tables import Shop, start_of_day
from cupel.sources.workspace import Workspace

PLAUSIBLE_PRICE_RULE = Rule(
    "plausible_price", "unit_price BETWEEN low_price AND high_price"
)


def learn_price_bounds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and store per-SKU price bounds from pre-March order lines, and count later outliers."""
    order_lines = (
        Shop(spark, data_dir).raw("order_lines").withColumn("sku", upper("sku"))
    )
    before_cutoff = col("updated_at") < start_of_day("2025-03-01")
    workspace = Workspace(spark, work_dir)
    training_df = order_lines.filter(before_cutoff & (col("unit_price") > 0))
    bounds_table = workspace.table("price_bounds")
    bounds_table.replace(
        fit_outlier_bounds(workspace, training_df, "sku", "unit_price").selectExpr(
            "sku",
            "training_rows",
            "CAST(low AS decimal(14, 2)) AS low_price",
            "CAST(high AS decimal(14, 2)) AS high_price",
        )
    )
    bounds = bounds_table.read()
    check_counts = (
        skew_join(order_lines.filter(~before_cutoff), bounds, ["sku"], "inner")
        .groupBy("sku")
        .agg(
            count("*").alias("checked_rows"),
            count_if(PLAUSIBLE_PRICE_RULE.violated).alias("warned_rows"),
        )
    )
    return bounds.join(check_counts, "sku", "left").fillna(
        0, ["checked_rows", "warned_rows"]
    )


LEARN_PRICE_BOUNDS_SQL = """
WITH lines AS (
    SELECT upper(replace(sku, 'ß', 'SS')) AS sku, CAST(unit_price AS DECIMAL(14, 2)) AS price,
        updated_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' AS past
    FROM bronze_order_lines WHERE sku IS NOT NULL),
quartiles AS (
    SELECT sku, count(*) AS n, list(price ORDER BY price)[(n + 3) // 4] AS q1,
        list(price ORDER BY price)[(3 * n + 3) // 4] AS q3
    FROM lines WHERE past AND price > 0 GROUP BY sku HAVING n >= 10),
bounds AS (
    SELECT sku, n AS training_rows, CAST(q1 - 3 * (q3 - q1) AS DECIMAL(14, 2)) AS low_price,
        CAST(q3 + 3 * (q3 - q1) AS DECIMAL(14, 2)) AS high_price
    FROM quartiles)
SELECT b.*, count(l.sku) AS checked_rows,
    count(l.sku) FILTER ((price BETWEEN low_price AND high_price) IS NOT TRUE) AS warned_rows
FROM bounds b LEFT JOIN lines l ON b.sku = l.sku AND NOT past GROUP BY ALL
"""


def learn_country_fill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a country imputer on the email domains of pre-February rows, and predict all other rows.

    Where a predicted row already has a country, ``actual_country`` serves as the ground truth.
    """
    raw_customers = Shop(spark, data_dir).raw("customers")
    customers = raw_customers.withColumn("actual_country", upper("country"))
    before_cutoff = col("updated_at") < start_of_day("2025-02-01")
    is_training = (isnotnull("country") & before_cutoff).eqNullSafe(True)
    domain = extract_domain(col("email"))
    model_table = Workspace(spark, work_dir).table("country_by_domain")
    imputer = ModeImputer.fit(
        customers.filter(is_training), domain, col("actual_country"), model_table
    )
    predictions = imputer.predict(
        customers.filter(~is_training), domain, "predicted_country"
    )
    return predictions.select(
        "cust_id", "email", "updated_at", "actual_country", "predicted_country"
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a table spec for the customer extracts, with supporting evidence for each entry."""
    return build_suggestion_report(
        Shop(spark, data_dir).read("customer_extracts"), "customer_extracts"
    )
