"""Entity resolution for customers with multiple IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, upper, when

from cupel.functions.emails import address
from cupel.functions.parsing import read_text
from cupel.operators.linking import cluster_by_shared_values
from cupel.operators.matching import find_fuzzy_duplicates
from cupel.shop.tables import Shop
from cupel.sources.workspace import Workspace

# An email shared by more IDs than this is treated as a placeholder, not a personal address.
MAX_IDS_PER_EMAIL = 50


def link_customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer ID to a cluster of IDs linked transitively by shared emails."""
    customers = Shop(spark, data_dir).raw("customers")
    id_emails = customers.select(
        col("cust_id").alias("id"), address(col("email")).alias("value")
    )
    return cluster_by_shared_values(
        Workspace(spark), id_emails, MAX_IDS_PER_EMAIL
    ).withColumnRenamed("id", "cust_id")


LINK_CUSTOMERS_BY_EMAIL_SQL = """
WITH RECURSIVE uses AS (
    FROM (SELECT DISTINCT cust_id, lower(trim(email, ' ')) AS address FROM bronze_customers)
    WHERE cust_id IS NOT NULL AND address <> '' QUALIFY count(*) OVER (PARTITION BY address) <= 50),
links AS (SELECT a.cust_id AS here, b.cust_id AS there FROM uses a JOIN uses b USING (address)),
reach (cust_id, other) AS (
    SELECT cust_id, cust_id FROM bronze_customers WHERE cust_id IS NOT NULL
    UNION SELECT cust_id, there FROM reach JOIN links ON other = here)
SELECT cust_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reach GROUP BY cust_id
"""


def match_misspelt_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match emails to find pairs of likely duplicate customer IDs for review.

    Country and age must not conflict; ``confidence`` indicates how strongly they support the match.
    IDs that use a placeholder email are returned without a matching ID.
    """
    age = read_text(col("age"), "int")
    country = upper(trim("country"))
    customers = (
        Shop(spark, data_dir)
        .raw("customers")
        .select(
            col("cust_id").alias("id"),
            "email",
            when(age.between(1, 149), age).alias("age"),
            when(~country.isin("", "N/A"), country).alias("country"),
            col("updated_at").alias("seen_at"),
        )
    )
    pairs = find_fuzzy_duplicates(Workspace(spark), customers, MAX_IDS_PER_EMAIL)
    return pairs.withColumnRenamed("id", "cust_id")
