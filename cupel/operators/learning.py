"""Fit rule thresholds and imputation values from historical data instead of hard-coding them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, expr, when, zeroifnull

from cupel.functions.columns import column
from cupel.operators.dedup import deduplicate_with_counts, keep_first
from cupel.operators.skew import skew_join
from cupel.operators.timeline import Timeline, sum_before
from cupel.sources.stored import StoredTable
from cupel.sources.workspace import Workspace


def fit_outlier_bounds(
    workspace: Workspace,
    training: DataFrame,
    group_col: str,
    value_col: str,
    min_rows: int = 10,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Compute Tukey's fences, ``low`` and ``high``, at ``iqr_multiplier`` IQRs beyond the quartiles.

    Returns one row per group with at least ``min_rows`` values, counted in ``training_rows``. The
    quartiles are exact. They are computed from cumulative counts over each group's distinct values,
    which avoids collecting all of a group's values.
    """
    values = training.select(
        column(group_col).alias("group"), column(value_col).alias("value")
    ).dropna()
    counts = workspace.materialize(deduplicate_with_counts(values, "rows"))
    group_sizes = counts.groupBy("group").agg(F.sum("rows").alias("training_rows"))
    ranked = Timeline(counts, ["group"], ["value"]).walk(
        counts, below=sum_before(col("rows"))
    )
    with_group_sizes = skew_join(ranked, group_sizes, ["group"], "inner", like=counts)

    def quartile(number: int) -> Column:
        at_or_above = 4 * (zeroifnull("below") + col("rows")) >= number * col(
            "training_rows"
        )
        return F.min(when(at_or_above, col("value")))

    margin = iqr_multiplier * (quartile(3) - quartile(1))
    return (
        with_group_sizes.filter(col("training_rows") >= min_rows)
        .groupBy(col("group").alias(group_col), "training_rows")
        .agg((quartile(1) - margin).alias("low"), (quartile(3) + margin).alias("high"))
    )


@dataclass(frozen=True)
class ModeImputer:
    """Predicts the most frequent label for a feature value, falling back to the global mode.

    The model is a table with one row per feature value, where the null row holds the global mode.
    It is joined rather than collected, because the feature's cardinality grows with the data.
    """

    model: DataFrame

    @classmethod
    def fit(
        cls, training: DataFrame, feature: Column, label: Column, table: StoredTable
    ) -> ModeImputer:
        """Fit on the labelled rows and save the model. Ties go to the smallest label."""
        counts = (
            training.filter(label.isNotNull())
            .groupBy(feature.alias("_clue"), label.alias("_label"))
            .count()
            .withColumn("_clue", expr("explode(array_distinct(array(_clue, NULL)))"))
            .groupBy("_clue", "_label")
            .agg(F.sum("count").alias("count"))
        )
        modes = keep_first(counts, ["_clue"], [desc("count"), asc("_label")])
        table.replace(modes.drop("count"))
        return cls(table.read())

    def predict(self, df: DataFrame, feature: Column, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. It is null only if the model is empty."""
        global_mode = self.model.filter("_clue IS NULL").select("_label").scalar()
        joined = skew_join(df.withColumn("_clue", feature), self.model, ["_clue"])
        return joined.withColumn(output_col, coalesce("_label", global_mode)).drop(
            "_clue", "_label"
        )
