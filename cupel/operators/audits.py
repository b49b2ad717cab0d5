"""Data quality audits across the rows of a key, across days and across systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    bool_and,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    trunc,
    unix_date,
    when,
)

from cupel.functions.columns import all_not_null, quote_identifiers, column
from cupel.operators.dedup import Versioning, deduplicate_with_counts
from cupel.operators.rules import DROP, RuleSet


def find_lost_or_stale_keys(
    cleaned: DataFrame, rules: RuleSet, versioning: Versioning
) -> DataFrame:
    """Find keys that drop rules removed (``lost``) or left at an older version (``stale``)."""
    rejected = rules.breaks(DROP)
    event_time = column(versioning.clock)
    keys = quote_identifiers(versioning.keys)
    key_stats = (
        cleaned.filter(all_not_null(versioning.keys))
        .groupBy(*keys)
        .agg(
            bool_and(rejected).alias("_lost"),
            count_if(rejected).alias("rejected_rows"),
            F.max(when(~rejected, event_time)).alias("latest_valid_at"),
            F.max(when(rejected, event_time)).alias("latest_rejected_at"),
        )
    )
    # Compare as arrays so that null sorts below any timestamp instead of making the result null.
    is_stale = array("latest_rejected_at") > array("latest_valid_at")
    problem = when(col("_lost"), "lost").when(is_stale, "stale").alias("problem")
    return key_stats.select(
        *keys, problem, "rejected_rows", "latest_valid_at", "latest_rejected_at"
    ).filter("problem IS NOT NULL")


def find_future_dated_keys(
    df: DataFrame, versioning: Versioning, now: Column
) -> DataFrame:
    """Find keys with a version dated after ``now``, which masks updates until that time.

    Returns that timestamp as ``frozen_until``, with the count and latest timestamp of the masked
    versions. Rows with the same key and timestamp, such as redeliveries, count as one version.
    """
    event_time = column(versioning.clock)
    keys = quote_identifiers(versioning.keys)
    return (
        df.select(*keys, event_time)
        .distinct()
        .groupBy(keys)
        .agg(
            F.max(event_time).alias("frozen_until"),
            count_if(event_time <= now).alias("hidden_versions"),
            F.max(when(event_time <= now, event_time)).alias("latest_hidden_at"),
        )
        .filter(col("frozen_until") > now)
    )


def find_key_variants(df: DataFrame, key: str) -> DataFrame:
    """Find keys with several spellings that differ only in case or leading and trailing spaces.

    Returns one row per normalized key, with the most frequent spelling, its row count, and the
    row count of all other spellings in ``stray_rows``.
    """
    spelling_counts = deduplicate_with_counts(
        df.select(column(key).alias("spelling")), "rows"
    )
    return (
        spelling_counts.groupBy(F.lower(trim("spelling")).alias("folded_key"))
        .agg(
            expr("count(*) AS spellings"),
            expr("min_by(spelling, struct(-rows, spelling)) AS usual_spelling"),
            expr("max(rows) AS usual_rows"),
            expr("sum(rows) - max(rows) AS stray_rows"),
        )
        .filter("spellings > 1 AND folded_key <> ''")
    )


def find_anomalous_days(
    df: DataFrame,
    date_col: str,
    measures: Mapping[str, Column],
    lookback_days: int = 28,
    min_days: int = 7,
    mad_threshold: float = 8,
) -> DataFrame:
    """Find days on which an aggregate deviates from its trailing median (``usual``).

    The deviation must exceed both half the median's magnitude and ``mad_threshold`` times the
    trailing median absolute deviation (``spread``). Medians prevent one anomaly from masking the
    next. The windows run over one row per day and measure.

    Days without rows get the aggregates of an empty input, such as a count of 0. They are filled
    in only between the first and last weeks in which most days have rows, so an outlier date does
    not create a long gap.
    """
    aggregates = [
        measure.cast("double").alias(name) for name, measure in measures.items()
    ]
    observed = (
        df.filter(column(date_col).isNotNull())
        .groupBy(column(date_col))
        .agg(*aggregates)
    )
    empty_aggs = df.limit(0).agg(*aggregates).first()
    daily = (
        observed.union(
            _missing_days(observed, date_col).select("*", *map(lit, empty_aggs))
        )
        .unpivot(column(date_col), list(measures), "measure", "observed")
        .dropna()
    )
    measure_window = Window.partitionBy("measure").orderBy(unix_date(column(date_col)))
    trailing_window = measure_window.rangeBetween(-lookback_days, -1)
    deviations = sort_array(
        transform("_past", lambda value: F.abs(value - col("usual")))
    )
    tolerance = greatest(mad_threshold * col("spread"), F.abs("usual") / 2)
    return (
        daily.withColumn(
            "_past", sort_array(collect_list("observed").over(trailing_window))
        )
        .filter(size("_past") >= min_days)
        .withColumn("usual", _median(col("_past")))
        .withColumn("spread", _median(deviations))
        .filter(F.abs(col("observed") - col("usual")) > tolerance)
        .drop("_past")
    )


def _missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Return the missing dates. The collected array is bounded at one entry per calendar day."""
    observed_dates = collect_list(column(date_col)).alias("seen")
    weeks = daily.groupBy(trunc(column(date_col), "week")).agg(observed_dates)
    active_week = when(size("seen") > 3, col("seen"))
    period = sequence(F.min(array_min(active_week)), F.max(array_max(active_week)))
    gaps = weeks.agg(
        array_except(period, flatten(collect_list("seen"))).alias("missing")
    )
    return gaps.select(explode("missing"))


def _median(sorted_array: Column) -> Column:
    lower, upper = (
        get(sorted_array, shiftright(size(sorted_array) - n, 1)) for n in (1, 0)
    )
    return (lower + upper) / 2


def reconcile_tables(
    ours: DataFrame, theirs: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compare two tables with unique keys, returning a ``key_count`` per column and ``outcome``."""
    key = struct(*quote_identifiers(keys)).alias("key")
    values = struct(*quote_identifiers(columns))
    joined = ours.select(key, values.alias("ours")).join(
        theirs.select(key, values.alias("theirs")), "key", "full"
    )

    def compare_column(name: str) -> Column:
        our_value = col("ours")[name]
        their_value = col("theirs")[name]
        outcome = (
            when(isnull("theirs"), "key_only_ours")
            .when(isnull("ours"), "key_only_theirs")
            .when(our_value.eqNullSafe(their_value), "same")
            .when(their_value.isNull(), "value_only_ours")
            .when(our_value.isNull(), "value_only_theirs")
            .otherwise("different")
        )
        return struct(lit(name).alias("column_name"), outcome.alias("outcome"))

    return deduplicate_with_counts(
        joined.select(inline(array(*map(compare_column, columns)))), "key_count"
    )
