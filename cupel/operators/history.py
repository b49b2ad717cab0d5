"""Temporal queries over the version history of each key.

Most functions take a ``Versioning``, whose leading sequence column (``clock``) is the event time.
When rows share a key and event time, the top-ranked row is used as the version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    get,
    greatest,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    unix_micros,
    when,
    xxhash64,
)

from cupel.functions.columns import all_not_null, quote_identifiers, column
from cupel.functions.hashing import fingerprint, key_hash, per_key
from cupel.operators.dedup import Versioning, deduplicate_with_counts
from cupel.operators.steps import stack
from cupel.operators.timeline import Look, Timeline, following, max_before, previous

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"


def scan_versions(
    df: DataFrame, versioning: Versioning, **window_exprs: Look
) -> DataFrame:
    """Deduplicate by key and event time, then add a column for each window expression."""
    timeline = Timeline(df, versioning.keys, [versioning.clock])
    return timeline.walk(
        versioning.current(timeline.gather(df), per=[versioning.clock]), **window_exprs
    )


def build_scd2_history(df: DataFrame, versioning: Versioning) -> DataFrame:
    """Build an SCD Type 2 history with a half-open validity range for each version.

    The event time becomes ``valid_from``, with null sorting first. Consecutive versions with equal
    values are not merged, because a late-arriving version may still fall between them.
    """
    versions = scan_versions(
        df, versioning, **{VALID_TO: following(column(versioning.clock))}
    )
    return versions.withColumnRenamed(versioning.clock, VALID_FROM).withColumn(
        IS_CURRENT, isnull(VALID_TO)
    )


def as_open_ranges(versions: DataFrame, versioning: Versioning) -> DataFrame:
    """Convert versions to the SCD Type 2 schema, marking each as current and open-ended."""
    null_end = lit(None).cast(
        versions.select(column(versioning.clock)).schema[0].dataType
    )
    ranges = versions.withColumnRenamed(versioning.clock, VALID_FROM)
    return ranges.withColumns({VALID_TO: null_end, IS_CURRENT: lit(True)})


def find_invalid_ranges(
    history: DataFrame, keys: Sequence[str], allow_gaps: bool = False
) -> DataFrame:
    """Find ranges that are empty, have a wrong ``is_current``, or do not end where the next starts.

    With ``allow_gaps``, a range may also end earlier or have no successor, as after a delete.
    """
    ranges = history.select(*quote_identifiers(keys), VALID_FROM, VALID_TO, IS_CURRENT)
    timeline = Timeline(ranges, keys, [VALID_FROM])
    with_next = timeline.walk(ranges, _next=following(struct(VALID_FROM)))
    end = col(VALID_TO)
    next_start = col("_next")[VALID_FROM]
    has_valid_end = when(isnull("_next"), end.isNull() | allow_gaps).otherwise(
        end <= next_start if allow_gaps else end == next_start
    )
    is_empty = (end <= col(VALID_FROM)).eqNullSafe(True)
    is_valid = has_valid_end & ~is_empty & (col(IS_CURRENT) == end.isNull())
    return with_next.filter(~is_valid.eqNullSafe(True)).drop("_next")


def changed_versions(
    df: DataFrame, versioning: Versioning, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the versions whose ``tracked_cols`` differ from the previous version.

    Adds the hash of those columns as ``content_hash`` and the previous version's hash as
    ``previous_hash``. Versions with a null event time are ignored.
    """
    content_hash = fingerprint(tracked_cols)
    versions = scan_versions(
        _drop_untimed_versions(df, versioning),
        versioning,
        previous_hash=previous(content_hash),
    )
    return versions.select(
        *quote_identifiers(df.columns),
        content_hash.alias("content_hash"),
        "previous_hash",
    ).filter("content_hash IS DISTINCT FROM previous_hash")


def transitions(df: DataFrame, versioning: Versioning, state_col: str) -> DataFrame:
    """Count transitions between each pair of states, with mean and max durations in seconds."""
    versions = _drop_untimed_versions(df, versioning).filter(
        column(state_col).isNotNull()
    )
    micros = unix_micros(column(versioning.clock))
    current_state = struct(column(state_col).alias("state"), micros.alias("micros"))
    elapsed_seconds = (micros - col("_last.micros")) / 1e6
    return (
        scan_versions(versions, versioning, _last=previous(current_state))
        .filter(col("_last.state") != column(state_col))
        .groupBy(
            col("_last.state").alias(f"from_{state_col}"),
            column(state_col).alias(f"to_{state_col}"),
        )
        .agg(
            count("*").alias("transitions"),
            avg(elapsed_seconds).alias("mean_seconds"),
            F.max(elapsed_seconds).alias("max_seconds"),
        )
    )


def snapshots_as_of(
    df: DataFrame, versioning: Versioning, dates: Sequence[date]
) -> DataFrame:
    """Return a snapshot of the table at the start of each date, identified by ``as_of_date``."""
    all_dates = lit(sorted(set(dates)))
    eligible_dates = F.filter(
        all_dates, lambda day: column(versioning.clock) <= day.cast("timestamp")
    )
    # Deduplicate to one version per key and period first, so fewer rows are exploded across dates.
    dated = df.withColumn("_since", get(eligible_dates, 0)).filter("_since IS NOT NULL")
    next_period = lead("_since").over(per_key(versioning.keys).orderBy("_since"))
    since, until = col("_since"), col("_until")
    valid_dates = F.filter(
        all_dates, lambda day: (day >= since) & (until.isNull() | (day < until))
    )
    return (
        versioning.current(dated, per=["_since"])
        .withColumn("_until", next_period)
        .select(
            explode(valid_dates).alias("as_of_date"), *quote_identifiers(df.columns)
        )
    )


def as_of_join(
    events: DataFrame,
    event_time_col: str,
    versions: DataFrame,
    versioning: Versioning,
    value_cols: Mapping[str, str],
) -> DataFrame:
    """Join each event to the version of its key that was valid at ``event_time_col``.

    ``value_cols`` maps each output column to its source column in ``versions``. Outputs are null if
    no version existed yet, and null keys and timestamps never match. Events and versions are
    unioned into one timeline rather than joined pairwise, so the cost is linear even for a key with
    millions of both.
    """
    keys = quote_identifiers(versioning.keys)
    keyed = _drop_untimed_versions(versions, versioning).filter(
        all_not_null(versioning.keys)
    )
    version_rows = versioning.current(keyed, per=[versioning.clock]).select(
        *keys,
        column(versioning.clock).alias("_at"),
        struct(
            *[column(source).alias(name) for name, source in value_cols.items()]
        ).alias("_offer"),
    )
    # Version rows have a null _turn, so they sort before events with the same timestamp.
    event_rows = events.select(
        *keys,
        column(event_time_col).alias("_at"),
        xxhash64(*quote_identifiers(events.columns)).alias("_turn"),
        struct("*").alias("_event"),
    )
    key_times = stack(
        event_rows, keyed.select(*keys, column(versioning.clock).alias("_at"))
    )
    timeline = Timeline(key_times, versioning.keys, ["_at", "_turn"])
    matched = timeline.walk(
        stack(event_rows, version_rows), _match=previous(col("_offer"))
    )
    return matched.filter("_turn IS NOT NULL").select("_event.*", "_match.*")


def daily_state_counts(
    df: DataFrame,
    versioning: Versioning,
    state_col: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count the keys in each state at the end of each day.

    Returns ``report_date``, the state column and ``keys``. To avoid exploding keys across days,
    each state entry counts as +1 and each exit as -1, and dates are filled in after these deltas
    are summed. No window partition holds more than one row per day.
    """
    day = to_date(column(versioning.clock))
    in_range = df.filter(day <= last_day).withColumn(
        "_day", greatest(day, lit(first_day))
    )
    key_window = per_key(versioning.keys).orderBy("_day")
    intervals = versioning.current(in_range, per=["_day"]).select(
        column(state_col).alias("state"),
        "_day",
        lead("_day").over(key_window).alias("_left"),
    )
    deltas = (
        intervals.selectExpr("state", "stack(2, _day, 1, _left, -1) AS (day, change)")
        .filter("day IS NOT NULL")
        .groupBy("state", "day")
        .agg(F.sum("change").alias("change"))
    )
    state_window = Window.partitionBy("state").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "keys": F.sum("change").over(state_window),
            "until": coalesce(
                date_sub(lead("day").over(state_window), 1), lit(last_day)
            ),
        }
    )
    return running_totals.filter("keys > 0").select(
        explode(sequence("day", "until")).alias("report_date"),
        col("state").alias(state_col),
        "keys",
    )


def compact_log(df: DataFrame, versioning: Versioning, cutoff: Column) -> DataFrame:
    """Keep the distinct versions at or after ``cutoff``, and each key's latest version before it.

    ``source_rows`` counts the input rows compacted into each output row. A null event time is
    treated as before the cutoff.
    """
    sort_key = versioning.comparable(df)
    recent_version = when(column(versioning.clock) >= cutoff, sort_key)
    return (
        df.groupBy(
            key_hash(versioning.keys),
            *quote_identifiers(versioning.keys),
            recent_version.alias("_recent"),
        )
        .agg(
            max_by(struct("*"), sort_key).alias("_kept"),
            count("*").alias("source_rows"),
        )
        .select("_kept.*", "source_rows")
    )


def find_version_conflicts(df: DataFrame, versioning: Versioning) -> DataFrame:
    """Find keys and event times with conflicting rows, where only the tie-break picks a version.

    Returns the number of distinct ``variants``, the ``row_count`` including duplicates, and
    ``decides_current``, which is true if the key has no later version.
    """
    timeline = Timeline(df, versioning.keys, [versioning.clock])
    variant_counts = (
        deduplicate_with_counts(
            timeline.gather(df.drop(*versioning.bookkeeping)), "_copies"
        )
        .groupBy(*quote_identifiers([*versioning.keys, versioning.clock]))
        .agg(count("*").alias("variants"), F.sum("_copies").alias("row_count"))
    )
    return (
        timeline.walk(variant_counts, _next=following(column(versioning.clock)))
        .filter("variants > 1")
        .withColumn("decides_current", isnull("_next"))
        .drop("_next")
    )


def flag_out_of_order(
    df: DataFrame, keys: Sequence[str], clock: str, arrival: str
) -> DataFrame:
    """Add ``overtaken``: whether a strictly newer version of the key arrived strictly earlier.

    Identical rows are deduplicated first and counted in ``copies``.
    """
    # Rows that arrive together are sorted by event time, so only earlier arrivals can be newer.
    other_cols = [name for name in df.columns if name not in (*keys, arrival, clock)]
    timeline = Timeline(df, keys, [arrival, clock, *other_cols])
    deduplicated = deduplicate_with_counts(timeline.gather(df), "copies")
    with_running_max = timeline.walk(deduplicated, _newest=max_before(column(clock)))
    is_out_of_order = (col("_newest") > column(clock)).eqNullSafe(True)
    return with_running_max.withColumn("overtaken", is_out_of_order).drop("_newest")


def _drop_untimed_versions(df: DataFrame, versioning: Versioning) -> DataFrame:
    return df.filter(column(versioning.clock).isNotNull())
