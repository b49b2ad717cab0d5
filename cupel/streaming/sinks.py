"""Sinks that apply a batch of rows to a stored table.

The target table holds all state, so there is no watermark or cutoff for late data. Given a
``Batch``, each sink is idempotent across replays. Callbacks run before the commit, so a crash
between the two delivers the same rows to the callback again.

Each batch is deduplicated or aggregated first, then merged with only the stored rows that match its
keys, and only changes are written. Batch size affects only how those stored rows are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, count, lit, struct
from pyspark.sql.types import DateType, IntegralType, StringType

from cupel.functions.columns import all_of, quote_identifiers, column
from cupel.functions.hashing import SHUFFLE_KEY, with_shuffle_key
from cupel.operators.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    UNCHANGED,
    UNTOUCHED,
    apply_changes,
    diff_snapshots,
    null_safe_join,
    filter_change_types,
    classify_upserts,
    resolve_soft_deletes,
)
from cupel.operators.dedup import Deletes, Versioning
from cupel.operators.feeds import DELETED, ChangeFeed
from cupel.operators.history import (
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    as_open_ranges,
    build_scd2_history,
)
from cupel.operators.skew import (
    broadcast_size_fits,
    fits_broadcast,
    adaptive_join,
    bloom_prefilter,
)
from cupel.operators.steps import stack
from cupel.session import cached, get_shuffle_partitions
from cupel.sources.stored import BATCH, Batch, StoredTable

ChangeListener = Callable[[DataFrame], object]

_MAX_FILTER_PARTITIONS = 1_000


def upsert(
    table: StoredTable,
    rows: DataFrame,
    versioning: Versioning,
    batch: Batch | None = None,
    on_outcomes: ChangeListener | None = None,
    deletes: Deletes | None = None,
) -> None:
    """Upsert the latest version of each key. A late or duplicate row never replaces a newer one.

    Keys are matched across partitions, since a new version may belong to a different partition.
    With ``deletes``, a key whose latest version is a delete is removed, and only a newer version
    restores it. ``on_outcomes`` receives the result of ``classify_upserts`` for the batch's keys.
    """
    if table.holds(batch):
        return
    keys = versioning.keys
    shuffle_versioning = replace(versioning, keys=[SHUFFLE_KEY, *keys])
    incoming_df = shuffle_versioning.current(with_shuffle_key(rows, keys))
    if not table.exists():
        _commit_changes(
            table,
            _as_inserts(incoming_df.drop(SHUFFLE_KEY)),
            keys,
            batch,
            on_outcomes,
            deletes,
        )
        return
    with cached(incoming_df):
        outcomes_df = classify_upserts(
            _find_matching_rows(table, incoming_df, keys),
            incoming_df,
            shuffle_versioning,
        )
        affected_df = outcomes_df.filter(F.col(CHANGE_TYPE) != UNTOUCHED).drop(
            SHUFFLE_KEY
        )
        _commit_changes(table, affected_df, keys, batch, on_outcomes, deletes)


def _find_matching_rows(
    table: StoredTable, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows matching the incoming keys, with the shuffle key added.

    A small key set is broadcast. Otherwise, stored rows are prefiltered with a Bloom filter and
    co-partitioned with the deduplicated batch, so that a large batch is shuffled only once.
    """
    key_count, can_broadcast, range_filter = _compute_key_stats(incoming_df, keys)

    def filter_candidates(stored_df: DataFrame) -> DataFrame:
        if can_broadcast:
            return null_safe_join(
                stored_df.filter(range_filter), broadcast(incoming_df), keys, "semi"
            )
        return bloom_prefilter(
            with_shuffle_key(stored_df.filter(range_filter), keys),
            incoming_df,
            [SHUFFLE_KEY, *keys],
            key_count,
        )

    candidates_df = with_shuffle_key(
        table.contenders(incoming_df.drop(SHUFFLE_KEY), filter_candidates), keys
    )
    if can_broadcast:
        return candidates_df
    return candidates_df.repartition(
        get_shuffle_partitions(incoming_df.sparkSession),
        SHUFFLE_KEY,
        *quote_identifiers(keys),
    )


def apply_feed(
    table: StoredTable,
    changes_df: DataFrame,
    feed: ChangeFeed,
    batch: Batch | None = None,
) -> None:
    """Apply a CDC feed to a replica table, tolerating late and duplicate events."""
    upsert(
        table, feed.events(changes_df), feed.versioning, batch, deletes=Deletes(DELETED)
    )


def overwrite_keys(
    table: StoredTable,
    keys_df: DataFrame,
    rows: DataFrame,
    versioning: Versioning,
    batch: Batch | None = None,
    on_changes: ChangeListener | None = None,
    deletes: Deletes | None = None,
) -> None:
    """Overwrite each key in ``keys_df`` with its latest version in ``rows``, or delete it if absent.

    The stored version is replaced even if it is newer.
    """
    latest_df = versioning.current(rows)
    stored_df = filter_by_keys(table.contenders(latest_df), keys_df, versioning.keys)
    changes_df = _diff_against_stored(
        stored_df, latest_df, versioning.keys, versioning.bookkeeping
    )
    _commit_changes(table, changes_df, versioning.keys, batch, on_changes, deletes)


def upsert_scd2_history(
    table: StoredTable,
    rows: DataFrame,
    versioning: Versioning,
    batch: Batch | None = None,
    on_changes: ChangeListener | None = None,
    deletes: Deletes | None = None,
) -> None:
    """Merge versions into an SCD Type 2 table. A late version splits the validity range it falls in.

    Only ranges that end after their key's earliest incoming version are recomputed. For in-order
    rows, that is just the open range, regardless of how long the key's history is.

    With ``deletes``, a delete closes the preceding range and is stored as a hidden tombstone, so the
    key has no row until a later version restores it.
    """
    if table.holds(batch):
        return
    keys = [*versioning.keys, VALID_FROM]
    if not table.exists():
        inserts_df = _as_inserts(build_scd2_history(rows, versioning))
        _commit_changes(table, inserts_df, keys, batch, on_changes, deletes)
        return
    incoming_df = as_open_ranges(rows, versioning)
    with cached(
        _find_affected_ranges(
            table.contenders(incoming_df), incoming_df, versioning.keys
        )
    ) as affected_df:
        stored_versions_df = affected_df.withColumnRenamed(VALID_FROM, versioning.clock)
        history_df = build_scd2_history(
            rows.union(stored_versions_df.select(quote_identifiers(rows.columns))),
            versioning,
        )
        changes_df = _diff_against_stored(
            affected_df, history_df, keys, versioning.bookkeeping
        )
        _commit_changes(table, changes_df, keys, batch, on_changes, deletes)


def _find_affected_ranges(
    history_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored ranges that end after the start of their key's earliest incoming version."""

    # Wrapping values in structs makes the join null-safe and sorts null timestamps first.
    def wrap_timestamp(col_name: str) -> Column:
        return struct(F.col(col_name).alias("at"))

    join_key = struct(*quote_identifiers(keys))
    earliest_df = incoming_df.groupBy(join_key.alias("_key")).agg(
        F.min(wrap_timestamp(VALID_FROM)).alias("_since")
    )
    joined_df = adaptive_join(
        history_df.withColumn("_key", join_key), earliest_df, ["_key"], "inner"
    )
    is_affected = F.col(IS_CURRENT) | (wrap_timestamp(VALID_TO) > F.col("_since"))
    return joined_df.filter(is_affected).drop("_key", "_since")


def append_deduplicated(
    table: StoredTable,
    rows: DataFrame,
    batch: Batch | None = None,
    on_new: ChangeListener | None = None,
) -> None:
    """Append the distinct rows that are not already in the table, and pass them to ``on_new``.

    Duplicates always share a partition, so only the batch's partitions are read.
    """
    if table.holds(batch):
        return
    new_df = rows.distinct()
    if table.exists():
        stored_df = (
            table.contenders(rows)
            .drop(BATCH)
            .filter(_build_partition_filter(rows, table.partition_by))
        )
        if fits_broadcast(rows):
            stored_df = null_safe_join(stored_df, broadcast(rows), rows.columns, "semi")
        combined_df = stack(rows, stored_df.withColumn("_seen", lit(True)))
        match_counts_df = combined_df.groupBy(quote_identifiers(rows.columns)).agg(
            count("_seen").alias("_seen")
        )
        new_df = match_counts_df.filter("_seen = 0").drop("_seen")
    with cached(new_df) if on_new else nullcontext():
        if on_new:
            on_new(new_df)
        table.append(new_df, batch)


def merge_aggregates(
    table: StoredTable,
    partial_df: DataFrame,
    group_cols: Sequence[str],
    batch: Batch | None = None,
    agg_funcs: Mapping[str, Callable[[Column], Column]] | None = None,
) -> None:
    """Merge a batch's partial aggregates, one row per group, into the stored aggregates.

    Columns not in ``group_cols`` are summed, unless ``agg_funcs`` specifies another function, such
    as ``min``.
    """
    if table.holds(batch):
        return
    if not table.exists():
        table.change(_as_inserts(partial_df), group_cols, batch)
        return
    agg_exprs = [
        (agg_funcs or {}).get(name, F.sum)(column(name)).alias(name)
        for name in partial_df.drop(*group_cols).columns
    ]
    with cached(partial_df), cached(
        filter_by_keys(table.contenders(partial_df), partial_df, group_cols)
    ) as stored_df:
        merged_df = (
            partial_df.unionByName(stored_df.drop(BATCH))
            .groupBy(quote_identifiers(group_cols))
            .agg(*agg_exprs)
        )
        table.change(_as_deletes_and_inserts(stored_df, merged_df), group_cols, batch)


def upsert_with_summary(
    table: StoredTable,
    rows: DataFrame,
    versioning: Versioning,
    summary_table: StoredTable,
    summarize: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Upsert into a partitioned table and keep ``summary_table`` equal to ``summarize`` of all its rows.

    The summary's grouping keys must include the table's partition columns. Changed partitions are
    recomputed in full, since adding and subtracting deltas would accumulate floating-point error.
    """
    if not table.partition_by:
        raise ValueError(f"{table.path} has no partitions to summarise one by one")

    def refresh_summary(outcomes_df: DataFrame) -> None:
        changes_df = outcomes_df.filter(F.col(CHANGE_TYPE) != UNCHANGED)
        if table.exists():
            partition_filter = _build_partition_filter(changes_df, table.partition_by)
            summary_df = summarize(
                apply_changes(
                    table.read().filter(partition_filter), changes_df, versioning.keys
                )
            )
            summary_changes_df = _as_deletes_and_inserts(
                summary_table.contenders(summary_df).filter(partition_filter),
                summary_df,
            )
        else:
            summary_changes_df = _as_inserts(
                summarize(filter_change_types(changes_df, INSERT))
            )
        summary_table.change(summary_changes_df, table.partition_by, batch)

    upsert(table, rows, versioning, batch, refresh_summary)


def filter_by_keys(
    stored_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in ``keys_df``, which must have one row per key.

    A range filter on the first key column is pushed down to the scan to skip row groups.
    """
    _, can_broadcast, range_filter = _compute_key_stats(keys_df, keys)
    stored_df = stored_df.filter(range_filter)
    return null_safe_join(
        stored_df, broadcast(keys_df) if can_broadcast else keys_df, keys, "semi"
    )


def get_changed_rows_since(
    table: StoredTable, baseline_batches: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows removed from and added to an upserted table since it held only ``baseline_batches``.

    All other rows are unchanged, so diffing the two results is equivalent to diffing full snapshots.
    The table must not have been compacted or replaced in between.
    """
    in_baseline = F.col(BATCH).isin(
        [name.removeprefix(f"{BATCH}=") for name in baseline_batches]
    )
    superseded_df = table.superseded_keys(~in_baseline)
    keys = table.layout().keys
    removed_df = table.read(
        by_key=True,
        only=lambda rows: filter_by_keys(rows.filter(in_baseline), superseded_df, keys),
    )
    return removed_df, table.read(
        by_key=True, only=lambda rows: rows.filter(~in_baseline)
    )


def _compute_key_stats(
    keys_df: DataFrame, keys: Sequence[str]
) -> tuple[int, bool, Column]:
    """Return the key count, whether the keys can be broadcast, and a range filter on the first key."""
    keys_df = keys_df.select(quote_identifiers(keys))
    leading_key = column(keys[0])
    supports_range = isinstance(
        keys_df.schema[0].dataType, StringType | IntegralType | DateType
    )
    range_stats = (
        [F.min(leading_key), F.max(leading_key), bool_or(leading_key.isNull())]
        if supports_range
        else []
    )
    key_count, can_broadcast, *range_stats = keys_df.agg(
        count("*"), broadcast_size_fits(keys_df), *range_stats
    ).first()
    if not supports_range:
        return key_count, can_broadcast, lit(True)
    range_filter = leading_key.between(*range_stats[:2])
    return (
        key_count,
        can_broadcast,
        range_filter | leading_key.isNull() if range_stats[2] else range_filter,
    )


def _commit_changes(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    batch: Batch | None,
    listener: ChangeListener | None,
    deletes: Deletes | None = None,
) -> None:
    with cached(changes_df, merged=True) if listener else nullcontext():
        if listener:
            listener(
                (
                    resolve_soft_deletes(changes_df, keys, deletes)
                    if deletes
                    else changes_df
                ).drop(BATCH)
            )
        table.change(changes_df, keys, batch, deletes.marked if deletes else None)


def _with_null_batch(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BATCH, lit(None).cast("string"))


def _as_inserts(rows: DataFrame) -> DataFrame:
    return _with_null_batch(rows).withColumn(CHANGE_TYPE, lit(INSERT))


def _as_deletes_and_inserts(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return stored_df.withColumn(CHANGE_TYPE, lit(DELETE)).unionByName(
        _as_inserts(new_df)
    )


def _diff_against_stored(
    stored_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignored_cols: Sequence[str],
) -> DataFrame:
    return diff_snapshots(
        stored_df, _with_null_batch(new_df), keys, [*ignored_cols, BATCH]
    )


def _build_partition_filter(rows: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a partition pruning filter that matches at least the partitions in ``rows``.

    Nothing is pruned if ``rows`` spans more than ``_MAX_FILTER_PARTITIONS`` partitions.
    """
    string_cols = [column(name).cast("string") for name in partition_by]
    partitions = (
        rows.select(string_cols).distinct().take(_MAX_FILTER_PARTITIONS + 1)
        if string_cols
        else []
    )
    if len(partitions) > _MAX_FILTER_PARTITIONS:
        return lit(True)

    def null_safe_isin(col: Column, values: set) -> Column:
        return col.isin(sorted(values - {None})) | (col.isNull() & lit(None in values))

    return all_of(
        null_safe_isin(col, {row[i] for row in partitions})
        for i, col in enumerate(string_cols)
    )
