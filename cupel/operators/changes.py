"""Build change feeds: the inserts, updates and deletes between snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from cupel.functions.columns import (
    all_not_null,
    quote_identifiers,
    column,
    null_safe_equal,
    unique_column_name,
)
from cupel.functions.hashing import per_key
from cupel.operators.dedup import Deletes, Versioning
from cupel.operators.steps import stack

# Change feed metadata columns and change types.
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

# No-op upsert outcomes: the source row does not outrank the target row, or there is no source row.
UNCHANGED, UNTOUCHED = "unchanged", "untouched"


def classify_upserts(
    target: DataFrame, source: DataFrame, versioning: Versioning
) -> DataFrame:
    """Label rows with their upsert outcome in ``_change_type``.

    Both inputs must have one row per key. Extra target columns are preserved. A new key is an
    insert, and a superseded row and its replacement are an update's preimage and postimage. A
    target row is ``unchanged`` if it outranks or ties with the source row, and ``untouched`` if no
    source row matches.
    """
    rows = stack(
        target.withColumn("_new", lit(False)), source.withColumn("_new", lit(True))
    )
    window = per_key(versioning.keys).orderBy(*versioning.winner_first(source), "_new")
    is_source = col("_new")
    is_first = lag("_new").over(window).isNull()
    is_last = lead("_new").over(window).isNull()
    outcome = (
        when(is_first & is_source, when(is_last, INSERT).otherwise(POSTIMAGE))
        .when(is_first, when(is_last, UNTOUCHED).otherwise(UNCHANGED))
        .when(~is_source, PREIMAGE)
    )
    return (
        rows.withColumn(CHANGE_TYPE, outcome)
        .filter(isnotnull(CHANGE_TYPE))
        .drop("_new")
    )


def resolve_soft_deletes(
    outcomes: DataFrame, keys: Sequence[str], deletes: Deletes
) -> DataFrame:
    """Rewrite upsert outcomes so that soft-deleted rows are treated as absent.

    An update that sets the delete marker becomes a delete, and one that clears it an insert.
    """
    kind = col(CHANGE_TYPE)
    unpaired = count("*").over(per_key(keys)) == 1
    resolved = when(unpaired & (kind == PREIMAGE), DELETE).when(
        unpaired & (kind == POSTIMAGE), INSERT
    )
    active_rows = outcomes.filter(~deletes.marked.eqNullSafe(True))
    return active_rows.withColumn(CHANGE_TYPE, resolved.otherwise(kind))


def filter_change_types(changes: DataFrame, *change_types: str) -> DataFrame:
    """Filter to the given change types and drop the change type column."""
    return changes.filter(col(CHANGE_TYPE).isin(*change_types)).drop(CHANGE_TYPE)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join with null-safe equality on the join keys."""
    right_keys = right.select(quote_identifiers(keys)).alias("wanted")
    return left.alias("held").join(
        right_keys, null_safe_equal("held", "wanted", keys), how
    )


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a single commit's changes to a snapshot."""
    retained = null_safe_join(
        snapshot, filter_change_types(changes, PREIMAGE, DELETE), keys, "anti"
    )
    return retained.union(
        filter_change_types(changes, INSERT, POSTIMAGE).select(
            quote_identifiers(snapshot.columns)
        )
    )


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    ignored_cols: Sequence[str] = (),
    unchanged: bool = False,
) -> DataFrame:
    """Compute the change feed between two snapshots, skipping changes only in ``ignored_cols``.

    If ``unchanged`` is set, the remaining rows of ``after`` are included with that change type. The
    join uses the top-level key columns, so a side last joined on them is not shuffled again.
    """
    exists_col = unique_column_name(after, "_held")

    def tag_side(snapshot: DataFrame, alias: str) -> DataFrame:
        return snapshot.select(
            *quote_identifiers(after.columns), lit(True).alias(exists_col)
        ).alias(alias)

    def pack_row(alias: str) -> Column:
        fields = (f"{alias}.{field}" for field in quote_identifiers(after.columns))
        return when(col(f"{alias}.{exists_col}"), struct(*fields)).alias(alias)

    join_condition = null_safe_equal("_old", "_new", keys)
    pairs = tag_side(before, "_old").join(
        tag_side(after, "_new"), join_condition, "full"
    )
    tracked_cols = after.drop(*ignored_cols).columns
    return _to_change_rows(
        pairs.select(pack_row("_old"), pack_row("_new")), tracked_cols, unchanged
    )


def diff_exports(
    exports: DataFrame,
    date_col: str,
    versioning: Versioning,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Compute the change feed between consecutive full exports. The first export is all inserts.

    Returns the newer export's date, the keys, ``tracked_cols`` and ``_change_type``. Rows with a
    null key are ignored. Every other row is emitted as the new value for its own export and the old
    value for the next, so a single aggregation both deduplicates keys and pairs the snapshots.
    """
    # One row per export date, which keeps the unpartitioned window and the broadcast small.
    export_dates = (
        exports.select(column(date_col))
        .distinct()
        .withColumn(
            "_next", lead(column(date_col)).over(Window.orderBy(column(date_col)))
        )
    )
    sort_key = versioning.comparable(exports.drop(date_col))
    values = struct(*quote_identifiers(tracked_cols))
    is_new = col("_date") == column(date_col)
    pairs = (
        exports.filter(all_not_null(versioning.keys))
        .join(broadcast(export_dates), date_col)
        .withColumn("_date", explode(array(column(date_col), "_next")))
        .filter("_date IS NOT NULL")
        .groupBy("_date", *quote_identifiers(versioning.keys))
        .agg(
            max_by(values, when(~is_new, sort_key)).alias("_old"),
            max_by(values, when(is_new, sort_key)).alias("_new"),
        )
    )
    return _to_change_rows(pairs.withColumnRenamed("_date", date_col), tracked_cols)


def _to_change_rows(
    pairs: DataFrame, tracked_cols: Sequence[str], unchanged: bool = False
) -> DataFrame:
    """Convert the nullable ``_old`` and ``_new`` structs into change feed rows."""

    def build_image(side: str, change_type: str):
        return col(side).withField(CHANGE_TYPE, lit(change_type))

    images = (
        when(isnull("_old"), array(build_image("_new", INSERT)))
        .when(isnull("_new"), array(build_image("_old", DELETE)))
        .when(
            ~null_safe_equal("_old", "_new", tracked_cols),
            array(build_image("_old", PREIMAGE), build_image("_new", POSTIMAGE)),
        )
    )
    if unchanged:
        images = images.otherwise(array(build_image("_new", UNCHANGED)))
    return pairs.select("*", inline(images)).drop("_old", "_new")
