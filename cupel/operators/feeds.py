"""Consume an upstream change feed whose rows may be late, duplicated or missing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    isnull,
    max_by,
    struct,
    when,
)

from cupel.functions.columns import all_not_null, quote_identifiers, null_safe_equal
from cupel.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
)
from cupel.operators.dedup import Versioning
from cupel.operators.history import scan_versions
from cupel.operators.timeline import Timeline, following, previous

DELETED = "_deleted"


def is_change_type(change_type: str) -> Column:
    """Return whether a feed row has exactly this change type. The result is never null."""
    return col(CHANGE_TYPE).eqNullSafe(change_type)


@dataclass(frozen=True)
class ChangeFeed:
    """Interprets the change feed of a table with the given keys.

    A key's current state comes from its highest commit version. Within a commit, deletes take
    precedence, followed by the greatest row by the ``tie_break`` columns and then the remaining
    columns. Rows with a null key are ignored. Rows with a null change type, as in an initial load,
    are treated as inserts.
    """

    keys: Sequence[str]
    tie_break: Sequence[str] = ()

    @property
    def versioning(self) -> Versioning:
        """The version ordering for the rows returned by ``events``."""
        sequence = [COMMIT_VERSION, DELETED, *self.tie_break]
        return Versioning(self.keys, sequence, bookkeeping=[COMMIT_TIMESTAMP])

    def keyed(self, feed: DataFrame) -> DataFrame:
        """Return the rows whose key columns are all non-null."""
        return feed.filter(all_not_null(self.keys))

    def events(self, feed: DataFrame) -> DataFrame:
        """Return upserts and deletes with a ``_deleted`` flag, excluding preimages."""
        after_images = self.keyed(feed).filter(~is_change_type(PREIMAGE))
        return after_images.withColumn(DELETED, is_change_type(DELETE)).drop(
            CHANGE_TYPE
        )

    @staticmethod
    def live(replica: DataFrame) -> DataFrame:
        """Filter out tombstones, which a replica keeps so late rows cannot restore deleted keys."""
        return replica.filter(~col(DELETED)).drop(DELETED)

    def current(self, feed: DataFrame) -> DataFrame:
        """Return the current snapshot: the latest row for each key, excluding deleted keys."""
        return self.live(self.versioning.current(self.events(feed)))

    def deleted_keys(self, feed: DataFrame) -> DataFrame:
        """Return keys deleted by their latest commit, with that commit as ``deleted_in_version``."""
        latest_commits = (
            self.keyed(feed)
            .groupBy(*quote_identifiers(self.keys))
            .agg(
                F.max(COMMIT_VERSION).alias("_last"),
                F.max(when(is_change_type(DELETE), col(COMMIT_VERSION))).alias(
                    "deleted_in_version"
                ),
            )
        )
        return latest_commits.filter("deleted_in_version = _last").drop("_last")

    def history(self, feed: DataFrame) -> DataFrame:
        """Return each upsert with its commit range and whether a delete or an update ended it."""
        event = struct(COMMIT_VERSION, DELETED)
        versions = scan_versions(
            self.events(feed), self.versioning, _next=following(event)
        )
        next_is_delete = col("_next")[DELETED]
        return self.live(versions).select(
            *quote_identifiers(_payload_columns(feed)),
            col(COMMIT_VERSION).alias("from_version"),
            col("_next")[COMMIT_VERSION].alias("to_version"),
            when(next_is_delete, "delete")
            .when(~next_is_delete, "update")
            .alias("ended_by"),
        )

    def net_changes(self, feed: DataFrame, is_applied: Column) -> DataFrame:
        """Return one ``net_change`` per changed key, relative to the ``is_applied`` rows."""
        events = self.events(feed)
        payload_cols = _payload_columns(feed)
        sort_key = self.versioning.comparable(events)
        state = when(~col(DELETED), struct(*quote_identifiers(payload_cols)))
        states = events.groupBy(*quote_identifiers(self.keys)).agg(
            max_by(state, when(is_applied, sort_key)).alias("_old"),
            max_by(state, sort_key).alias("_new"),
        )
        kind = (
            when(isnull("_old"), INSERT)
            .when(isnull("_new"), DELETE)
            .otherwise("update")
        )
        return (
            states.filter(~null_safe_equal("_old", "_new", payload_cols))
            .select(coalesce("_new", "_old").alias("_row"), kind.alias("net_change"))
            .select("_row.*", "net_change")
        )

    def gaps(self, feed: DataFrame) -> DataFrame:
        """Detect missing feed rows, returning one row per key, commit and ``problem``."""
        keyed = self.keyed(feed).fillna({CHANGE_TYPE: INSERT})
        timeline = Timeline(keyed, self.keys, [COMMIT_VERSION])
        change_types = (INSERT, PREIMAGE, POSTIMAGE, DELETE)
        commits = (
            timeline.gather(keyed)
            .groupBy(*quote_identifiers(self.keys), COMMIT_VERSION)
            .agg(
                *[
                    bool_or(is_change_type(kind)).alias(f"_{kind}")
                    for kind in change_types
                ]
            )
        )
        has_insert, has_preimage, has_postimage, has_delete = (
            col(f"_{kind}") for kind in change_types
        )
        key_existed = col("_left_alive").eqNullSafe(True)
        checks = {
            "missing_preimage": has_postimage & ~has_preimage,
            "missing_postimage": has_preimage & ~has_postimage,
            "change_without_row": (has_preimage | has_postimage | has_delete)
            & ~key_existed,
            "insert_over_row": has_insert & key_existed,
        }
        problem = explode(
            array(*[when(condition, name) for name, condition in checks.items()])
        )
        return (
            timeline.walk(commits, _left_alive=previous(~has_delete))
            .select(
                *quote_identifiers(self.keys), COMMIT_VERSION, problem.alias("problem")
            )
            .filter("problem IS NOT NULL")
        )


def _payload_columns(feed: DataFrame) -> list[str]:
    return feed.drop(CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP).columns
