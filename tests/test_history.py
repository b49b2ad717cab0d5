from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel import ChangeFeed, Prefer, Versioning
from cupel.operators import history
from cupel.operators.audits import find_anomalous_days
from cupel.operators.changes import apply_changes, diff_exports, diff_snapshots
from cupel.session import create_small_df
from tests.support import assert_rows, at, row_multiset

TIME_VERSIONING = Versioning("id", "at")
FEED_SCHEMA = "id int, v string, _change_type string, _commit_version long"


def day(number: int):
    return at(f"2025-01-{number:02d}")


def versions(spark, *rows):
    timestamped_rows = [
        (key, day_num and day(day_num), state) for key, day_num, state in rows
    ]
    return create_small_df(
        spark, timestamped_rows, "id int, at timestamp, state string"
    )


def test_scd2_ranges_are_contiguous_and_nulls_sort_first(either):
    df = versions(
        either, (1, 5, "b"), (1, None, "a"), (1, 3, "a"), (1, 3, "b"), (2, None, "c")
    )
    assert_rows(
        history.build_scd2_history(df, TIME_VERSIONING),
        [
            (1, None, "a", day(3), False),
            (1, day(3), "b", day(5), False),
            (1, day(5), "b", None, True),
            (2, None, "c", None, True),
        ],
    )


def test_scd2_history_requires_increasing_sequence(spark):
    with pytest.raises(ValueError, match="highest wins"):
        history.build_scd2_history(
            versions(spark), Versioning("id", Prefer("at", highest=False))
        )


def test_reverting_to_earlier_value_counts_as_change(spark):
    df = versions(spark, (1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (1, 4, "a"))
    changed_df = history.changed_versions(df, TIME_VERSIONING, ["state"])
    assert_rows(changed_df.select("at"), zip(map(day, [1, 3, 4])))


def test_as_of_join_matches_latest_version_at_or_before_event(either):
    versions_df = versions(
        either, (1, 2, "a"), (1, 4, "b"), (1, 4, "c"), (1, None, "x"), (None, 1, "y")
    )
    events = [
        (1, 1, None),
        (1, 2, "a"),
        (1, 3, "a"),
        (1, 3, "a"),
        (1, 9, "c"),
        (1, None, None),
    ]
    events_df = versions(either, *events, (None, 5, None), (2, 5, None))
    joined_df = history.as_of_join(
        events_df, "at", versions_df, TIME_VERSIONING, {"found": "state"}
    )
    assert row_multiset(joined_df) == row_multiset(
        events_df.withColumn("found", col("state"))
    )


def test_daily_counts_forward_fill_days_without_changes(spark):
    states = [(1, 1, "old"), (1, 2, "new"), (1, 5, None), (2, 4, "new"), (2, 9, "late")]
    df = versions(spark, *states)
    counts_df = history.daily_state_counts(
        df, TIME_VERSIONING, "state", date(2025, 1, 3), date(2025, 1, 6)
    )
    assert_rows(
        counts_df.withColumn("report_date", F.day("report_date")),
        [
            (3, "new", 1),
            (4, "new", 2),
            (5, "new", 1),
            (6, "new", 1),
            (5, None, 1),
            (6, None, 1),
        ],
    )


def test_applying_diff_reproduces_later_snapshot(spark):
    before_df = create_small_df(
        spark, [(1, None), (2, "a"), (3, "a"), (None, "a")], "id int, v string"
    )
    after_df = create_small_df(
        spark, [(1, None), (2, None), (4, "a"), (None, "b")], "id int, v string"
    )
    changes_df = diff_snapshots(before_df, after_df, ["id"])
    assert sorted(row[-1] for row in changes_df.collect()) == (
        ["delete", "insert"] + ["update_postimage"] * 2 + ["update_preimage"] * 2
    )
    assert row_multiset(apply_changes(before_df, changes_df, ["id"])) == row_multiset(
        after_df
    )


def test_diff_includes_export_with_only_null_keys(spark):
    rows = [(1, "k", 0, "a"), (2, None, 0, "a"), (3, "k", 0, "a"), (4, "k", 9, "a")]
    exports_df = create_small_df(spark, rows, "export int, id string, at int, v string")
    assert_rows(
        diff_exports(exports_df, "export", TIME_VERSIONING, ["v"]),
        [(1, "k", "a", "insert"), (2, "k", "a", "delete"), (3, "k", "a", "insert")],
    )


def test_delete_takes_precedence_within_commit_and_leaves_history_gap(spark):
    rows = [
        (1, "a", None, 0),
        (1, "z", "insert", 2),
        (1, "a", "delete", 2),
        (1, "b", "insert", 5),
    ]
    feed_df = create_small_df(
        spark,
        [*rows, (2, "c", "delete", 1), (2, "c", "update_preimage", 3)],
        FEED_SCHEMA,
    )
    history_df = ChangeFeed(["id"]).history(feed_df)
    assert_rows(history_df, [(1, "a", 0, 2, "delete"), (1, "b", 5, None, None)])
    assert_rows(ChangeFeed(["id"]).current(feed_df), [(1, "b", 5)])


def test_reports_gaps_only_for_incomplete_feed(spark):
    changes = [(None, 0), ("update_preimage", 1), ("update_postimage", 1)]
    changes += [("delete", 4), ("insert", 6)]
    feed_df = create_small_df(
        spark, [(1, "v", *change) for change in changes], FEED_SCHEMA
    )
    assert ChangeFeed(["id"]).gaps(feed_df).isEmpty()
    missing_delete_df = feed_df.filter("_commit_version <> 4")
    assert_rows(ChangeFeed(["id"]).gaps(missing_delete_df), [(1, 6, "insert_over_row")])


def test_anomalous_day_does_not_mask_next_anomaly(spark):
    counts = [100, 104, 98, 101, 97, 103, 100, 400, 20, 102]
    daily_counts = [(date(2025, 1, n), count) for n, count in enumerate(counts, 1)]
    df = create_small_df(spark, daily_counts, "day date, n int")
    anomalies_df = find_anomalous_days(df, "day", {"rows": F.sum("n")})
    assert_rows(anomalies_df.drop("day", "measure"), [(400, 100, 2), (20, 100.5, 2.5)])
