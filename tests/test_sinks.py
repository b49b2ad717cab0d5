from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name, lit

from cupel import Batch, Deletes, Versioning
from cupel.operators.changes import diff_snapshots
from cupel.operators.skew import BROADCAST_BYTES_SETTING
from cupel.session import temporary_conf, create_small_df
from cupel.streaming.sinks import (
    merge_aggregates,
    append_deduplicated,
    get_changed_rows_since,
    upsert_scd2_history,
    upsert,
    upsert_with_summary,
    filter_by_keys,
)
from tests.support import assert_rows, row_multiset, files_read, get_physical_plan

SEQ_VERSIONING = Versioning("id", "seq")


def create_df(spark, *rows):
    return create_small_df(spark, rows, "id int, seq int, place string")


def generate_random_batches() -> list[list[tuple]]:
    rng = random.Random(5)
    ids = [None, 0, 0, 0, 0, *range(8)]
    places = [None, "", "a", "b"]
    choices = [ids, [None, *range(12)], places]
    return [
        [tuple(map(rng.choice, choices)) for _ in range(size)]
        for size in (25, 0, 25, 10)
    ]


def version_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row[1:]]


def get_latest_records(rows: list[tuple], width: int = 1) -> list[tuple]:
    return list(
        {row[:width]: row for row in sorted(rows, key=version_sort_key)}.values()
    )


def written(table, batch: Batch):
    """Read the raw Parquet rows that a batch wrote to the table."""
    reader = table.spark.read.schema(table.layout().file_schema)
    return reader.parquet(str(table.folder() / batch.folder))


class SimulatedCrash(Exception):
    pass


def test_batched_upserts_maintain_latest_records_and_summary(either, space_of):
    workspace, ingested_rows = space_of(either), []
    table = workspace.table("t", ["place"])
    summary_table = workspace.table("summary")
    for batch_id, rows in enumerate(generate_random_batches()):
        ingested_rows += rows
        for _ in range(2):
            upsert_with_summary(
                table,
                create_df(either, *rows),
                SEQ_VERSIONING,
                summary_table,
                lambda df: df.groupBy("place").count(),
                Batch("s", batch_id),
            )
        assert_rows(table.read(), get_latest_records(ingested_rows))
        assert_rows(
            summary_table.read(),
            Counter(place for *_, place in get_latest_records(ingested_rows)).items(),
        )


def test_batched_scd2_history_matches_reference(either, space_of):
    table = space_of(either).table("t", ["place"])
    batches = generate_random_batches()
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            upsert_scd2_history(
                table, create_df(either, *rows), SEQ_VERSIONING, Batch("s", batch_id)
            )
    versions = sorted(
        get_latest_records(sum(batches, []), width=2), key=version_sort_key
    )
    expected = []
    for index, row in enumerate(versions):
        valid_to = next(
            (
                successor[1]
                for successor in versions[index + 1 :]
                if successor[0] == row[0]
            ),
            None,
        )
        expected.append((*row, valid_to, valid_to is None))
    assert_rows(table.read(), expected)


def test_scd2_history_with_deletes_is_independent_of_batching(either, space_of):
    workspace = space_of(either)
    batches = generate_random_batches()
    full_load_table = workspace.table("whole")
    incremental_table = workspace.table("parts", ["place"])
    upsert_scd2_history(
        full_load_table, create_df(either, *sum(batches, [])), SEQ_VERSIONING
    )
    for rows in batches:
        upsert_scd2_history(
            incremental_table,
            create_df(either, *rows),
            SEQ_VERSIONING,
            deletes=Deletes("place", "a"),
        )
    assert row_multiset(incremental_table.read()) == row_multiset(
        full_load_table.read().filter("place IS DISTINCT FROM 'a'")
    )


def test_upsert_writes_only_changed_rows_and_nothing_on_replay(either, space_of):
    table = space_of(either).table("t", ["place"])
    changes = []
    upsert(
        table,
        create_df(either, (1, 5, "emptied"), (2, 5, "late"), (3, 5, "joined")),
        SEQ_VERSIONING,
    )
    updates_df = create_df(
        either, (1, 6, "joined"), (2, 4, "elsewhere"), (None, 1, "joined")
    )
    upsert(
        table,
        updates_df,
        SEQ_VERSIONING,
        Batch("s", 1),
        lambda df: changes.extend(row_multiset(df)),
    )
    upsert(table, updates_df, SEQ_VERSIONING, Batch("s", 2))

    expected = [(1, 6, "joined"), (2, 5, "late"), (3, 5, "joined"), (None, 1, "joined")]
    assert_rows(table.read(), expected)
    assert sorted(changes, key=lambda row: row[-1]) == [
        (None, 1, "joined", "insert"),
        (2, 5, "late", "unchanged"),
        (1, 6, "joined", "update_postimage"),
        (1, 5, "emptied", "update_preimage"),
    ]
    written_df = written(table, Batch("s", 1)).select("id", "_kind")
    assert_rows(written_df, [(1, "row"), (None, "row"), (1, "superseded")])
    assert written(table, Batch("s", 2)).isEmpty()


def test_sparse_updates_write_small_deltas_that_compaction_merges(either, space_of):
    table = space_of(either).table("t", ["day"])
    df = either.range(20_000).selectExpr("id", "1 AS seq", "id % 7 AS day")
    upsert(table, df, SEQ_VERSIONING)
    upsert(
        table,
        df.filter("id % 200 = 0").withColumn("seq", lit(2)),
        SEQ_VERSIONING,
        Batch("s", 1),
    )
    assert written(table, Batch("s", 1)).count() == 2 * 100
    assert_rows(table.read().groupBy("seq").count(), [(1, 19_900), (2, 100)])
    assert files_read(table.read().filter("day = 3")) == 3

    table.compact()
    assert_rows(table.read().groupBy("seq").count(), [(1, 19_900), (2, 100)])
    assert "Join" not in get_physical_plan(table.read())


def test_superseded_keys_are_distributed_across_write_tasks(strained, space_of):
    table = space_of(strained).table("t", ["day"])
    padding_expr = "concat_ws('', transform(sequence(1, 12), n -> sha2(string(99 * id + n), 512))) AS note"
    df = strained.range(20_000).selectExpr(
        "id", "1 AS seq", "id % 7 AS day", padding_expr
    )
    upsert(table, df, SEQ_VERSIONING)
    updates_df = df.selectExpr("id", "2 AS seq", "day + 1 AS day", "'' AS note")
    upsert(table, updates_df, SEQ_VERSIONING, Batch("s", 1))
    superseded_df = written(table, Batch("s", 1)).filter("_kind = 'superseded'")
    rows_per_file = row_multiset(superseded_df.select(input_file_name())).values()
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 10_000
    assert_rows(table.read(), [(n, 2, n % 7 + 1, "") for n in range(20_000)])


def test_batch_too_large_to_broadcast_finds_all_matching_rows(spark, space):
    table, change_counts = space.table("t"), Counter()
    upsert(
        table,
        spark.range(3_000).selectExpr("nullif(id, 0) AS id", "1L AS seq"),
        SEQ_VERSIONING,
    )
    updates_df = spark.range(0, 4_000, 5).selectExpr(
        "nullif(id, 0) AS id", "2 - id % 2 * 2 AS seq"
    )
    with temporary_conf(spark, BROADCAST_BYTES_SETTING, "10000"):
        upsert(
            table,
            updates_df,
            SEQ_VERSIONING,
            None,
            lambda df: change_counts.update(row[-1] for row in df.collect()),
        )
    assert change_counts == dict(
        insert=200, unchanged=300, update_preimage=300, update_postimage=300
    )
    assert_rows(table.read().groupBy("seq").count(), [(0, 100), (1, 2_700), (2, 400)])


def test_snapshot_diff_shuffles_each_scan_once(strained, space_of):
    table = space_of(strained).table("t")
    snapshots = []
    for seq in range(3):
        upsert(
            table, create_df(strained, (None, seq, "a"), (2, 0, "a")), SEQ_VERSIONING
        )
        snapshots.append(table.read(by_key=True))
    diff_df = diff_snapshots(*snapshots[1:], ["id"], unchanged=True).drop("place")
    assert (
        get_physical_plan(diff_df).count("Exchange")
        == get_physical_plan(diff_df).count("FileScan")
        == 4
    )
    update_images = [(None, 1, "update_preimage"), (None, 2, "update_postimage")]
    assert_rows(diff_df, [*update_images, (2, 0, "unchanged")])


def test_changed_rows_diff_matches_full_snapshot_diff(either, space_of):
    table = space_of(either).table("t")
    deletes = Deletes("place", "a")
    first_batch, *later_batches = generate_random_batches()
    upsert(table, create_df(either, *first_batch), SEQ_VERSIONING, deletes=deletes)
    before_df = table.read()
    committed_batches = table.batches()
    for rows in later_batches:
        upsert(table, create_df(either, *rows), SEQ_VERSIONING, deletes=deletes)
    full_diff = row_multiset(diff_snapshots(before_df, table.read(), ["id"]))
    assert (
        full_diff
        and row_multiset(
            diff_snapshots(*get_changed_rows_since(table, committed_batches), ["id"])
        )
        == full_diff
    )


def test_batch_key_range_is_pushed_down(spark, space):
    table = space.table("t")
    batch_df = create_df(spark, (3, 1, "a"), (7, 1, "a"))
    upsert(table, batch_df, SEQ_VERSIONING)
    with temporary_conf(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_physical_plan(
            filter_by_keys(table.contenders(batch_df), batch_df, ["id"])
        )
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,7)" in plan


def test_compaction_preserves_tombstones(spark, space):
    table = space.table("t", ["place"])
    deletes = Deletes("place", "gone")
    upsert(
        table,
        create_df(spark, (1, 5, "gone"), (2, 5, None)),
        SEQ_VERSIONING,
        deletes=deletes,
    )
    table.compact()
    upsert(table, create_df(spark, (1, 4, "late")), SEQ_VERSIONING, deletes=deletes)
    assert_rows(table.read(), [(2, 5, None)])


def test_duplicate_upsert_keeps_original_audit_timestamp(spark, space):
    table = space.table("t")
    for ingested_at in (1, 2):
        upsert(
            table,
            create_df(spark, (1, 5, "a")).withColumn("_ingested_at", lit(ingested_at)),
            SEQ_VERSIONING,
        )
    assert_rows(table.read(), [(1, 5, "a", 1)])


def test_in_order_version_rewrites_only_open_interval_for_key(either, space_of):
    table = space_of(either).table("t", ["place"])
    upsert_scd2_history(
        table, create_df(either, (1, 1, "a"), (1, 3, "a"), (2, 1, "a")), SEQ_VERSIONING
    )
    for batch_id in (1, 2):
        upsert_scd2_history(
            table, create_df(either, (1, 5, "a")), SEQ_VERSIONING, Batch("s", batch_id)
        )
    assert_rows(
        written(table, Batch("s", 1)).select("id", "valid_from", "valid_to", "_kind"),
        [(1, 3, None, "superseded"), (1, 3, 5, "row"), (1, 5, None, "row")],
    )
    assert written(table, Batch("s", 2)).isEmpty()


def test_rewrite_preserves_valid_to_when_successor_is_in_another_partition(
    either, space_of
):
    table = space_of(either).table("t", ["place"])
    with temporary_conf(either, "spark.sql.shuffle.partitions", "1"):
        upsert_scd2_history(
            table,
            create_df(either, (1, 1, "a"), (1, 3, "b"), (2, 1, "a")),
            SEQ_VERSIONING,
        )
    upsert_scd2_history(table, create_df(either, (2, 5, "a")), SEQ_VERSIONING)
    assert_rows(
        table.read().drop("place"),
        [(1, 1, 3, False), (1, 3, None, True), (2, 1, 5, False), (2, 5, None, True)],
    )


def test_new_rows_are_counted_exactly_once_after_crash_between_table_writes(
    either, space_of
):
    workspace = space_of(either)
    seen_table = workspace.table("seen", ["place"])
    totals_table = workspace.table("totals")
    batches = generate_random_batches()

    def write_batch(rows: list[tuple], batch: Batch, crash: bool) -> None:
        def update_totals(new_rows_df):
            merge_aggregates(
                totals_table, new_rows_df.groupBy("id").count(), ["id"], batch
            )
            if crash:
                raise SimulatedCrash

        append_deduplicated(seen_table, create_df(either, *rows), batch, update_totals)

    write_batch(batches[0], Batch("s", 0), crash=False)
    overlapping_batch = batches[2] + batches[0][:10]
    with pytest.raises(SimulatedCrash):
        write_batch(overlapping_batch, Batch("s", 1), crash=True)
    write_batch(overlapping_batch, Batch("s", 1), crash=False)
    distinct_rows = set(batches[0] + overlapping_batch)
    assert_rows(seen_table.read(), distinct_rows)
    assert_rows(totals_table.read(), Counter(row[0] for row in distinct_rows).items())
