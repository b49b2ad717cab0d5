"""Tests for file landing and ingestion. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from cupel import Batch
from cupel.session import temporary_conf, create_small_df
from cupel.sources.stored import StoredTable
from cupel.streaming.ingest import FileIngest, LineFormat
from cupel.streaming.replay import FileReplay, TableReplay
from cupel.streaming.runner import process_available, stream_in_batches
from tests.support import assert_rows, get_physical_plan


def test_csv_files_are_ingested_once_with_original_file_names(space, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    ingest = FileIngest(
        space, "t", str(landing_dir), LineFormat.csv("name string, size int")
    )
    ingest.run()
    assert ingest.all_lines().isEmpty()

    (landing_dir / "a b+c%41.csv").write_bytes(
        b'name,size\r\n"x,y",1\r\n\r\nz,big\r\nname,size\r\n'
    )
    ingest.run()
    (landing_dir / "later.csv.gz").write_bytes(gzip.compress(b"\n,\n"))
    ingest.run()
    ingest.run()
    assert_rows(
        ingest.records.read(),
        [("a b+c%41.csv", "x,y", 1), ("later.csv.gz", None, None)],
    )
    assert_rows(
        ingest.quarantine.read().drop("file_name"), [("z,big",), ("name,size",)]
    )


def test_parsed_lines_are_cached_before_second_write(space, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    original_append = StoredTable.append
    cache_states = []
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text(
        '{"id": "1"}\n{"id": "1"}\n{"id": null}\n\n  \n{"id"\n'
    )
    (landing_dir / "blank.json").write_text("\n")

    def spy_append(table, df, batch):
        relation = df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        cache_states.append(relation.cacheBuilder().isCachedColumnBuffersLoaded())
        original_append(table, df, batch)

    monkeypatch.setattr(StoredTable, "append", spy_append)
    ingest = FileIngest(space, "t", str(landing_dir), LineFormat.json("id string"))
    ingest.run()
    assert cache_states == [False, True, True]
    expected = [("1", None), ("1", None), (None, None), (None, '{"id"')]
    assert_rows(ingest.all_lines().drop("file_name"), expected)
    assert_rows(ingest.last_run(), [("a.json", 0, 3, 1), ("blank.json", 0, 0, 0)])


def test_drops_only_header_when_file_spans_partitions(spark, space, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "long.csv").write_text("\n".join(map(str, range(2_000))))
    ingest = FileIngest(space, "t", str(landing_dir), LineFormat.csv("n int"))
    with temporary_conf(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        ingest.run()
    assert_rows(ingest.records.read().select("n"), zip(range(1, 2_000)))


@pytest.mark.parametrize("task_bytes", ["7", "1g"])
def test_drops_headers_in_single_scan_for_any_partition_size(
    spark, space, tmp_path, task_bytes
):
    landing_dir, plans = tmp_path / "landing", []
    landing_dir.mkdir()
    for start in range(0, 24, 4):
        (landing_dir / f"{start}.csv").write_text(
            "\n".join(map(str, range(start, start + 4)))
        )
    ingest = FileIngest(space, "t", str(landing_dir), LineFormat.csv("n int"))
    with (
        temporary_conf(spark, "spark.sql.files.maxPartitionBytes", task_bytes),
        temporary_conf(spark, "spark.sql.files.minPartitionNum", "1"),
    ):
        ingest.run(lambda df, _: plans.append(get_physical_plan(df)))
    assert_rows(ingest.records.read().select("n"), [(n,) for n in range(24) if n % 4])
    assert plans and not any("Join" in plan for plan in plans)


def test_file_replay_splits_large_file_into_ordered_chunks_with_headers(spark, space):
    rows = [("f.csv", n, "n" if n == 1 else str(n)) for n in reversed(range(1, 8))]
    lines_df = create_small_df(
        spark, rows, "file_name string, line_no long, line_text string"
    )
    replay = FileReplay(space, lines_df, col("line_no"), header=True, lines_per_piece=3)
    assert list(replay) == [1]
    chunks = [path.read_text() for path in sorted(Path(replay.folder).rglob("part-*"))]
    assert chunks == ["n\n2\n", "n\n3\n4\n5\n", "n\n6\n7\n"]

    options = {"maxFilesPerTrigger": "2"}
    ingest = FileIngest(space, "t", replay.folder, LineFormat.csv("n int"), options)
    ingest.run()
    assert_rows(ingest.all_lines(), [("f.csv", n, None) for n in range(2, 8)])


def collect_batches(workspace, stream_df) -> dict[Batch, list[int]]:
    """Process all available data in the stream and return the sorted IDs of each micro-batch."""
    batches = {}

    def record_batch(batch_df, batch):
        batches[batch] = sorted(row.id for row in batch_df.collect())

    process_available(stream_df, workspace.progress("ids"), record_batch)
    return batches


def test_table_replay_delivers_each_row_once_in_configured_order(spark, space):
    replay, batches = (
        TableReplay(space, spark.range(100), expr("if(id < 70, 10, 9)")),
        {},
    )
    for _ in replay:
        batches |= collect_batches(space, replay.stream())
    assert [batch.number for batch in batches] == [0, 1]
    assert len({batch.stream for batch in batches} - {None}) == 1
    assert list(batches.values()) == [list(range(70, 100)), list(range(70))]


@pytest.mark.parametrize(("files", "as_folder"), [(1, False), (1, True), (6, True)])
def test_backlog_is_processed_once_in_requested_number_of_batches(
    spark, space, tmp_path, files, as_folder
):
    source_dir = tmp_path / "ids"
    spark.range(100, numPartitions=files).write.parquet(str(source_dir))
    path = str(source_dir if as_folder else next(source_dir.glob("part-*")))

    batches = list(
        collect_batches(space, stream_in_batches(space, path, batches=3)).values()
    )
    assert (
        len(batches) == 3
        and all(batches)
        and sorted(sum(batches, [])) == list(range(100))
    )
    assert collect_batches(space, stream_in_batches(space, path, batches=3)) == {}
    assert Path(space.path("pieces")).exists() == (files == 1)
