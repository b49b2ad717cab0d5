from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from cupel import Batch, Workspace
from cupel.session import create_small_df
from cupel.sources.catalog import validate_table_name, publish_table
from cupel.sources.folders import SharedPath
from tests.odd_shop import COUNTRIES
from tests.support import assert_rows, row_multiset, files_read

PLACES_SCHEMA = "place string, n int"


def create_places_df(spark, names):
    return create_small_df(
        spark, [(name, n) for n, name in enumerate(names)], PLACES_SCHEMA
    )


def test_special_strings_round_trip_as_partition_values(spark, space):
    df = create_places_df(
        spark, [*COUNTRIES, "NULL", "null", "a:b\\c", "x._COPYING_", "${HOME}", "$5"]
    )
    table = space.table("t", ["place"])
    table_name = f"{space.schema('test')}.t"
    table.append(df)
    publish_table(table, table_name)
    assert (
        row_multiset(table.read())
        == row_multiset(spark.table(table_name))
        == row_multiset(df)
    )
    assert row_multiset(
        spark.read.parquet(str(table.folder())).select("place", "n")
    ) == row_multiset(df)


def test_multiple_typed_partition_columns_round_trip(spark, space):
    df = spark.sql("""
        FROM VALUES ('', 'a', DATE '2025-01-02', TIMESTAMP '2025-01-02 03:04:05.5', true, 1),
            ('b', '', NULL, NULL, false, 2), (NULL, '007', NULL, NULL, NULL, 3)
            AS t(a, b, c, d, e, n)
    """)
    table = space.table("t", list("abcde"))
    table_name = f"{space.schema('test')}.t"
    table.append(df)
    publish_table(table, table_name)
    assert (
        row_multiset(table.read())
        == row_multiset(spark.table(table_name))
        == row_multiset(df)
    )


def test_filters_prune_partitions(spark, space):
    table = space.table("t", ["place"])
    table_name = f"{space.schema('test')}.t"
    table.append(create_places_df(spark, ["north", "south", "east"]))
    publish_table(table, table_name)
    assert files_read(table.read().filter("place = 'north'")) == 1
    assert files_read(spark.table(table_name).filter("place = 'north'")) == 1


def test_batch_is_applied_once_per_stream(spark, space):
    table = space.table("t")
    for batch in [
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
        None,
    ]:
        table.append(create_places_df(spark, ["x"]), batch)
    assert table.read().count() == 4


def test_failed_write_leaves_table_unchanged(spark, space):
    table = space.table("t")
    table.append(spark.range(3))
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("lost")).alias("id")
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(failing_df.select(col("id").cast("long")))
    assert table.read().count() == 3


def test_existing_readers_keep_snapshot_after_replace(spark, space):
    table = space.table("t", ["place"])
    table.append(create_places_df(spark, ["a", "b"]))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("place = 'b'").withColumn("extra", lit(True)))
    assert_rows(snapshot_df, [("a", 0), ("b", 1)])
    assert_rows(table.read(), [("b", 1, True)])


def test_second_writer_of_same_batch_is_rejected(spark, space, monkeypatch):
    table = space.table("t")
    table.append(create_places_df(spark, ["first"]), Batch("s", 0))
    monkeypatch.setattr(table, "holds", lambda _: False)
    with pytest.raises(FileExistsError):
        table.append(create_places_df(spark, ["second"]), Batch("s", 0))
    assert_rows(table.read(), [("first", 0)])


def test_append_and_publish_listing_cost_is_independent_of_batch_count(
    spark, space, monkeypatch
):
    table = space.table("t", ["place"])
    table_name = f"{space.schema('test')}.t"
    listing_sizes = []
    original_matches = SharedPath._matches

    def spy_matches(path, pattern):
        listing_sizes.append(len(entries := original_matches(path, pattern)))
        return entries

    def measure_listing_cost(batch_id: int) -> int:
        listing_sizes.clear()
        table.append(create_places_df(spark, ["a"]), Batch("s", batch_id))
        publish_table(table, table_name, latest=Batch("s", batch_id))
        return sum(listing_sizes)

    monkeypatch.setattr(SharedPath, "_matches", spy_matches)
    _ = measure_listing_cost(0)
    baseline_cost = measure_listing_cost(1)
    for batch_id in range(2, 100):
        shutil.copytree(
            *(str(table.folder() / Batch("s", n).folder) for n in (1, batch_id))
        )
    publish_table(table, table_name)
    assert (
        measure_listing_cost(100) == baseline_cost
        and spark.table(table_name).count() == 101
    )


def test_append_rejects_schema_mismatch(spark, space):
    space.table("t").append(create_places_df(spark, ["a"]))
    with pytest.raises(ValueError, match="holds struct<place:string,n:int>"):
        space.table("t").append(spark.range(1))


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, space):
    table = space.table("t")
    table.append(create_places_df(spark, ["a"]))
    table.append(
        create_places_df(spark, ["b"]).selectExpr("place", "true AS added", "n")
    )
    assert_rows(table.read(), [("a", None, 0), ("b", True, 0)])
    with pytest.raises(ValueError, match="added:boolean"):
        table.append(
            create_places_df(spark, ["c"]).selectExpr("place", "'yes' AS added", "n")
        )


def test_compaction_preserves_rows_and_batches_and_reports_unused_folders(spark, space):
    table = space.table("t", ["place"])
    for batch_id in range(3):
        table.append(create_places_df(spark, ["a", "b"]), Batch("s", batch_id))
    rows_before = row_multiset(table.read())
    assert table.unused_folders() == []
    table.compact()
    assert row_multiset(table.read()) == rows_before and files_read(table.read()) == 2
    assert table.holds(Batch("s", 2))
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 1 and all(
        Path(folder).is_dir() for folder in unused_folders
    )
    assert not any(
        folder in file
        for folder in unused_folders
        for file in table.read().inputFiles()
    )


@pytest.mark.parametrize("partition_by", [[], ["place"]])
def test_publish_points_catalog_entry_at_latest_version(spark, space, partition_by):
    table = space.table("t", partition_by)
    schema = space.schema("test")
    for row_count in range(4):
        table.replace(create_places_df(spark, "abc"[:row_count]))
        publish_table(table, f"{schema}.t", "it's current", {"quality": "silver"})
        assert spark.table(f"{schema}.t").count() == row_count
    assert spark.catalog.getTable(f"{schema}.t").description == "it's current"
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {schema}.t ('quality')").first().value
        == "silver"
    )


def test_unknown_catalog_is_rejected(spark):
    assert validate_table_name(spark, "spark_catalog.raw.t") == "spark_catalog.raw.t"
    with pytest.raises(ValueError, match="no catalog named 'elsewhere'"):
        validate_table_name(spark, "elsewhere.raw.t")


def test_workspace_cleans_up_only_its_own_intermediates(spark, space):
    other_workspace_df = Workspace(spark, space.root).materialize(spark.range(1))
    with space:
        space.table("t").append(space.materialize(spark.range(3)))
    assert len(list(Path(space.path("intermediate")).iterdir())) == 1
    assert (other_workspace_df.count(), space.table("t").read().count()) == (1, 3)


def test_new_workspaces_get_unique_roots_under_checkpoint_dir(spark):
    first, second = Workspace(spark), Workspace(spark)
    assert first.root != second.root
    assert first.root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        first.root in file for file in first.materialize(spark.range(3)).inputFiles()
    )


def test_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Workspace(SimpleNamespace(conf={}, sparkContext=spark_context))
