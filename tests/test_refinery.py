"""End-to-end tests for the bronze-to-silver pipeline, using synthetic customers and orders."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from cupel import (
    Configuration,
    Refinery,
    RuleViolation,
    StoredTable,
    TableSpec,
    Workspace,
    refine,
)
from cupel.operators.steps import AUDIT_COLUMNS, clean
from cupel.plans.verify import VerificationError, verify
from cupel.session import create_small_df
from cupel.shop.landing import LANDING_COLUMNS
from cupel.shop.tables import Shop
from cupel.sources.catalog import append_rows, create_table
from cupel.streaming.runner import process_available
from tests.support import assert_rows, at, row_multiset

CUSTOMERS = [
    *[
        (f"K{n}", f"k{n}@mail.test", "30", "Norland", at("2025-01-05"))
        for n in range(5)
    ],
    ("padded", "  p@mail.test ", "41", "norland", at("2025-01-06")),
    ("thrice", "t1@mail.test", "50", "norland", at("2025-01-01")),
    ("thrice", "t3@mail.test", "52", None, at("2025-03-01")),
    ("thrice", "t2@mail.test", "51", "Sudland", at("2025-02-01")),
    ("twice", "old@mail.test", "20", "sudland", at("2025-01-01")),
    ("twice", "new@mail.test", "20", "SUDLAND", at("2025-01-02")),
    (None, "nobody@mail.test", "33", "norland", at("2025-01-07")),
    ("silent", None, "34", "norland", at("2025-01-08")),
    ("ancient", "a@mail.test", "400", "norland", at("2025-01-09")),
]
ORDERS = [
    *[(f"N{n}", "K0", "10.50", "Paid", f"2025-01-1{n} 10:00:00") for n in range(8)],
    ("moved", "K1", "5", "placed", "2025-02-01 23:00:00"),
    ("moved", "K1", "6", "paid", "2025-02-02 01:00:00"),
    *[
        ("long", "K2", "7", s, f"2025-03-0{n}")
        for n, s in enumerate(["placed", "paid", "sent"], 1)
    ],
    (None, "K3", "8", "paid", "2025-01-20"),
    ("refund", "K3", "-8", "paid", "2025-01-21"),
    ("vague", "K4", "9", None, "2025-01-22"),
]


def test_shop_config_runs_from_catalog_tables(spark, space):
    bronze = space.schema("bronze")
    silver = space.schema("silver")
    for name, rows in {"customers": CUSTOMERS, "orders": ORDERS}.items():
        create_table(spark, f"{bronze}.{name}", LANDING_COLUMNS[name])
        append_rows(
            create_small_df(spark, rows, LANDING_COLUMNS[name]), f"{bronze}.{name}"
        )
    specs = [
        replace(
            spec,
            bronze_path=None,
            bronze_table=f"spark_catalog.{bronze}.{spec.table_name}",
        )
        for spec in Shop(spark, "").configuration().tables
    ]
    with pytest.raises(ValueError, match="no catalog named 'elsewhere'"):
        refine(space, Configuration(specs, catalog="elsewhere", schema=silver))
    tables = refine(space, Configuration(specs, catalog="spark_catalog", schema=silver))

    for name, row_counts in {"customers": [14, 12, 9], "orders": [16, 14, 11]}.items():
        layers = [f"{name}_bronze_raw", f"{name}_silver_staging", f"silver_{name}"]
        assert [
            spark.table(f"{silver}.{layer}").count() for layer in layers
        ] == row_counts
        quality_df = spark.sql(f"SHOW TBLPROPERTIES {silver}.silver_{name} ('quality')")
        assert quality_df.first().value == "silver"
        assert_rows(tables[name].rule_totals().select("failed_rows"), [(1,)] * 3)
        report = verify(
            tables[name].spec, tables[name].read_source(), tables[name].silver.read()
        )
        assert_rows(report, [(name, row_counts[2] + 1, row_counts[2], 1, 0, 1)])
    customers_df = spark.table(f"{silver}.silver_customers")
    assert_rows(
        customers_df.filter("age <> 30").select("email", "age", "country"),
        [
            ("p@mail.test", 41, "NORLAND"),
            ("t3@mail.test", 52, "UNKNOWN"),
            ("new@mail.test", 20, "SUDLAND"),
            ("a@mail.test", 400, "NORLAND"),
        ],
    )
    assert_rows(
        spark.table(f"{silver}.silver_orders")
        .filter("amount < 10")
        .select("status", "order_date"),
        [
            ("PAID", date(2025, 2, 2)),
            ("SENT", date(2025, 3, 3)),
            (None, date(2025, 1, 22)),
        ],
    )


@pytest.fixture
def spec(tmp_path):
    return TableSpec(
        "things",
        bronze_path=str(tmp_path / "landing"),
        primary_keys="id",
        sequence_by="seq",
        transformations=[{"type": "cast", "column": "size", "target_type": "int"}],
        expectations=[{"name": "sized", "constraint": "size > 0", "action": "drop"}],
        outputs=["staging", "quarantine", "silver", "changes"],
    )


@pytest.fixture
def land(spark, spec):
    def append_to_bronze(*rows):
        df = create_small_df(spark, rows, "id int, seq int, size string").coalesce(1)
        df.write.mode("append").parquet(spec.bronze_path)

    return append_to_bronze


def inject_failure(*_):
    raise OSError("lost")


def content(table: StoredTable):
    return table.read().drop(*AUDIT_COLUMNS, "_commit_timestamp")


def test_runs_are_incremental_across_sessions(spark, space, spec, land):
    def run() -> list[int]:
        refinery = Refinery(
            Workspace(spark.newSession(), space.root), spec.storing("raw", "silver")
        )
        return [batch_stats.rows for batch_stats in refinery.run()]

    land((1, 5, "10"), (2, 5, "20"))
    assert run() == [2]
    land((1, 4, "11"), (2, 6, "bad"), (3, 1, "30"))
    assert (run(), run()) == ([3], [])
    assert_rows(
        content(space.table("silver_things")), [(1, 5, 10), (2, 5, 20), (3, 1, 30)]
    )


def test_run_without_new_rows_registers_catalog_tables(spark, space, spec, land):
    land((1, 1, "10"))
    Refinery(space, spec).run()
    refinery = Refinery(space, spec, space.schema("silver"))
    assert refinery.run() == []
    assert_rows(
        spark.table(refinery.catalog_name("silver")).drop(*AUDIT_COLUMNS), [(1, 1, 10)]
    )


def test_batched_full_refresh_is_atomic_and_emits_no_spurious_changes(
    spark, space, spec, land
):
    for key in (1, 2, 3):
        land((key, 1, "10"))
    Refinery(space, spec, schema := space.schema("silver")).run()
    rate_limited_spec = replace(spec, source_options={"maxFilesPerTrigger": "1"})
    refinery = Refinery(space, rate_limited_spec, schema)
    row_counts = []

    def record_row_counts(_):
        silver_dfs = [
            spark.table(refinery.catalog_name("silver")),
            refinery.silver.read(),
        ]
        row_counts.append([df.count() for df in silver_dfs])

    refinery.run(full_refresh=True, after_batch=record_row_counts)
    assert row_counts == [[3, 3]] * 3
    assert_rows(refinery.changes.read().select("_change_type"), [("insert",)] * 3)


@pytest.mark.parametrize("moment", ["building", "switching"])
def test_next_run_completes_interrupted_full_refresh(
    space, spec, land, monkeypatch, moment
):
    land((1, 1, "10"), (2, 1, "900"))
    Refinery(space, spec).run()
    rule = {"name": "small", "constraint": "size < 100", "action": "drop"}
    refinery = Refinery(space, replace(spec, expectations=[rule]))
    real_adopt = StoredTable.adopt

    def adopt_or_fail(table, replacement):
        return (
            inject_failure()
            if table is refinery.silver
            else real_adopt(table, replacement)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(StoredTable, "adopt", adopt_or_fail)
        refinery.run(
            full_refresh=True,
            after_batch=inject_failure if moment == "building" else None,
        )
    assert refinery.silver.read().count() == 2
    land((3, 1, "30"))
    refinery.run()
    assert row_multiset(content(refinery.silver)) == row_multiset(
        content(refinery.staging)
    )
    assert_rows(content(refinery.silver), [(1, 1, 10), (3, 1, 30)])
    changes_df = refinery.changes.read().filter("_commit_version > 1")
    assert_rows(changes_df.select("id", "_change_type"), [(2, "delete"), (3, "insert")])


def test_staging_and_default_change_feed_can_be_streamed_from_catalog(
    spark, space, spec, land
):
    default_spec = TableSpec(
        "things", bronze_path=spec.bronze_path, primary_keys="id", sequence_by="seq"
    )
    refinery = Refinery(space, default_spec, space.schema("silver"))

    def read_new_seqs(output: str) -> list[int]:
        stream_df = spark.readStream.table(refinery.catalog_name(output))
        rows = []
        process_available(
            stream_df, space.progress(output), lambda df, _: rows.extend(df.collect())
        )
        return sorted(row.seq for row in rows)

    for seq, changed_seqs in {5: [5], 6: [5, 6], 4: []}.items():
        land((1, seq, "10"))
        refinery.run()
        assert (read_new_seqs("staging"), read_new_seqs("changes")) == (
            [seq],
            changed_seqs,
        )


def test_deleted_key_is_removed_and_only_reinserted_by_newer_row(space, spec, land):
    cdc_spec = replace(
        spec, deletes={"column": "size", "value": 99}, outputs=["silver", "changes"]
    )

    def ingest(*rows) -> Refinery:
        land(*rows)
        (refinery := Refinery(space, cdc_spec)).run()
        return refinery

    ingest((1, 1, "10"), (2, 1, "20"), (3, 5, "99"))
    assert ingest((1, 5, "99"), (2, 5, "99")).silver.read().isEmpty()
    refinery = ingest((1, 4, "11"), (2, 6, "21"), (3, 4, "30"))
    assert_rows(content(refinery.silver), [(2, 6, 21)])
    assert_rows(
        refinery.changes.read()
        .filter("_commit_version > 1")
        .select("id", "size", "_change_type"),
        [(1, 10, "delete"), (2, 20, "delete"), (2, 21, "insert")],
    )
    assert (
        verify(cdc_spec, refinery.read_source(), refinery.silver.read())
        .first()
        .lost_keys
        == 0
    )


def test_scd2_delete_closes_late_arriving_version(space, spec, land):
    scd2_spec = replace(spec, deletes={"column": "size", "value": 99}, scd_type=2)
    refinery = Refinery(space, scd2_spec.storing("silver", "changes"))
    land((1, 1, "10"), (1, 5, "99"), (2, 1, "20"))
    refinery.run()
    refinery.compact()
    land((1, 3, "11"), (1, 8, "12"), (2, 1, "99"))
    refinery.run()
    assert_rows(
        content(refinery.silver),
        [(1, 1, 10, 3, False), (1, 3, 11, 5, False), (1, 8, 12, None, True)],
    )
    changes_df = refinery.changes.read().filter("_commit_version = 2")
    assert_rows(
        changes_df.select("size", "valid_to", "_change_type"),
        [
            (10, 5, "update_preimage"),
            (10, 3, "update_postimage"),
            (11, 5, "insert"),
            (12, None, "insert"),
            (20, None, "delete"),
        ],
    )


def test_sequence_by_controls_sort_direction_and_null_ordering(spark, spec):
    asc_spec = replace(
        spec, sequence_by={"column": "seq", "highest": False, "null_wins": True}
    )
    rows = [(1, 1, "10"), (1, 2, "11"), (2, None, "20"), (2, 1, "21")]
    current_df = asc_spec.current(
        create_small_df(spark, rows, "id int, seq int, size string")
    )
    assert_rows(current_df, [(1, 1, 10), (2, None, 20)])


@pytest.fixture
def from_files(spec):
    Path(spec.bronze_path).mkdir()
    return replace(
        spec, bronze_format={"type": "csv", "columns": "id int, seq int, size string"}
    )


def test_withdrawn_file_stays_excluded_after_full_refresh(spark, space, from_files):
    Path(from_files.bronze_path, "good.csv").write_text(
        "header\n1,1,10\n3,1,30\nbroken\n"
    )
    Path(from_files.bronze_path, "bad.csv").write_text(
        "header\n1,2,11\n2,1,20\n3,1,30\n"
    )
    refinery = Refinery(space, from_files)
    refinery.run()
    assert (
        refinery.silver.read().count() == 3
        and refinery.files.quarantine.read().count() == 1
    )

    withdraw = partial(
        refinery.withdraw, create_small_df(spark, [("bad.csv",)], "name string")
    )
    for operation in (withdraw, withdraw, partial(refinery.run, full_refresh=True)):
        operation()
        assert_rows(content(refinery.silver), [(1, 1, 10), (3, 1, 30)])
    assert_rows(
        refinery.changes.read()
        .filter("_commit_version > 1")
        .select("size", "_change_type"),
        [(11, "update_preimage"), (10, "update_postimage"), (20, "delete")],
    )


def test_continuous_run_ingests_text_files(spark, space, from_files):
    refinery = Refinery(space, from_files.storing("silver"), space.schema("silver"))
    queries = refinery.start("200 milliseconds")
    try:
        temp_file = Path(from_files.bronze_path, ".draft")
        temp_file.write_text("header\n1,1,10\n")
        temp_file.rename(temp_file.with_name("new.csv"))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows(
        spark.table(refinery.catalog_name("silver")).drop(*AUDIT_COLUMNS), [(1, 1, 10)]
    )


def test_quarantine_replay_violating_fail_rule_leaves_tables_unchanged(
    space, spec, land
):
    fail_rule = {
        "name": "small",
        "constraint": "size IS NULL OR size < 100",
        "action": "fail",
    }
    refinery = Refinery(
        space, replace(spec, expectations=[*spec.expectations, fail_rule])
    )
    land((1, 1, "$500"), (2, 1, "$5"))
    refinery.run()
    repair_step = {"type": "derived", "column": "size", "expression": "substr(size, 2)"}
    with pytest.raises(RuleViolation, match="small"):
        refinery.replay_quarantine([repair_step])
    tables = [refinery.staging, refinery.silver, refinery.changes, refinery.quarantine]
    assert [table.read().count() for table in tables] == [0, 0, 0, 2]


def test_strict_cast_error_fails_batch_even_for_dropped_row(space, spec, land):
    strict_casts = [{**spec.transformations[0], "strict": True}]
    drop_rules = [{"name": "has_id", "constraint": "id IS NOT NULL", "action": "drop"}]
    refinery = Refinery(
        space, replace(spec, transformations=strict_casts, expectations=drop_rules)
    )
    land((1, 1, "10"), (None, 1, "big"))
    with pytest.raises(SparkRuntimeException, match="cannot read size as int: big"):
        refinery.run()
    assert not any(
        table.exists()
        for table in (refinery.staging, refinery.silver, refinery.metrics)
    )


def test_commit_versions_increase_across_alternating_writers(space, spec, land):
    writer_a, writer_b = (
        Refinery(space, spec.storing("silver", "changes")) for _ in range(2)
    )
    for key, writer in enumerate([writer_a, writer_b, writer_a], 1):
        land((key, 1, "10"))
        writer.run()
    assert_rows(
        writer_a.changes.read().select("id", "_commit_version"),
        [(1, 1), (2, 2), (3, 3)],
    )


def test_first_run_preserves_initial_load(spark, space, spec, land):
    refinery = Refinery(space, spec)
    refinery.load(
        create_small_df(
            spark, [(1, 5, "10"), (2, 5, "20")], "id int, seq int, size string"
        )
    )
    land((1, 4, "11"), (3, 1, "30"))
    refinery.run()
    assert_rows(content(refinery.silver), [(1, 5, 10), (2, 5, 20), (3, 1, 30)])
    assert refinery.staging.read().count() == 4


@pytest.mark.parametrize("scd_type", [1, 2])
def test_compaction_returns_only_unreferenced_directories(space, spec, land, scd_type):
    refinery = Refinery(
        space, replace(spec, scd_type=scd_type, outputs=["staging", "silver"])
    )
    assert refinery.compact() == []
    for key in (1, 2):
        land((key, 1, "10"))
        refinery.run()
    tables = [refinery.staging, refinery.silver, refinery.metrics]
    rows_before = [row_multiset(table.read()) for table in tables]

    unused_dirs = refinery.compact()
    assert (
        len(unused_dirs) == 1
        and [row_multiset(table.read()) for table in tables] == rows_before
    )
    active_files = [file for table in tables for file in table.read().inputFiles()]
    assert not any(
        directory in file for directory in unused_dirs for file in active_files
    )
    assert refinery.run() == []


@pytest.mark.parametrize("victim", ["staging", "silver", "changes", "progress"])
def test_batch_is_applied_exactly_once_after_crash(
    space, spec, land, monkeypatch, victim
):
    refinery = Refinery(space, spec)
    real_add = StoredTable._add
    land((1, 1, "10"))
    refinery.run()
    land((1, 2, "11"), (2, 1, "bad"))

    def add_or_fail(table, *args, **kwargs):
        return (
            inject_failure()
            if table is getattr(refinery, victim, None)
            else real_add(table, *args, **kwargs)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(StoredTable, "_add", add_or_fail)
        refinery.run(after_batch=inject_failure)
    assert [batch_stats.rows for batch_stats in refinery.run()] == [2]

    assert_rows(content(refinery.staging), [(1, 1, 10), (1, 2, 11)])
    assert_rows(refinery.quarantine.read().select("_source_row.*"), [(2, 1, "bad")])
    assert row_multiset(refinery.silver.read()) == row_multiset(
        refinery.staging.read().filter("seq = 2")
    )
    assert_rows(
        content(refinery.changes),
        [
            (1, 1, 10, "insert", 1),
            (1, 1, 10, "update_preimage", 2),
            (1, 2, 11, "update_postimage", 2),
        ],
    )
    assert_rows(refinery.rule_totals(), [("sized", "drop", 2, 1)])


def test_fail_rule_blocks_batch_until_rule_is_removed(space, spec, land):
    fail_rule = {"name": "has_id", "constraint": "id IS NOT NULL", "action": "fail"}
    refinery = Refinery(
        space, replace(spec, expectations=[fail_rule], outputs="staging")
    )
    land((1, 1, "10"))
    refinery.run()
    land((2, 1, "20"), (None, 1, "30"))
    for _ in range(2):
        with pytest.raises(RuleViolation, match="has_id"):
            refinery.run()
    assert (
        refinery.staging.read().count() == 1 and refinery.staging.unused_folders() == []
    )
    Refinery(space, spec.storing("staging")).run()
    assert refinery.staging.read().count() == 3


def test_full_refresh_reprocesses_with_new_rules_then_resumes_incrementally(
    space, spec, land
):
    land((1, 1, "10"), (1, 2, "900"), (2, 1, "800"))
    Refinery(space, spec).run()
    rule = {"name": "small", "constraint": "size < 100", "action": "drop"}
    refinery = Refinery(space, replace(spec, expectations=[rule]))
    refinery.run(full_refresh=True)
    assert_rows(
        content(refinery.changes).filter("_commit_version = 2").drop("_commit_version"),
        [
            (1, 2, 900, "update_preimage"),
            (1, 1, 10, "update_postimage"),
            (2, 1, 800, "delete"),
        ],
    )
    land((3, 1, "30"))
    assert [batch_stats.rows for batch_stats in refinery.run()] == [1]
    assert row_multiset(content(refinery.silver)) == row_multiset(
        content(refinery.staging)
    )
    assert_rows(content(refinery.silver), [(1, 1, 10), (3, 1, 30)])


def test_full_refresh_allows_schema_and_partitioning_changes(space, spec, land):
    land((1, 1, "10"))
    schema = space.schema("silver")
    Refinery(space, spec, schema).run()
    derived_step = {"type": "derived", "column": "half", "expression": "size div 2"}
    steps = [*spec.transformations, derived_step]
    refinery = Refinery(
        space, replace(spec, transformations=steps, partition_by="half"), schema
    )
    refinery.run(full_refresh=True)
    silver_df = space.spark.table(refinery.catalog_name("silver"))
    assert_rows(silver_df.drop(*AUDIT_COLUMNS), [(1, 1, 10, 5)])
    assert_rows(content(refinery.changes), [(1, 1, 10, 5, "insert", 1)])


@pytest.mark.parametrize(("scd_type", "extra_output"), [(1, "changes"), (2, "staging")])
def test_schema_evolution_leaves_new_column_null_in_existing_rows(
    either, space_of, spec, land, scd_type, extra_output
):
    space = space_of(either)
    outputs = ["raw", "quarantine", "silver", extra_output]
    merge_schema_spec = replace(
        spec, outputs=outputs, source_options={"mergeSchema": "true"}
    )
    partitioned_spec = replace(merge_schema_spec, scd_type=scd_type, partition_by="id")
    refinery = Refinery(space, partitioned_spec, space.schema("silver"))
    land((1, 1, "10"), (2, 1, "20"), (3, 1, "bad"))
    refinery.run()
    new_rows = [(2, 2, "21", "red"), (4, 1, "bad", "blue")]
    evolved_df = create_small_df(
        either, new_rows, "id int, seq int, size string, colour string"
    )
    evolved_df.write.mode("append").parquet(spec.bronze_path)
    refinery.run()

    silver_df = either.table(refinery.catalog_name("silver"))
    current_df = silver_df if scd_type == 1 else silver_df.filter("is_current")
    assert_rows(
        current_df.select(silver_df.columns[:4]), [(1, 1, 10, None), (2, 2, 21, "red")]
    )
    assert_rows(
        refinery.quarantine.read().select("_source_row.colour"), [(None,), ("blue",)]
    )
    assert (
        either.table(refinery.catalog_name("raw")).filter("colour IS NULL").count() == 3
    )


def test_quarantine_replay_is_idempotent(space, spec, land):
    land((1, 1, "10"), (1, 2, "11 cm"), (2, 1, "huge"))
    refinery = Refinery(space, spec)
    refinery.run()
    repair_step = {"type": "derived", "column": "size", "expression": "left(size, 2)"}
    for _ in range(2):
        refinery.replay_quarantine([repair_step])
        assert_rows(content(refinery.silver), [(1, 2, 11)])
        assert_rows(content(refinery.staging), [(1, 1, 10), (1, 2, 11)])
        assert_rows(
            refinery.quarantine.read().select("_source_row.*"), [(2, 1, "huge")]
        )


def test_continuous_run_respects_max_files_per_trigger(spark, space, spec, land):
    land((1, 1, "10"))
    land((1, 2, "11"))
    rate_limited_spec = replace(
        spec, outputs=["raw", "staging"], source_options={"maxFilesPerTrigger": "1"}
    )
    refinery = Refinery(space, rate_limited_spec, space.schema("silver"))
    queries = refinery.start("200 milliseconds")
    try:
        land((2, 1, "20"))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert spark.table(refinery.catalog_name("staging")).count() == 3
    assert_rows(refinery.metrics.read().select("batch_no"), [(0,), (1,), (2,)])


@pytest.mark.parametrize("continuous", [False, True])
def test_run_auto_compacts_silver(spark, space, spec, land, continuous):
    for seq in range(5):
        land((seq % 2, seq, "10"))
    compaction_spec = replace(
        spec, source_options={"maxFilesPerTrigger": "1"}, compact_every=2
    )
    refinery = Refinery(
        space, compaction_spec.storing("silver", "changes"), space.schema("silver")
    )
    if continuous:
        (query,) = refinery.start("200 milliseconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        with pytest.raises(OSError, match="lost"):
            refinery.run(
                after_batch=lambda _: refinery.silver.builds() > 1 and inject_failure()
            )
        refinery.run()
    silver_df = spark.table(refinery.catalog_name("silver"))
    assert_rows(silver_df.drop(*AUDIT_COLUMNS), [(0, 4, 10), (1, 3, 10)])
    assert len(refinery.silver.batches()) == 3 and len(refinery.changes.batches()) == 5


def test_failing_table_does_not_block_other_tables(space, spec, land):
    land((1, 1, "10"))
    fail_rule = {"name": "never", "constraint": "false", "action": "fail"}
    failing_spec = replace(spec, table_name="doomed", expectations=[fail_rule])
    with pytest.raises(RuleViolation):
        refine(space, Configuration([failing_spec, spec]))
    assert space.table("silver_things").read().count() == 1
    assert not Path(space.path("silver_doomed")).exists()


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ({"sequence_by": "seq"}, "needs primary_keys"),
        ({"outputs": ["gold"]}, "outputs must be among"),
        ({"outputs": ["changes"]}, "changes need"),
        ({"outputs": [], "scd_type": 3}, "scd_type"),
        ({"outputs": [], "compact_every": 0}, "compact_every"),
        ({"outputs": [], "bronze_table": "a", "bronze_path": "b"}, "not both"),
        ({"outputs": [], "deletes": {"value": True}}, "deletes need"),
        (
            {"outputs": [], "bronze_path": "b", "bronze_format": {"type": "xml"}},
            "bronze_format",
        ),
        ({"outputs": [], "expectation": []}, "unknown fields"),
    ],
)
def test_invalid_specs_are_rejected(entry, complaint):
    with pytest.raises(ValueError, match=complaint):
        TableSpec.from_config({"table_name": "things", **entry})


@pytest.mark.parametrize(
    ("name", "damage", "complaint"),
    [
        ("age", "string(age)", "holds"),
        ("email", "nullif(email, 'a@mail.test')", "1 rows break a drop rule"),
        ("email", "email || ' '", "9 are uncleaned"),
        ("country", "lower(country)", "9 are uncleaned"),
        ("country", "nullif(country, 'UNKNOWN')", "1 are uncleaned"),
    ],
)
def test_verify_detects_corrupted_table(spark, name, damage, complaint):
    spec = Shop(spark, "").spec("customers")
    source_df = create_small_df(spark, CUSTOMERS, LANDING_COLUMNS["customers"])
    with pytest.raises(VerificationError, match=complaint):
        verify(
            spec,
            source_df,
            clean(spec.current(source_df), []).withColumn(name, expr(damage)),
        )


def test_verify_counts_duplicate_keys(spark):
    spec = Shop(spark, "").spec("customers")
    source_df = create_small_df(spark, CUSTOMERS, LANDING_COLUMNS["customers"])
    assert (
        verify(spec, source_df, clean(spec.valid(source_df), [])).first().duplicate_keys
        == 2
    )


@pytest.mark.parametrize(
    ("ranges", "with_deletes", "broken"),
    [
        ([(None, 1, False), (1, 3, False), (3, None, True)], False, 0),
        ([(1, 2, False), (3, None, True)], True, 0),
        ([(1, 2, False), (3, 4, False)], False, 2),
        ([(1, 4, False), (3, None, True)], True, 1),
        ([(1, None, True), (3, None, True)], True, 1),
        ([(1, 1, False), (3, None, False)], True, 2),
    ],
)
def test_verify_checks_scd2_validity_ranges(spark, spec, ranges, with_deletes, broken):
    deletes = {"column": "size", "value": 99} if with_deletes else None
    source_df = create_small_df(spark, [(1, 3, "10")], "id int, seq int, size string")
    ranges_df = create_small_df(
        spark, ranges, "valid_from int, valid_to int, is_current boolean"
    )
    history_df = clean(ranges_df, []).selectExpr(
        "1 AS id", "valid_from", "10 AS size", *AUDIT_COLUMNS, "valid_to", "is_current"
    )
    run_verify = partial(
        verify, replace(spec, scd_type=2, deletes=deletes), source_df, history_df
    )
    if broken:
        with pytest.raises(VerificationError, match=f"{broken} ranges"):
            run_verify()
    else:
        assert_rows(run_verify(), [("things", 1, 1, 0, 0, 0)])
