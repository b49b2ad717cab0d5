from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.errors import SparkRuntimeException

from cupel import apply_steps, clean
from cupel.operators.steps import stack
from cupel.plans.strict import write_with_strict_cast
from cupel.session import create_small_df
from tests.support import assert_rows, row_multiset


def create_string_df(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "v string")


def build_step_config(step_type: str, **fields) -> dict:
    return {"type": step_type, "column": "v", **fields}


@pytest.mark.parametrize(
    ("steps", "expected"),
    [
        ([build_step_config("UPPER")], [" STRASSE\t", "", None]),
        ([build_step_config("Lower")], [" straße\t", "", None]),
        ([build_step_config("trim")], ["Straße\t", "", None]),
        (
            [
                build_step_config("upper"),
                build_step_config("replace_null", value="none"),
            ],
            [" STRASSE\t", "", "none"],
        ),
        (
            [
                build_step_config("replace_null", value="none"),
                build_step_config("upper"),
            ],
            [" STRASSE\t", "", "NONE"],
        ),
        (
            [
                build_step_config("derived", expression="length(v)"),
                build_step_config("derived", expression="v + 1"),
            ],
            [9, 1, None],
        ),
    ],
)
def test_steps_apply_in_order(spark, steps, expected):
    assert_rows(
        apply_steps(create_string_df(spark, " Straße\t", "", None), steps),
        zip(expected),
    )


def test_rename_preserves_column_order_and_ignores_missing_column(spark):
    rename_steps = [
        {"type": "rename", "source_col": source_col, "target_col": f"{source_col}2"}
        for source_col in "az"
    ]
    assert apply_steps(
        create_small_df(spark, [], "a int, b int"), rename_steps
    ).columns == ["a2", "b"]


@pytest.mark.parametrize(
    ("names", "spark_type"),
    [
        (["integer", "INT"], "int"),
        (["Long", "bigint"], "bigint"),
        (["double"], "double"),
        (["FLOAT"], "float"),
        (["String"], "string"),
        (["timestamp"], "timestamp"),
    ],
)
def test_cast_resolves_type_names(spark, names, spark_type):
    for name in names:
        cast_df = apply_steps(
            create_string_df(spark, "1"), [build_step_config("cast", target_type=name)]
        )
        assert cast_df.dtypes == [("v", spark_type)]


@pytest.mark.parametrize(
    "bad",
    [
        build_step_config("explode"),
        build_step_config("derived"),
        build_step_config("cast", target_type="date"),
        {"column": "v"},
    ],
)
def test_unknown_or_incomplete_steps_are_rejected(spark, bad):
    with pytest.raises(ValueError):
        apply_steps(create_string_df(spark), [bad])


def test_strict_cast_error_includes_invalid_value(spark):
    strict_steps = [build_step_config("cast", target_type="int", strict=True)]
    assert_rows(
        apply_steps(create_string_df(spark, "1", None), strict_steps), [(1,), (None,)]
    )
    with pytest.raises(SparkRuntimeException, match="cannot read v as int: abc"):
        apply_steps(create_string_df(spark, "1", "abc"), strict_steps).collect()


def test_audit_columns_come_last_and_overwrite_existing_values(spark):
    started_at = datetime.now(timezone.utc)
    df = create_small_df(
        spark, [("manual", 1), ("manual", 2)], "_source_layer string, n int"
    )
    cleaned_df = clean(df, [])
    assert cleaned_df.columns == ["n", "_ingested_at", "_source_layer"]
    ((ingested_at, layer),) = row_multiset(cleaned_df.drop("n"))
    assert layer == "bronze" and started_at <= ingested_at <= datetime.now(timezone.utc)


def test_later_steps_can_reference_audit_columns(spark):
    steps = [
        {"type": "add_audit_cols"},
        build_step_config("derived", expression="_source_layer"),
    ]
    assert_rows(clean(create_string_df(spark, "x"), steps).select("v"), [("bronze",)])


def test_column_names_may_contain_dots_and_spaces(spark):
    df = create_small_df(spark, [(" 4 ",)], "`a.b c` string")
    assert_rows(
        apply_steps(df, [build_step_config("cast", column="a.b c", target_type="int")]),
        [(4,)],
    )


def test_write_with_strict_cast_is_all_or_nothing(spark, space):
    table = space.table("typed")
    failure_report_df = write_with_strict_cast(
        table, create_string_df(spark, "1", "", "x", None), {"v": "int"}
    )
    assert_rows(failure_report_df, [("v", 3, 2, "x", False)])
    assert not table.exists()
    success_report_df = write_with_strict_cast(
        table, create_string_df(spark, "1"), {"v": "int"}
    )
    assert_rows(success_report_df, [("v", 1, 0, None, True)])
    assert_rows(table.read(), [(1,)])


def test_stack_matches_columns_by_name(spark):
    first_df = create_small_df(spark, [(1, 2)], "a int, b int")
    second_df = create_small_df(spark, [(3, 4)], "c int, a int")
    assert_rows(
        stack(first_df, second_df, first_df), [(1, 2, None), (4, None, 3), (1, 2, None)]
    )
