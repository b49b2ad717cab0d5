"""Tests that compare sketch estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from cupel.operators import sketches
from cupel.shop import profiles
from cupel.shop.tables import ORDERS_SQL
from tests.support import assert_rows, row_multiset, run_sql, to_tuples


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_key_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH {ORDERS_SQL}
        SELECT if(grouping(order_date) = 1, 'all', 'day'), order_date, count(*),
            count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM cleaned_orders GROUP BY ROLLUP (order_date)
    """
    expected = {row[:2]: row[2:] for row in to_tuples(run_sql(exact_sql, data_dir))}
    actual = to_tuples(profiles.approx_key_counts(spark, data_dir).toArrow())
    assert len(actual) == len(expected)
    for scope, day, row_count, *estimates in actual:
        expected_row_count, *exact_counts = expected[scope, day]
        assert row_count == expected_row_count and estimates == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_empty_table_returns_grand_total_row(spark, empty_dir):
    assert_rows(profiles.approx_key_counts(spark, empty_dir), [("all", None, 0, 0, 0)])


def test_distinct_counts_beyond_sketch_capacity(spark):
    df = spark.range(900_000).selectExpr(
        "id % 2 AS half", "string(id % 300001) AS value"
    )
    estimates_df = sketches.approx_distinct_counts(df, "half", {"n": "value"})
    actual = {row.half: row.n for row in estimates_df.collect()}
    assert actual == pytest.approx(dict.fromkeys([0, 1, None], 300_001), rel=0.03)


def test_amount_quantiles(spark, data_dir):
    exact_sql = f"WITH {ORDERS_SQL} SELECT order_date, list(amount) FROM valid_orders GROUP BY 1"
    amounts_by_day = {
        day: sorted(amounts) for day, amounts in to_tuples(run_sql(exact_sql, data_dir))
    }
    actual = row_multiset(profiles.approx_amount_quantiles(spark, data_dir))
    assert actual.total() == len(amounts_by_day)
    for day, row_count, *estimates in actual:
        assert row_count == len(amounts_by_day[day]) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.01, 0.5, 0.99], estimates):
            min_rank = bisect_left(amounts_by_day[day], estimate) + 1
            max_rank = bisect_right(amounts_by_day[day], estimate)
            tolerance = row_count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )


def test_quantiles_of_large_group(spark):
    df = spark.range(500_000).selectExpr(
        "0 AS all", "double(id * 7919 % 500000) AS value"
    )
    actual = sketches.approx_quantiles(
        df, "all", "value", {"low": 0.01, "high": 0.99}
    ).first()
    assert [actual.low, actual.high] == pytest.approx([5_000, 495_000], abs=500)


def test_hot_keys(spark, data_dir):
    estimates = {
        row[:2]: row[2]
        for row in row_multiset(profiles.approx_hot_keys(spark, data_dir))
    }
    assert all(value is not None for _, value in estimates)
    for column, table in dict(
        cust_id="customers", order_id="orders", customer_id="orders"
    ).items():
        exact_sql = f"SELECT {column}, count(*) FROM bronze_{table} GROUP BY 1"
        exact_counts = dict(to_tuples(run_sql(exact_sql, data_dir)))
        row_count = sum(exact_counts.values())
        for value, count in exact_counts.items():
            if (column, value) in estimates:
                assert (
                    count >= 0.009 * row_count
                    and abs(estimates[column, value] - count) <= 0.001 * row_count
                )
            else:
                assert value is None or count < 0.01 * row_count


def test_frequent_values_threshold_with_high_cardinality(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 100 = 1 AND id < 890000 THEN 'out' END"
    df = spark.range(1_000_000).selectExpr(f"coalesce({value_expr}, string(id)) AS v")
    ((_, frequent_value, count),) = row_multiset(sketches.frequent_values(df, ["v"]))
    assert frequent_value == "in" and abs(count - 10_000) <= 1_000
