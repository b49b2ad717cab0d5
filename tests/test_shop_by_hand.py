"""Compare shop job output with manually computed results on synthetic data."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, count, year

from cupel.operators.audits import find_anomalous_days
from cupel.session import create_small_df
from cupel.shop import discover_jobs, audits
from tests.odd_shop import COLUMNS
from tests.support import assert_rows, at

JAN, FEB, MAR, APR, FAR = map(
    at, [*(f"2025-0{n}-01" for n in (1, 2, 3, 4)), "2099-01-01"]
)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)

TABLES = {
    "bronze_customers": [
        ("ann", " a@x.test", "30", "north", JAN),
        ("ann", "a@x.test", "31", "south", FEB + SECOND),
        ("ann", "a@x.test", None, "west", FEB + SECOND),
        ("ANN ", "", "n/a", None, None),
        *[("bob", "B@x.test", "40", None, APR + 4 * DAY)] * 3,
        ("bob", "B@x.test", "41", None, FAR),
        ("mute", None, "  ", "north", JAN),
        (None, "n@x.test", "1", "north", JAN),
    ],
    "bronze_orders": [
        *[("walk", "ann", "10", "placed", "2025-02-28 23:59:58.5")] * 2,
        ("walk", "ann", "10", "Paid", "2025-03-01"),
        ("walk", "ann", "10", "PAID", "2025-03-01T01:00:00+01:00"),
        ("walk", "ann", "-1", "voided", "2025-03-01"),
        ("tie", "ghost", "4", "placed", "2025-01-01"),
        ("tie", "ghost", "5", "paid", "2025-01-02"),
        *[("tie", "ghost", "4", "voided", "2025-01-02 00:00:00")] * 2,
        ("stale", "mute", "7", None, None),
        ("stale", "mute", "8", None, "tbd"),
        ("stale", "mute", "12,50", "paid", "2025-01-01"),
        ("lost", "ann", None, "paid", None),
        ("guest", None, "3", "", "2025-01-01"),
        (None, "ann", "0", "paid", "2025-01-01"),
    ],
    "bronze_order_lines": [
        ("walk", 1, "a", 9, Decimal(5), None, FEB, 1, False),
        ("walk", 1, "a", 2, Decimal(5), None, JAN, 2, None),
        ("walk", 2, "b", None, Decimal(1), None, JAN, 1, False),
        ("tie", 1, "a", 1, Decimal(5), None, JAN, 1, False),
        ("tie", 1, "a", 1, Decimal(5), None, JAN, 1, True),
        ("guest", None, "a", 1, Decimal(3), None, JAN, 1, False),
    ],
    "customer_feed": [
        ("ann", "A@X.test", 30, "North", JAN, None, 0, JAN),
        ("ann", "A@X.test", 30, "North", JAN, "update_preimage", 2, FEB),
        ("ann", "A@X.test", 32, "South", JAN, "update_postimage", 2, FEB),
        ("bob", "b@y.test", None, "east", JAN, "insert", 2, FEB),
        ("gone", "g@x.test", 1, None, JAN, "insert", 1, JAN),
        ("gone", "z@x.test", 2, None, FEB, "insert", 3, MAR),
        ("gone", None, None, None, None, "delete", 3, MAR),
        ("brief", None, None, None, None, "insert", 2, FEB),
        ("brief", None, None, None, None, "delete", 3, MAR),
        ("same", None, None, None, None, "insert", 1, JAN),
        ("same", None, None, None, None, "update_postimage", 3, MAR),
    ],
}
LANDED_RECORDS = [
    ("first", APR, "a", "2025-03-31"),
    ("first", APR, "a", "2025-03-30 23:59:59.5"),
    ("second", APR + DAY, "a", "2025-03-30"),
    ("second", APR + DAY, "a", "2025-03-31"),
    ("second", APR + DAY, None, "2025-01-01"),
    ("early", APR, "b", "2025-04-02"),
    ("unreadable", APR, "b", "tbd"),
]

EXPECTED = {
    "stale_or_lost_keys": [
        ("stale", "stale", 1, None, JAN),
        ("lost", "lost", 1, None, None),
    ],
    "future_dated_keys": [("customers", "bob", FAR, 1, APR + 4 * DAY)],
    "key_spelling_variants": [("customers", "ann", 2, "ann", 3, 1)],
    "compare_customer_systems": [
        ("email", "same", 1),
        ("email", "different", 1),
        ("age", "different", 1),
        ("age", "value_only_ours", 1),
        ("country", "same", 1),
        ("country", "value_only_theirs", 1),
        *[(name, "key_only_ours", 1) for name in ("email", "age", "country")],
        *[(name, "key_only_theirs", 1) for name in ("email", "age", "country")],
    ],
    "order_status_transitions": [("PLACED", "PAID", 2, 43_200.75, 86_400)],
    "customers_as_of": [
        (JAN.date(), "ann", "a@x.test", 30, "NORTH", JAN),
        (FEB.date(), "ann", "a@x.test", 30, "NORTH", JAN),
        (MAR.date(), "ann", "a@x.test", 31, "SOUTH", FEB + SECOND),
    ],
    "compact_version_log": [
        ("walk", "ann", 10, "PLACED", MAR - 1.5 * SECOND, 2),
        ("walk", "ann", 10, "PAID", MAR, 2),
        ("tie", "ghost", 5, "PAID", JAN + DAY, 4),
        ("stale", "mute", 8, None, None, 2),
        ("guest", None, 3, "", JAN, 1),
    ],
    "sequence_conflicts": [("tie", JAN + DAY, 2, 3, True), ("stale", None, 2, 2, True)],
    "late_arrival_report": [
        ("first", 2, 1, 0, 86_400.5),
        ("second", 2, 2, 1, 3 * 86_400),
        ("early", 1, 0, 0, -86_400),
    ],
    "feed_net_changes": [
        ("ann", "A@X.test", 32, "South", JAN, "update"),
        ("bob", "b@y.test", None, "east", JAN, "insert"),
        ("gone", "g@x.test", 1, None, JAN, "delete"),
    ],
    "revenue_by_country_month": [
        ("SOUTH", MAR.date(), 1, 1, 10),
        (None, JAN.date(), 2, 1, 8),
        (None, None, 1, 1, 8),
    ],
    "orphan_orders": [
        ("ghost", "never_seen", 1, 5),
        ("mute", "dropped", 1, 8),
        (None, "no_id", 1, 3),
    ],
    "reconcile_order_lines": [("walk", 10, 2, 10, True), ("tie", 5, 0, 0, False)],
    "profile_bronze_customers": [("customers", 10, 4, 1, 1)],
    "profile_bronze_orders": [("orders", 15, 5, 1, 3)],
    "profile_columns": [
        ("customers", "cust_id", 10, 1, 0, 4, 4),
        ("customers", "email", 10, 1, 1, 5, 9),
        ("customers", "age", 10, 1, 1, 7, 3),
        ("customers", "country", 10, 5, 0, 3, 5),
        ("orders", "order_id", 15, 1, 0, 5, 5),
        ("orders", "customer_id", 15, 1, 0, 3, 5),
        ("orders", "amount", 15, 1, 0, 9, 5),
        ("orders", "status", 15, 2, 1, 6, 6),
        ("orders", "order_timestamp", 15, 2, 0, 7, 25),
    ],
    "profile_versions_per_key": [
        ("customers", 1, 2, 2, 0),
        ("customers", 2, 1, 4, 2),
        ("customers", 3, 1, 3, 0),
        ("orders", 1, 2, 2, 0),
        ("orders", 3, 2, 7, 1),
        ("orders", 4, 1, 5, 1),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        schema = pa.schema(
            {column: data_type for column, (data_type, _) in COLUMNS[name].items()}
        )
        pq.write_table(
            pa.table(list(zip(*rows)), schema=schema), data_dir / f"{name}.parquet"
        )
    lines = [
        (
            file_name,
            line_no,
            landed_at,
            json.dumps({"order_id": key, "order_timestamp": order_ts}),
        )
        for line_no, (file_name, landed_at, key, order_ts) in enumerate(LANDED_RECORDS)
    ]
    columns = ["file_name", "line_no", "landed_at", "line_text"]
    pq.write_table(
        pa.table(list(zip(*lines)), columns), data_dir / "order_json_lines.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tiny_dir, name):
    assert_rows(discover_jobs()[name](spark, tiny_dir), EXPECTED[name])


def test_future_dated_keys_uses_as_of_cutoff(spark, tiny_dir):
    assert audits.future_dated_keys(spark, tiny_dir, as_of="2099-01-01").isEmpty()
    future_keys_df = audits.future_dated_keys(spark, tiny_dir, as_of="2025-03-01")
    assert_rows(future_keys_df, [("customers", "bob", FAR, 0, None)])


def test_anomaly_detection_flags_outage_but_ignores_gaps_to_outlier_dates(spark):
    start = date(2025, 1, 6)
    days = [start + n * DAY for n in range(28) if n not in (15, 16)] * 10
    df = create_small_df(
        spark, zip([*days, date(1970, 1, 1), FAR.date(), None]), "day date"
    )
    assert_rows(
        find_anomalous_days(df, "day", {"rows": count("*"), "year": avg(year("day"))}),
        [(start + n * DAY, "rows", 0, 10, 0) for n in (15, 16)],
    )
