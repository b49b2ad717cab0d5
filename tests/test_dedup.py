from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel import FEED_DELETES, Dedup, Deletes, Prefer, Versioning, with_fingerprint
from cupel.session import create_small_df
from cupel.shop.dedup import dedup_configured
from tests.support import assert_rows, at, row_multiset, run_sql, to_tuples

SCHEMA = "id int, seq int, gone boolean"


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


small_numbers = st.none() | st.integers(0, 2)
terms = st.tuples(st.booleans(), st.booleans())


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(*[small_numbers] * 5), min_size=15, max_size=60), terms, terms
)
def test_dedup_matches_reference_sort(spark, rows, order1, order2):
    def sort_key(value, desc, nulls_first):
        return (
            (0 if nulls_first else 2, 0)
            if value is None
            else (1, -value if desc else value)
        )

    rows_by_key = defaultdict(list)
    for row in rows:
        row_hash = md5(
            "||".join("NULL" if value is None else str(value) for value in row)
        )
        rows_by_key[row[:2]].append((*row, row_hash))
    expected = [
        min(
            group,
            key=lambda row: (
                sort_key(row[2], *order1),
                sort_key(row[3], *order2),
                row[5],
            ),
        )
        for group in rows_by_key.values()
    ]
    dedup = Dedup(["k1", "k2"], [Prefer("s1", *order1), Prefer("s2", *order2)])
    assert_rows(
        dedup(create_small_df(spark, rows, "k1 int, k2 int, s1 int, s2 int, v int")),
        expected,
    )


def test_fingerprint_serialization_format(spark):
    df = spark.sql(
        "SELECT 'é ' a, NULL b, TIMESTAMP '2025-01-31 08:05:00.120' c, true d, 4.50 e, '' f"
    )
    serialized = "é ||NULL||2025-01-31 08:05:00.12||true||4.50||"
    assert with_fingerprint(df).first()[-1] == md5(serialized)
    assert with_fingerprint(df, ["d", "a"]).first()[-1] == md5("true||é ")


VERSIONS = [
    (1, 1, False),
    (1, 2, True),
    (1, 2, True),
    (2, 1, True),
    (2, 2, False),
    (2, 3, None),
]


@pytest.mark.parametrize(
    ("deletes", "expected"),
    [
        (Deletes("gone"), VERSIONS[:5]),
        (Deletes("gone", null_is_live=True), [*VERSIONS[:4], (2, 3, None)]),
        (Deletes("gone", remove_key=True), [(2, 2, False)]),
        (Deletes("gone", remove_key=True, null_is_live=True), [(2, 3, None)]),
        (
            Deletes("gone", value=False),
            [(1, 1, False), (2, 2, False), (1, 2, True), (2, 1, True)],
        ),
    ],
)
def test_delete_handling(spark, deletes, expected):
    dedup = Dedup("id", "seq", deletes, fingerprint=False)
    assert_rows(dedup(create_small_df(spark, VERSIONS, SCHEMA)), expected)


def test_feed_delete_requires_exact_change_type(spark):
    feed_df = create_small_df(
        spark, zip(["delete", "DELETE", "delete ", None]), "_change_type string"
    )
    deletes_df, upserts_df = FEED_DELETES.split(feed_df)
    assert_rows(deletes_df, [("delete",)])
    assert_rows(upserts_df, [("DELETE",), ("delete ",)])


@pytest.mark.parametrize(
    ("config", "complaint"),
    [
        ({"keys": [], "sequence": ["seq"]}, "key column"),
        ({"keys": ["id"]}, "sequence column"),
        (
            {"keys": ["id"], "sequence": "seq", "deletes": {"value": "D"}},
            "column that marks",
        ),
    ],
)
def test_rejects_incomplete_config(config, complaint):
    with pytest.raises(ValueError, match=complaint):
        Dedup.from_config(config)


def test_dedup_handles_special_column_names(spark):
    df = create_small_df(
        spark, [(1, 1, 7), (1, 2, 8)], "`the.id` int, `a``b` int, _place int"
    )
    assert_rows(Dedup("the.id", "a`b")(df), [(1, 2, 8, md5("1||2||8"))])


def test_versioning_breaks_ties_by_content_not_ingestion_time(spark):
    df = spark.sql("""
        FROM VALUES (1, 5, 9, 'a', map('k', 2)), (1, 5, 8, 'b', map('k', 1)),
            (1, 5, 7, 'b', map('k', 2)),
            (1, 5, 6, NULL, NULL), (1, NULL, 5, 'z', NULL) AS t(id, seq, _ingested_at, v, tags)
    """)
    assert_rows(Versioning("id", "seq").current(df).select("_ingested_at"), [(7,)])


def test_configured_dedup_returns_all_deletes_and_top_ranked_row_per_key(
    spark, odd_dir
):
    source_rows = to_tuples(run_sql("FROM customer_extracts", odd_dir))
    result = row_multiset(dedup_configured(spark, odd_dir))
    deletes = Counter(row for row in source_rows if row[5] == "D")
    assert deletes <= result <= Counter(source_rows)

    def sort_key(row):
        return row[6] or at("1900-01-01"), -row[0].toordinal()

    rows_by_key = defaultdict(list)
    for row in source_rows:
        if row[5] not in ("D", None):
            rows_by_key[row[3]].append(row)
    deduped_rows = list((result - deletes).elements())
    assert Counter(row[3] for row in deduped_rows) == Counter(list(rows_by_key))
    for row in deduped_rows:
        assert row in rows_by_key[row[3]] and sort_key(row) == max(
            map(sort_key, rows_by_key[row[3]])
        )
