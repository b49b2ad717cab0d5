"""Tests for outlier bounds, imputation and table spec suggestions."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit

from cupel import Refinery, TableSpec
from cupel.operators.learning import ModeImputer, fit_outlier_bounds
from cupel.plans.suggest import build_draft_spec, suggest
from cupel.session import create_small_df
from cupel.shop.learning import learn_country_fill, suggest_quality_rules
from cupel.shop.tables import Shop
from tests.support import assert_rows, at, row_multiset, run_sql, to_tuples


def test_outlier_bounds_use_exact_quartiles(either, space_of):
    rng = random.Random(4)
    sizes = (9, 10, 11, 12, 13, 900)
    groups = {size: sorted(rng.choices(range(2 * size), k=size)) for size in sizes}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    expected = []
    for size, values in groups.items():
        q1, q3 = (values[math.ceil(size * quantile) - 1] for quantile in (0.25, 0.75))
        expected.append((size, size, q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)))
    bounds_df = fit_outlier_bounds(
        space_of(either), create_small_df(either, rows, "g int, v int"), "g", "v"
    )
    assert_rows(bounds_df, expected[1:])


def test_imputer_falls_back_to_global_mode(spark, space):
    rows = [
        ("tie", "B"),
        ("tie", "A"),
        ("x", None),
        (None, "C"),
        (None, "C"),
        ("y", "D"),
    ]
    train_df = create_small_df(spark, rows, "clue string, label string")
    feature = col("clue")
    test_df = create_small_df(spark, zip(["tie", "x", "y", "new", None]), "clue string")
    imputer = ModeImputer.fit(train_df, feature, col("label"), space.table("model"))
    assert_rows(
        imputer.predict(test_df, feature, "label"),
        zip(["tie", "x", "y", "new", None], "ACDCC"),
    )
    empty_imputer = ModeImputer.fit(
        train_df.limit(0), feature, col("label"), space.table("model")
    )
    assert_rows(
        empty_imputer.predict(test_df, feature, "label").select("label"), [(None,)] * 5
    )


def test_country_imputation_accuracy_on_holdout_set(spark, medium_dir):
    def get_domain(email):
        return (
            email.rpartition("@")[2].lower().strip(" ")
            if email and "@" in email
            else None
        )

    country_counts = defaultdict(Counter)
    holdout_rows = []
    for key, email, _, country, updated_at in to_tuples(
        run_sql("FROM bronze_customers", medium_dir)
    ):
        if country is not None and updated_at and updated_at < at("2025-02-01"):
            for domain in {get_domain(email), None}:
                country_counts[domain][country.upper()] += 1
        else:
            holdout_rows.append((key, email, updated_at, country and country.upper()))
    modes = {
        domain: max(sorted(counts), key=counts.get)
        for domain, counts in country_counts.items()
    }

    predictions = list(row_multiset(learn_country_fill(spark, medium_dir)).elements())
    assert Counter(row[:4] for row in predictions) == Counter(holdout_rows)
    assert len({(row[1], row[4]) for row in predictions}) == len(
        {row[1] for row in predictions}
    )
    labelled = [row for row in predictions if row[3] is not None]
    num_correct = sum(row[3] == row[4] for row in labelled)
    domain_baseline = sum(
        row[3] == modes.get(get_domain(row[1]), modes[None]) for row in labelled
    )
    majority_baseline = sum(row[3] == modes[None] for row in labelled)
    assert len(labelled) > 1_000
    assert (
        num_correct >= domain_baseline - 0.01 * len(labelled)
        and num_correct > 1.5 * majority_baseline
    )


def test_suggested_spec_runs_unmodified(spark, space, medium_dir):
    report_df = suggest_quality_rules(spark, medium_dir)
    draft = json.loads(report_df.filter("spec_field = 'table_spec'").first().suggestion)
    assert (draft["primary_keys"], draft["sequence_by"]) == (
        ["customer_id"],
        ["updated_at"],
    )
    assert {"type": "upper", "column": "country"} in draft["transformations"]
    assert {"type": "trim", "column": "email"} in draft["transformations"]

    refinery = Refinery(space, TableSpec.from_config(draft))
    metrics = refinery.load(Shop(spark, medium_dir).read("customer_extracts"))
    supports = [
        row.support for row in report_df.filter("spec_field = 'expectations'").collect()
    ]
    assert supports == [
        1 - failed / metrics.rows for failed in metrics.violations.values()
    ]
    assert min(supports) > 0.9 and refinery.silver.read().count() > 0


def test_suggests_casts_and_composite_keys(spark, medium_dir):
    shop = Shop(spark, medium_dir)
    orders_spec = build_draft_spec("orders", suggest(shop.raw("orders")))
    transformations = orders_spec["transformations"]
    casts = {
        t["column"]: t["target_type"] for t in transformations if t["type"] == "cast"
    }
    assert casts == {"amount": "double", "order_timestamp": "timestamp"}
    assert (orders_spec["primary_keys"], orders_spec["sequence_by"]) == (
        ["order_id"],
        ["order_timestamp"],
    )
    lines_spec = build_draft_spec("lines", suggest(shop.raw("order_lines")))
    assert lines_spec["primary_keys"] == ["order_id", "line_item_id"]


def test_suggested_rules_accept_later_rows_and_flag_corrupted_rows(spark, medium_dir):
    exports_df = Shop(spark, medium_dir).read("customer_extracts")
    is_training = col("extract_date") < "2025-03-01"
    spec = TableSpec.from_config(
        build_draft_spec("exports", suggest(exports_df.filter(is_training)))
    )

    def get_failing_rules(df) -> set[str]:
        metrics = spec.rules.tally(spec.cleaned(df))
        return {
            rule.name
            for rule, failed in metrics.violations.items()
            if failed > metrics.rows / 10
        }

    # Inject synthetic invalid values.
    invalid_values = {
        "tier": lit("gold"),
        "email": lit("n/a"),
        "updated_at": lit(at("1970-01-01")),
    }
    assert get_failing_rules(exports_df.filter(~is_training)) == set()
    assert get_failing_rules(
        exports_df.filter(~is_training).withColumns(invalid_values)
    ) == {
        "tier_known",
        "email_is_address",
        "updated_at_plausible",
    }


def test_suggests_rules_for_many_categories_and_nested_columns(spark):
    df = spark.range(3_000).selectExpr(
        "id", "'land ' || (id % 28) AS land", "array(id) AS tags"
    )
    rules = {
        r["name"]: r["constraint"]
        for r in build_draft_spec("t", suggest(df))["expectations"]
    }
    assert rules["land_known"].count("'land ") == 28 and "tags_present" in rules
