"""Profile a table's data to draft a table spec for manual review.

A single scan summarizes each column as counts and sketches. Suggestions are derived from these
profiles, and the suggested rules are then evaluated on the full table to measure their pass rates.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    nullif,
    struct,
    trim,
    xxhash64,
)

from cupel.functions.columns import column, quote_identifier, sql_string_literal
from cupel.functions.parsing import read_text
from cupel.operators.sketches import merge_shard, sketch_quantile
from cupel.plans.spec import TableSpec
from cupel.session import create_small_df

# Minimum fraction of values that must have a property for it to be treated as intentional.
_MIN_SUPPORT_RATIO = 0.9
# A value is a category if it occurs in at least 1 in N rows, which also caps the categories at N.
_ROWS_PER_CATEGORY = 1_000
_MAX_PARTITIONS = 1_000
_ID_COLUMN_PATTERN = re.compile(r"(?i)(^|_)(id|key)$")
_EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
_TEMPORAL_TYPES = ("timestamp", "timestamp_ntz", "date")
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


@dataclass(frozen=True)
class Suggestion:
    """A suggested ``entry`` for a table spec ``field``, and the fraction of rows supporting it."""

    field: str
    column: str
    entry: Any
    support: float
    reason: str


def suggest(df: DataFrame) -> list[Suggestion]:
    """Suggest keys, sequence and partition columns, transformations and rules for a raw table.

    Array, map and struct columns are only checked for completeness.
    """
    profiles = [profile for profile in _profile_columns(df) if profile.filled]
    key_profiles = _infer_primary_keys(df, profiles)
    suggestions = list(_suggest_layout(profiles, key_profiles))
    for profile in profiles:
        suggestions += _suggest_transforms(profile, is_key=profile in key_profiles)
        suggestions += _suggest_rules(profile, is_key=profile in key_profiles)

    trial_spec = TableSpec.from_config(
        {**build_draft_spec("trial", suggestions), "outputs": []}
    )
    rule_counts = trial_spec.rules.tally(trial_spec.cleaned(df))
    pass_rates = {
        rule.name: 1 - failed_count / rule_counts.rows
        for rule, failed_count in rule_counts.violations.items()
    }
    return [
        (
            replace(s, support=pass_rates[s.entry["name"]])
            if s.field == "expectations"
            else s
        )
        for s in suggestions
    ]


def build_draft_spec(
    table_name: str, suggestions: Sequence[Suggestion]
) -> dict[str, Any]:
    """Build a configuration ``tables`` entry from the suggestions. Only the source is missing."""
    draft: dict[str, Any] = {"table_name": table_name}
    for suggestion in suggestions:
        draft.setdefault(suggestion.field, []).append(suggestion.entry)
    if not {"primary_keys", "sequence_by"} <= set(draft):
        draft["outputs"] = ["raw", "staging"]
    return draft


def build_suggestion_report(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per suggestion with its entry as JSON, then a row with the full draft spec."""
    suggestions = suggest(df)
    rows = [
        (s.field, s.column, json.dumps(s.entry), s.support, s.reason)
        for s in suggestions
    ]
    draft_json = json.dumps(build_draft_spec(table_name, suggestions))
    rows.append(
        ("table_spec", None, draft_json, None, "all of the suggestions together")
    )
    schema = "spec_field string, column_name string, suggestion string, support double, reason string"
    return create_small_df(df.sparkSession, rows, schema)


def _profile_columns(df: DataFrame) -> list[Row]:
    """Return one profile row per column. ``type`` is the declared type, or inferred for strings."""
    column_structs = [
        struct(
            lit(position).alias("place"),
            lit(field.name).alias("name"),
            lit(field.dataType.simpleString().partition("(")[0]).alias("stored_type"),
            column(field.name).cast("string").alias("raw"),
        )
        for position, field in enumerate(df.schema)
    ]
    trimmed_text = nullif(trim("raw"), lit(""))
    parsed_by_type = {
        name: read_text(col("raw"), name) for name in ("bigint", "double", "timestamp")
    }
    count_exprs = {
        "rows": "count(*)",
        "present": "count(raw)",
        "filled": "count(text)",
        "padded": "count_if(raw <> trim(raw))",
        "lower": "count_if(text = lower(text))",
        "upper": "count_if(text = upper(text))",
        "addresses": f"count_if(text RLIKE {sql_string_literal(_EMAIL_PATTERN)})",
        **{name: f"count({name})" for name in parsed_by_type},
    }
    partial_aggs = [
        *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
        "hll_sketch_agg(text, 14) AS spellings",
        "hll_sketch_agg(lower(text), 14) AS values",
        "approx_top_k_accumulate(lower(text)) AS tops",
        "kll_sketch_agg_double(coalesce(double, year(timestamp)), 4096) AS spread",
    ]
    inferred_type_cases = " ".join(
        f"WHEN sum({t}) >= {_MIN_SUPPORT_RATIO} * sum(filled) THEN '{t}'"
        for t in parsed_by_type
    )
    final_aggs = [
        *(f"sum({name}) AS {name}" for name in count_exprs),
        "greatest(sum(double), sum(timestamp)) AS readable",
        f"CASE WHEN stored_type <> 'string' THEN stored_type {inferred_type_cases} ELSE 'string' END type",
        "hll_sketch_estimate(hll_union_agg(spellings)) AS spellings",
        "hll_sketch_estimate(hll_union_agg(values)) AS values",
        f"approx_top_k_estimate(approx_top_k_combine(tops), {_ROWS_PER_CATEGORY + 1}) AS commonest",
        "kll_merge_agg_double(spread) AS span",
    ]
    quantile_bounds = array_compact(
        array(*(sketch_quantile(col("span"), q) for q in (0.02, 0.98)))
    )
    group_keys = ["place", "name", "stored_type"]
    return sorted(
        df.select(inline(array(*column_structs)))
        .withColumns({"text": trimmed_text, **parsed_by_type, "shard": merge_shard()})
        .groupBy(*group_keys, "shard")
        .agg(*map(F.expr, partial_aggs))
        .groupBy(group_keys)
        .agg(*map(F.expr, final_aggs))
        .withColumn("span", quantile_bounds)
        .collect()
    )


def _infer_primary_keys(df: DataFrame, profiles: list[Row]) -> list[Row]:
    """Select the highest-cardinality identifier, plus any others that improve its uniqueness."""
    key_type_profiles = [p for p in profiles if p.type in ("string", "int", "bigint")]
    candidates = [p for p in key_type_profiles if _meets_min_support(p.filled, p.rows)]
    id_candidates = [p for p in candidates if _ID_COLUMN_PATTERN.search(p.name)]
    if not candidates:
        return []
    main_key = max(id_candidates or candidates, key=lambda p: p.spellings)
    other_ids = [p for p in id_candidates if p is not main_key]
    if not other_ids:
        return [main_key]
    pair_hashes = [
        xxhash64(column(main_key.name), column(other.name)) for other in other_ids
    ]
    distinct_counts = df.agg(
        *[hll_sketch_estimate(hll_sketch_agg(h, 14)) for h in pair_hashes]
    ).first()
    return [
        main_key,
        *(
            p
            for p, count in zip(other_ids, distinct_counts)
            if not _meets_min_support(main_key.spellings, count)
        ),
    ]


def _suggest_layout(
    profiles: list[Row], key_profiles: list[Row]
) -> Iterator[Suggestion]:
    def suggest_column(field: str, profile: Row, reason: str) -> Suggestion:
        explanation = f"{reason}: about {profile.values} values"
        return Suggestion(
            field,
            profile.name,
            profile.name,
            profile.filled / profile.rows,
            explanation,
        )

    for key_profile in key_profiles:
        yield suggest_column("primary_keys", key_profile, "identifies rows")
    if temporal_profiles := [p for p in profiles if p.type in _TEMPORAL_TYPES]:
        yield suggest_column(
            "sequence_by",
            max(temporal_profiles, key=lambda p: p.values),
            "the finest time column",
        )
    partition_candidates = [
        p
        for p in profiles
        if p.type in ("string", "date") and p not in key_profiles
        if 1 < p.values <= min(_MAX_PARTITIONS, p.rows / 10)
    ]
    if partition_candidates:
        yield suggest_column(
            "partition_by",
            max(partition_candidates, key=lambda p: p.values),
            "forms large groups",
        )


def _infer_case_transform(profile: Row) -> str | None:
    """Return the case to normalize a string column to, if its casing is inconsistent."""
    if profile.type != "string" or profile.filled in (profile.lower, profile.upper):
        return None
    if _meets_min_support(profile.addresses, profile.filled) or (
        profile.values <= _MAX_PARTITIONS and profile.values < profile.spellings
    ):
        return "lower" if profile.lower > profile.filled / 2 else "upper"
    return None


def _suggest_transforms(profile: Row, is_key: bool) -> Iterator[Suggestion]:
    def suggest_step(
        transform_type: str, support_count: int, reason: str, **options
    ) -> Suggestion:
        entry = {"type": transform_type, "column": profile.name, **options}
        return Suggestion(
            "transformations",
            profile.name,
            entry,
            support_count / profile.filled,
            reason,
        )

    # Normalizing an identifier could merge or break keys, so leave that decision to the user.
    if (
        is_key
        or _ID_COLUMN_PATTERN.search(profile.name)
        or profile.stored_type != "string"
    ):
        return
    if profile.type != "string":
        yield suggest_step(
            "cast",
            profile.readable,
            f"the text spells a {profile.type}",
            target_type=profile.type,
        )
        return
    if profile.padded:
        yield suggest_step(
            "trim",
            max(profile.filled - profile.padded, 0),
            f"{profile.padded} values have outer spaces",
        )
    if target_case := _infer_case_transform(profile):
        yield suggest_step(
            target_case,
            profile[target_case],
            "values are written in more than one letter case",
        )


def _suggest_rules(profile: Row, is_key: bool) -> Iterator[Suggestion]:
    def suggest_rule(
        suffix: str, constraint: str, reason: str, action: str = "warn"
    ) -> Suggestion:
        entry = {
            "name": f"{profile.name}_{suffix}",
            "constraint": constraint,
            "action": action,
        }
        return Suggestion("expectations", profile.name, entry, math.nan, reason)

    def suggest_nullable_rule(suffix: str, constraint: str, reason: str) -> Suggestion:
        return suggest_rule(suffix, f"{quoted_name} IS NULL OR {constraint}", reason)

    quoted_name = quote_identifier(profile.name)
    if is_key:
        yield suggest_rule(
            "present",
            f"trim({quoted_name}) <> ''",
            "a row without a key cannot be merged",
            "drop",
        )
    elif _meets_min_support(profile.present, profile.rows):
        yield suggest_rule(
            "present", f"{quoted_name} IS NOT NULL", "nearly always filled"
        )
    if is_key or _ID_COLUMN_PATTERN.search(profile.name):
        return

    if profile.type in _TEMPORAL_TYPES and profile.span:
        bounds_sql = (
            f"DATE '{int(profile.span[0]) - 1:04d}-01-01' AND current_date() + 1"
        )
        yield suggest_nullable_rule(
            "plausible", f"{quoted_name} BETWEEN {bounds_sql}", "catches clock errors"
        )
    elif profile.type in _NUMERIC_TYPES and profile.span:
        low, high = profile.span
        margin = 3 * (high - low)
        lower_bound_sql = (
            "> 0"
            if low > 0
            else ">= 0" if low == 0 else f">= {math.floor(low - margin)}"
        )
        bounds_sql = f"{quoted_name} {lower_bound_sql} AND {quoted_name} <= {math.ceil(high + margin)}"
        yield suggest_nullable_rule(
            "plausible", f"({bounds_sql})", f"most values lie from {low:g} to {high:g}"
        )
    elif profile.type == "string" and _meets_min_support(
        profile.addresses, profile.filled
    ):
        yield suggest_nullable_rule(
            "is_address",
            f"{quoted_name} RLIKE {sql_string_literal(_EMAIL_PATTERN)}",
            "holds addresses",
        )
    elif profile.type == "string":
        min_count = profile.filled / _ROWS_PER_CATEGORY
        category_counts = {
            item: n
            for item, n in profile.commonest
            if item is not None and n >= min_count
        }
        if (
            sum(category_counts.values()) >= 0.98 * profile.filled
            and len(category_counts) <= profile.filled / 10
        ):
            allowed_values = ", ".join(map(sql_string_literal, sorted(category_counts)))
            yield suggest_nullable_rule(
                "known",
                f"lower({quoted_name}) IN ({allowed_values})",
                "a few values cover it",
            )
        elif profile.present > profile.filled:
            yield suggest_nullable_rule(
                "not_blank", f"trim({quoted_name}) <> ''", "blanks stand in for null"
            )


def _meets_min_support(count: int, total: int) -> bool:
    return count >= _MIN_SUPPORT_RATIO * total
