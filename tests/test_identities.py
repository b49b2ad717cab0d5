"""Tests for customer record linkage and fuzzy matching. All identities are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

from cupel.operators.linking import cluster_by_shared_values
from cupel.operators.matching import find_fuzzy_duplicates
from cupel.session import create_small_df
from cupel.shop.identities import match_misspelt_customers
from tests.support import assert_rows, row_multiset, run_sql, to_tuples

IDENTITY_SCHEMA = "id string, email string, age int, country string, seen_at int"


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_clustering_handles_long_chains_hubs_and_cycles(strained, space_of):
    ids = random.Random(1).sample(range(1_000), 200)
    chain = ids[:40]
    hub = ids[40:180]
    cycle = ids[180:190]
    edges = [*zip(chain, chain[1:]), *((hub[0], spoke) for spoke in hub)]
    edges += zip(cycle, cycle[1:] + cycle)
    rows = [(node, f"link {n}") for n, edge in enumerate(edges) for node in edge]
    rows += [(node, value) for node in ids for value in (None, "", "placeholder")]
    rows += [(None, "link 0")]

    components = reference_components(ids, edges)
    sizes = Counter(components.values())
    clusters_df = cluster_by_shared_values(
        space_of(strained), create_small_df(strained, rows, "id int, value string"), 50
    )
    assert_rows(
        clusters_df, [(node, root, sizes[root]) for node, root in components.items()]
    )


def test_value_exceeding_max_users_is_treated_as_placeholder(spark, space):
    rows = [(n, "three") for n in (1, 2, 3, 3)] + [(n, "four") for n in (4, 5, 6, 7)]
    clusters_df = cluster_by_shared_values(
        space, create_small_df(spark, rows, "id int, value string"), max_users=3
    )
    assert_rows(
        clusters_df, [(n, 1, 3) for n in (1, 2, 3)] + [(n, n, 1) for n in (4, 5, 6, 7)]
    )


def test_detects_each_typo_type_and_assigns_confidence(spark, space):
    long_prefix = "x" * 600
    cases = [
        ("ann.lee@mail.test", "an.lee@mail.test", 31, "N", "missing_character", "high"),
        (
            "bob.ray@mail.test",
            "bob.ray@mail.tesr",
            None,
            "N",
            "wrong_character",
            "medium",
        ),
        (
            "cyd.fox@mail.test",
            "ycd.fox@mail.test",
            None,
            None,
            "swapped_characters",
            "low",
        ),
        ("dee.kim@mail.test", "Dee.Kim at mail.test\t", 30, "N", "formatting", "high"),
        (
            f"{long_prefix}y@mail.test",
            f"{long_prefix}@mail.test",
            30,
            "N",
            "missing_character",
            "high",
        ),
        ("eve.orr@mail.test", " EVE.ORR@mail.test", 30, "N", None, None),
        ("fay.low1@mail.test", "fay.low2@mail.test", 60, "N", None, None),
        ("gus.day1@mail.test", "gus.day2@mail.test", 30, "S", None, None),
        ("hal.roe@mail.test", "hl.ro@mail.test", 30, "N", None, None),
    ]
    rows = [
        (f"a{n}", original_email, 30, "N", 1)
        for n, (original_email, *_) in enumerate(cases)
    ]
    rows += [(f"b{n}", *case[1:4], None) for n, case in enumerate(cases)]
    rows += [(f"p{n}", "none@mail.test", 30, "N", 1) for n in range(4)]
    rows += [("q", "non@mail.test", 30, "N", 1)]
    rows += [
        (None, "ann.le@mail.test", 30, "N", 1),
        ("r", None, 30, "N", 1),
        ("s", "", 30, "N", 1),
    ]
    rows += [
        ("self", email, 30, "N", 1)
        for email in ("ida.may@mail.test", "ida.ma@mail.test")
    ]
    matches_df = find_fuzzy_duplicates(
        space, create_small_df(spark, rows * 2, IDENTITY_SCHEMA), max_users=3
    )
    assert_rows(
        matches_df.select("id", "duplicate_of", "difference", "confidence"),
        [(f"b{n}", f"a{n}", *case[4:]) for n, case in enumerate(cases) if case[4]]
        + [(f"p{n}", None, "placeholder", None) for n in range(4)],
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted([a, b], key=len)
    deletions = {b[:i] + b[i + 1 :] for i in range(len(b))}
    transpositions = {b[:i] + b[i + 1] + b[i] + b[i + 2 :] for i in range(len(b) - 1)}
    return a in deletions | transpositions or (
        len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    )


def test_fuzzy_matches_yield_same_components_as_brute_force(spark, space):
    rng = random.Random(2)
    names = [
        "".join(rng.choices(ascii_lowercase[:7], k=rng.randint(4, 5)))
        for _ in range(250)
    ]
    emails = sorted({f"{name}@m.test" for name in names})
    similar_pairs = [
        pair for pair in combinations(emails, 2) if is_one_edit_apart(*pair)
    ]
    df = create_small_df(
        spark, [(email, email, 30, "N", 1) for email in emails], IDENTITY_SCHEMA
    )
    actual = list(
        row_multiset(
            find_fuzzy_duplicates(space, df, 50).select("duplicate_of", "id")
        ).elements()
    )
    assert (
        len(similar_pairs) > 50
        and len(set(actual)) == len(actual)
        and set(actual) <= set(similar_pairs)
    )
    assert reference_components(emails, actual) == reference_components(
        emails, similar_pairs
    )


def test_finds_all_plausible_duplicates_in_large_block(spark, space):
    rng = random.Random(4)
    emails = [f"{first}{last}@m.test" for first in "abc" for last in ascii_lowercase]
    ages = [None, *range(20, 60, 2), 2**31 - 1]
    countries = [None, "any", "unknown", *"NSEW"]
    customers = [
        (email, email, rng.choice(ages), rng.choice(countries), 1) for email in emails
    ]
    plausible_pairs = {
        (a, b)
        for (a, _, age_a, country_a, _), (b, _, age_b, country_b, _) in combinations(
            customers, 2
        )
        if is_one_edit_apart(a, b)
        and (None in (age_a, age_b) or abs(age_a - age_b) <= 2)
        and (None in (country_a, country_b) or country_a == country_b)
    }
    matches_df = find_fuzzy_duplicates(
        space, create_small_df(spark, customers, IDENTITY_SCHEMA), 50
    )
    actual = set(row_multiset(matches_df.select("duplicate_of", "id")))
    assert actual and actual <= plausible_pairs
    assert {dup_id for _, dup_id in actual} == {dup_id for _, dup_id in plausible_pairs}
    assert reference_components(emails, actual) == reference_components(
        emails, plausible_pairs
    )


def test_id_with_null_attributes_matches_two_distinct_customers(spark, space):
    customers = [("a", "kim1@m.test", 20, "N", 1), ("b", "kim2@m.test", 60, "S", 1)]
    customers += [("c", "kim3@m.test", None, None, 1)]
    matches_df = find_fuzzy_duplicates(
        space, create_small_df(spark, customers, IDENTITY_SCHEMA), 50
    )
    assert_rows(matches_df.select("id", "duplicate_of"), [("c", "a"), ("c", "b")])


def test_exact_match_on_any_email_variant_excludes_fuzzy_match(spark, space):
    variants = ["k im@m.test", "ki m@m.test", "kim@m.test"]
    customers = [("a", email, 20, "N", 1) for email in variants] + [
        ("b", variants[1], 20, "N", 1)
    ]
    assert find_fuzzy_duplicates(
        space, create_small_df(spark, customers, IDENTITY_SCHEMA), 50
    ).isEmpty()


def test_shop_job_finds_all_plausible_pairs_one_edit_apart(spark, medium_dir):
    reference_sql = """
        WITH seen AS (
            SELECT cust_id, lower(trim(email, ' ')) AS address,
                arg_max(TRY_CAST(age AS INT), updated_at) AS age,
                arg_max(upper(country), updated_at) AS country
            FROM bronze_customers WHERE email LIKE '%@%' GROUP BY ALL)
        SELECT a.cust_id, b.cust_id FROM seen a JOIN seen b USING (country)
        WHERE a.cust_id > b.cust_id AND abs(a.age - b.age) <= 2
            AND levenshtein(a.address, b.address) = 1
        EXCEPT SELECT a.cust_id, b.cust_id FROM seen a JOIN seen b USING (address)
    """
    expected = set(to_tuples(run_sql(reference_sql, medium_dir)))
    matches_df = match_misspelt_customers(spark, medium_dir).filter(
        "difference <> 'placeholder'"
    )
    actual = set(row_multiset(matches_df.select("cust_id", "duplicate_of")))
    assert expected and expected <= actual and len(actual) < 2 * len(expected)
