from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cupel.llm.jobs import simhash_groups
from cupel.llm.simhash import SimHash
from cupel.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    generate_text,
    stored,
)
from tests.support import assert_rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return reference_components(fingerprints, edges)


def test_fingerprints_match_reference_implementation():
    for text in [*EDGE_CASE_TEXTS, "ÉA b c D", generate_text(1), "a " * 70_000]:
        assert SimHash().fingerprint(text or "") & ALL_BITS == reference_fingerprint(
            text
        )


@pytest.mark.parametrize(
    ("distance", "segments"), [(2, 32), (2, 8), (0, 32), (1, 4), (3, 16)]
)
def test_grid_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segments
):
    rng, fingerprints = random.Random(distance), set()
    for base in (0, ALL_BITS, rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(60):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 30, 31, 32, 61, 62, 63], rng.randrange(5)
            )
            fingerprints.add(base ^ sum(1 << bit for bit in flipped_bits))
    signed = sorted(np.array(list(fingerprints), np.uint64).view(np.int64).tolist())
    edges_df = SimHash(3, distance, segments).links(
        create_small_df(spark, zip(signed * 2), "node long")
    )
    pairs = combinations(signed, 2)
    assert_rows(
        edges_df,
        [(b, a) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= distance],
    )


def test_isolated_fingerprints_are_pruned_before_grid_traversal(spark, monkeypatch):
    rng = random.Random(1)
    original_walk = SimHash._walk
    input_counts = []

    def walk_spy(simhash, points, steps):
        input_counts.append(points.dropna().count())
        return original_walk(simhash, points, steps)

    monkeypatch.setattr(SimHash, "_walk", walk_spy)
    fingerprints = [rng.getrandbits(63) | 3 for _ in range(2_000)]
    nodes_df = create_small_df(
        spark, zip([*fingerprints, fingerprints[0] - 3, None] * 2), "node long"
    )
    assert_rows(SimHash().links(nodes_df), [(fingerprints[0], fingerprints[0] - 3)])
    assert input_counts == [2, 2]
    assert SimHash().links(nodes_df.limit(0)).isEmpty()


def test_links_isolated_pairs_for_every_one_or_two_bit_difference(spark):
    rng = random.Random(2)
    masks = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    fingerprints = [
        (fingerprint := rng.getrandbits(64), fingerprint ^ mask) for mask in masks
    ]
    pairs = np.array(fingerprints, np.uint64).view(np.int64)
    edges_df = SimHash().links(
        create_small_df(spark, zip(pairs.ravel().tolist()), "node long")
    )
    assert_rows(edges_df, [(max(pair), min(pair)) for pair in pairs.tolist()])


def test_groups_transitive_near_duplicates_and_many_exact_duplicates(either, space_of):
    words = generate_text(1, 1_500).split()
    texts = [*EDGE_CASE_TEXTS[:-2], *[generate_text(2)] * 60]
    for edit in range(40):
        words[30 * edit] = "changed"
        texts.append(" ".join(words))
    random.Random(1).shuffle(texts)
    fingerprints = {
        n: SimHash().fingerprint(text or "") & ALL_BITS for n, text in enumerate(texts)
    }
    expected = reference_groups(fingerprints)
    assert any(
        (fingerprints[n] ^ fingerprints[root]).bit_count() > 2
        for n, root in expected.items()
    )
    groups_df = SimHash().groups(space_of(either), documents(either, texts))
    assert_rows(groups_df.drop("fingerprint"), expected.items())


def test_deduplicate_keeps_one_row_per_group(spark, space):
    expected = [
        (1, "a b c d", "x"),
        (1, "other text", "x"),
        (None, "no key", "x"),
        (4, None, None),
    ]
    duplicates = [
        (2, "A  b c d", "x"),
        (None, "a b c d", "x"),
        (1, "a b c d", "y"),
        (5, "", "x"),
    ]
    docs = create_small_df(
        spark, duplicates + expected * 2, "doc_id bigint, text string, node string"
    )
    assert_rows(SimHash().deduplicate(space, docs), expected)


def test_job_matches_brute_force(spark, small_dir):
    docs = stored(small_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_groups(fingerprints).items()
    ]
    assert_rows(simhash_groups(spark, small_dir), expected)


def test_grouping_does_not_broadcast_grid(spark, space, grid_joins):
    groups_df = SimHash().groups(
        space, documents(spark, [generate_text(1), generate_text(2), generate_text(1)])
    )
    assert_rows(groups_df.drop("fingerprint"), [(0, 0), (1, 1), (2, 0)])
    assert grid_joins == ["SortMergeJoin"]
