from __future__ import annotations

import math

import numpy as np
import pytest

from cupel.llm.embeddings import CosineLinker
from cupel.llm.quantizer import Quantizer
from cupel.session import create_small_df
from tests.llm.support import reference_components
from tests.support import assert_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_vectors(seed: int, dim: int) -> np.ndarray:
    """Generate unit vectors in one cluster of 300 and 200 clusters of three.

    Cosine similarities within each cluster are close to the match threshold.
    """
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(201, dim)).repeat([300] + [3] * 200, axis=0)
    vectors = rng.permutation(centroids + 0.15 * rng.normal(size=centroids.shape))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("fitted_on", [5, 900])
def test_index_has_full_recall_regardless_of_training_size(fitted_on):
    vectors = generate_clustered_vectors(1, 32)
    quantizer = Quantizer.fit(vectors[:fitted_on], lists=60)
    list_ids, codes, errors = quantizer.encode(vectors)
    probes = quantizer.probes(vectors, list_ids, 0.2)
    is_candidate = np.zeros((900, 900), bool)
    for list_id in np.unique(list_ids):
        queries = np.array([list_id in lists for lists in probes])
        members = list_ids == list_id
        candidates = quantizer.candidates(
            vectors[queries], list_id, codes[members], errors[members], 0.2
        )
        is_candidate[np.ix_(queries, members)] = candidates
    similarities = vectors @ vectors.T
    assert (similarities >= 0.98)[list_ids[:, None] != list_ids].any()
    assert (is_candidate | is_candidate.T)[similarities >= 0.98].all()
    assert fitted_on < 900 or is_candidate[similarities < 0.8].mean() < 0.01


@pytest.mark.parametrize(
    ("session", "links"),
    [
        ("spark", CosineLinker()),
        ("strained", CosineLinker(list_rows=60, tile_rows=16)),
        ("strained", CosineLinker(list_rows=8, tile_rows=32)),
    ],
)
def test_neighbor_counts_and_groups_match_brute_force(
    request, space_of, session, links
):
    spark, vectors = request.getfixturevalue(session), generate_clustered_vectors(2, 20)
    vectors = np.vstack([vectors, vectors[:30], vectors[:1].repeat(70, axis=0)])
    labels = np.arange(len(vectors)) % 2
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = [
        (n, (vector * 2 ** (n % 3)).tolist(), n % 2) for n, vector in enumerate(vectors)
    ]
    groups_df = links.groups(space_of(spark), create_small_df(spark, rows, SCHEMA))
    assert_rows(
        groups_df, [(n, adjacency[n].sum() - 1, root) for n, root in components.items()]
    )


def test_invalid_vectors_are_singletons_and_null_or_duplicate_keys_are_preserved(
    spark, space
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    singletons = [(key, 0, key) for key, *_ in rows]
    rows += [
        (31, [1e300, 1e300], 1),
        *[(30, [1e-300, 1e-300], 1)] * 2,
        (None, [1.0, 1.1], 1),
    ]
    rows += [
        (40, [1.0] * 20, 1),
        (41, [2.0] * 20, 1),
        (42, [1.0] * 10 + [-1.0] * 10, 1),
    ]
    linked = [
        (31, 3, 30),
        (30, 3, 30),
        (30, 3, 30),
        (None, 3, 30),
        (40, 1, 40),
        (41, 1, 40),
    ]
    groups_df = CosineLinker().groups(space, create_small_df(spark, rows, SCHEMA))
    assert_rows(groups_df, [*singletons, *linked, (42, 0, 42)])
