from __future__ import annotations

import numpy as np
import pytest

from cupel.llm.boosting import Booster, Calibration, sample_labelled_texts
from cupel.session import create_small_df
from tests.llm.support import documents
from tests.support import assert_rows, row_multiset


def test_booster_learns_feature_interaction():
    features = np.random.default_rng(1).random((3_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = Booster().fit(features[:2_000], labels[:2_000], [0, 0, 0])
    assert np.mean((model.margins(features[2_000:]) > 0) == labels[2_000:]) > 0.97


def test_vectorized_scoring_matches_tree_traversal():
    features = np.random.default_rng(2).random((300, 4))
    model = Booster(trees=8).fit(features, features.sum(axis=1) > 2, [0, 1, 0, 1])

    def get_leaf_value(row: np.ndarray, tree: int) -> float:
        node = 0
        while np.isfinite(model.threshold[tree, node]):
            node = (
                2 * node
                + 1
                + (row[model.feature[tree, node]] > model.threshold[tree, node])
            )
        return model.value[tree, node]

    expected = [
        model.prior + sum(get_leaf_value(row, tree) for tree in range(8))
        for row in features
    ]
    assert model.margins(features) == pytest.approx(expected)


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    features = np.random.default_rng(3).random((2_000, 2))
    labels = (
        np.sin(12 * features[:, 0]) + direction * features[:, 0] + features[:, 1] > 0.5
    )
    grid = np.stack(np.meshgrid(*[np.linspace(0, 1, 60)] * 2), axis=-1).reshape(-1, 2)

    def compute_slopes(constraints: list[int]) -> np.ndarray:
        margins = Booster(depth=4).fit(features, labels, constraints).margins(grid)
        return direction * np.diff(margins.reshape(60, 60), axis=1)

    constrained = compute_slopes([direction, 0])
    assert (
        constrained.min() >= -1e-9
        and constrained.max() > 0 > compute_slopes([0, 0]).min()
    )


def test_calibration_matches_isotonic_max_min_formula():
    rng = np.random.default_rng(4)
    margins = rng.integers(0, 25, 200).astype(float)
    labels = rng.random(200) < margins / 25
    levels = np.unique(margins)

    def mean_label(low: float, high: float) -> float:
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(
            min(mean_label(low, high) for high in levels[levels >= x])
            for low in levels[levels <= x]
        )
        for x in levels
    ]
    assert Calibration.fit(margins, labels)(levels) == pytest.approx(expected)


def test_sample_is_bounded_deterministic_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    docs_df = documents(spark, list("abcdef"))
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (5, 0),
    ]
    labels_df = create_small_df(spark, label_rows, "doc_id bigint, mark int")

    def sample(source_df, limit: int):
        return sample_labelled_texts(
            docs_df, source_df, "doc_id", "text", "mark", limit
        )

    assert_rows(sample(labels_df, 10), [("a", 1), ("e", 0), ("f", 0)])
    sampled_rows = row_multiset(sample(labels_df, 2))
    assert sampled_rows.total() == 2 and sampled_rows == row_multiset(
        sample(labels_df.repartition(3), 2)
    )
