"""Gradient-boosted trees and isotonic calibration, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from cupel.functions.columns import column

MAX_EXAMPLES = 20_000
_EXTRA_SAMPLE_KEYS = 100


def sample_labelled_texts(
    docs: DataFrame,
    labels_df: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    max_examples: int,
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` keys, sampled by key hash.

    Null keys, labels other than 0 and 1, and keys with conflicting labels are excluded. The label
    sample is small enough to broadcast, which avoids shuffling the text.
    """
    normalized_df = labels_df.select(
        column(key_col).alias("key"), column(label_col).try_cast("int").alias("label")
    )
    valid_df = normalized_df.filter("key IS NOT NULL AND label IN (0, 1)")
    # Sample the lowest key hashes. Prefilter to about twice the sample size before aggregating.
    fraction = (2 * max_examples + _EXTRA_SAMPLE_KEYS) / max(valid_df.count(), 1)
    sampled_df = (
        valid_df.filter(xxhash64("key") <= 2.0**64 * (fraction - 0.5))
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    texts_df = docs.select(column(key_col).alias("key"), column(text_col).alias("text"))
    return texts_df.join(broadcast(sampled_df), "key").select("text", "label")


def collect_examples(
    examples_df: DataFrame, n_features: int, max_examples: int
) -> tuple[np.ndarray, ...]:
    """Collect the ``features`` matrix, then one array per other column, in deterministic row order."""
    table = (
        examples_df.orderBy(xxhash64(*examples_df.columns))
        .limit(max_examples)
        .toArrow()
    )
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return features, *(
        values.to_numpy() for values in table.drop_columns("features").columns
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays, with one row per tree.

    The children of node ``n`` are ``2n + 1`` and ``2n + 2``. A node that does not split has an
    infinite threshold and propagates its value to its left child, so every path has length ``depth``.
    """

    depth: int
    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of label 1. Each tree level is vectorized across rows and trees."""
        rows = np.arange(len(features))[:, None]
        trees = np.arange(len(self.value))
        nodes = np.zeros((len(features), len(trees)), np.intp)
        for _ in range(self.depth):
            goes_right = (
                features[rows, self.feature[trees, nodes]]
                > self.threshold[trees, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return self.prior + self.value[trees, nodes].sum(axis=1)


@dataclass(frozen=True)
class Booster:
    """Histogram-based gradient boosting trainer that uses Newton steps on the logistic loss."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    penalty: float = 1.0
    min_gain: float = 0.5
    bins: int = 128

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        monotone_constraints: Sequence[int],
    ) -> Forest:
        """Fit a forest to binary (0/1) labels. With no training rows, every margin is 0.

        ``monotone_constraints`` has one entry per feature: 1 makes the margin non-decreasing in
        that feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
        """
        shape = (self.trees, 2 ** (self.depth + 1) - 1)
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        forest = Forest(
            self.depth,
            prior,
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
        )
        if len(labels):
            builder = _TreeBuilder(
                self, forest, features, np.array(monotone_constraints)
            )
            for tree in range(self.trees):
                builder.add_tree(tree, labels)
        return forest


class _TreeBuilder:
    """Populates a forest's node arrays one tree at a time."""

    def __init__(
        self,
        booster: Booster,
        forest: Forest,
        features: np.ndarray,
        monotone_constraints,
    ):
        self._booster = booster
        self._forest = forest
        self._directions = monotone_constraints
        # Quantile bin edges cover dense regions; uniform edges cover the gaps between them.
        quantiles = np.linspace(0, 1, booster.bins // 2, endpoint=False)
        uniform_edges = features.min(axis=0) + quantiles[:, None] * np.ptp(
            features, axis=0
        )
        self._edges = np.sort(
            np.vstack([np.quantile(features, quantiles, axis=0), uniform_edges]).T
        )
        self._slots = self._edges.shape[1] + 1
        binned = np.column_stack(list(map(np.searchsorted, self._edges, features.T)))
        self._cells = binned + self._slots * np.arange(features.shape[1])
        self._margins = np.full(len(features), forest.prior)

    def add_tree(self, tree: int, labels: np.ndarray) -> None:
        forest = self._forest
        learning_rate = self._booster.learning_rate
        probabilities = sigmoid(self._margins)
        grad_stats = np.array(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        stack = [(0, np.arange(len(labels)), (-np.inf, np.inf))]
        while stack:
            node, rows, bounds = stack.pop()
            forest.value[tree, node] = (
                learning_rate * self._step(grad_stats[:, rows].sum(axis=1), bounds)[0]
            )
            split = node < 2**forest.depth - 1 and self._best_split(
                rows, grad_stats[:, rows], bounds
            )
            if not split:
                self._margins[rows] += forest.value[tree, node]
                while (child := 2 * node + 1) < forest.value.shape[1]:
                    forest.value[tree, child], node = forest.value[tree, node], child
                continue
            feature, edge, midpoint = split
            forest.feature[tree, node] = feature
            forest.threshold[tree, node] = self._edges[feature, edge]
            # Bound the children of a constrained split so that later splits preserve monotonicity.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            bounds_by_constraint = {
                0: (bounds, bounds),
                1: (lower, upper),
                -1: (upper, lower),
            }
            left_bounds, right_bounds = bounds_by_constraint[self._directions[feature]]
            goes_right = self._cells[rows, feature] > feature * self._slots + edge
            stack += [
                (2 * node + 1, rows[~goes_right], left_bounds),
                (2 * node + 2, rows[goes_right], right_bounds),
            ]

    def _step(self, sums: np.ndarray, bounds: tuple[float, float]):
        """Return the optimal bounded leaf value and its gain from summed residuals and Hessians."""
        hessian = sums[1] + self._booster.penalty
        value = np.clip(sums[0] / hessian, *bounds)
        return value, value * (2 * sums[0] - hessian * value)

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, bounds: tuple[float, float]
    ):
        n_features = len(self._directions)
        bin_ids = self._cells[rows].ravel()
        histograms = [
            np.bincount(bin_ids, stat.repeat(n_features), n_features * self._slots)
            for stat in grad_stats
        ]
        cumulative = np.reshape(histograms, (2, n_features, self._slots)).cumsum(axis=2)
        total = cumulative[:, :, -1:]
        left = cumulative[:, :, :-1]
        (left_value, left_gain), (right_value, right_gain) = (
            self._step(s, bounds) for s in (left, total - left)
        )
        gains = left_gain + right_gain - self._step(total, bounds)[1]
        gains[self._directions[:, None] * (right_value - left_value) < 0] = 0
        feature = gains.max(axis=1).argmax()
        if gains[feature].max() <= self._booster.min_gain:
            return None
        # Bin edges within a gap in the data have equal gain. Pick the middle one to maximize the
        # distance to the samples on both sides.
        tied_edges = np.flatnonzero(gains[feature] == gains[feature].max())
        edge = tied_edges[len(tied_edges) // 2]
        return (
            feature,
            edge,
            (left_value[feature, edge] + right_value[feature, edge]) / 2,
        )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from margins to observed positive rates."""

    margins: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit an isotonic regression using pool adjacent violators. With no rows, every rate is 0."""
        if not len(labels):
            return cls(np.zeros(1), np.zeros(1))
        unique_margins, group_ids, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for max_margin, positives, count in zip(
            unique_margins, np.bincount(group_ids, labels), counts
        ):
            min_margin = max_margin
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_margin, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_margin, max_margin, positives, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), (pool_stats[:, 2] / pool_stats[:, 3]).repeat(2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        """Return calibrated rates: constant within a pool and linearly interpolated between pools."""
        return np.interp(margins, self.margins, self.rates).clip(0, 1)
