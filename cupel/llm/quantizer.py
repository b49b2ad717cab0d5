"""An inverted file index with product-quantised residuals (IVF-PQ) for radius search.

The index follows Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search"
(2011). Both stages prune with distance bounds that hold for any point, so the quality of the fit
affects performance but never the results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 8
_CODEBOOK_SIZE = 256
_POINTS_PER_CENTROID = 32
_K_MEANS_ITERATIONS = 6
_DISTANCES_PER_BLOCK = 1 << 21
# Slack added to every bound, well above any floating-point rounding error.
_TOLERANCE = 1e-4


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centres.T)
    distances += (centres**2).sum(axis=1)
    distances += (points**2).sum(axis=1)[:, None]
    return distances


def _split_blocks(points: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        points, len(points) * len(centres) // _DISTANCES_PER_BLOCK + 1
    )


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = _split_blocks(points, centres)
    return np.concatenate(
        [_squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm. The points must already be shuffled."""
    points = points[: k * _POINTS_PER_CENTROID]
    centres = points[:k].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / sizes.clip(1), centres)
    return centres


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, points.shape[1] // SUBSPACE_WIDTH, axis=1)


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantizer: one centroid per inverted list and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantizer:
        """Fit to a shuffled sample whose dimension is a multiple of ``SUBSPACE_WIDTH``."""
        centres = _k_means(sample, lists)
        codebook_sample = sample[: _CODEBOOK_SIZE * _POINTS_PER_CENTROID]
        residuals = (
            codebook_sample - centres[_nearest_centroids(codebook_sample, centres)]
        )
        return cls(
            centres,
            np.array(
                [
                    _k_means(subvectors, _CODEBOOK_SIZE)
                    for subvectors in _split_subspaces(residuals)
                ]
            ),
        )

    @staticmethod
    def points_needed(lists: int) -> int:
        """Return the maximum number of sample points that ``fit`` uses."""
        return max(lists, _CODEBOOK_SIZE) * _POINTS_PER_CENTROID

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.centres.shape[1]

    def shelves(self, lists_per_shard: int) -> np.ndarray:
        """Assign each inverted list to a shard, co-locating nearby lists that are probed together."""
        shard_centres = _k_means(
            self.centres, math.ceil(len(self.centres) / lists_per_shard)
        )
        return _nearest_centroids(self.centres, shard_centres)

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's list ID, PQ codes (one byte per subspace) and reconstruction error."""
        list_ids = _nearest_centroids(points, self.centres)
        residuals = points - self.centres[list_ids]
        codes = list(
            map(_nearest_centroids, _split_subspaces(residuals), self.codebooks)
        )
        reconstructed = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        errors = np.linalg.norm(residuals - reconstructed, axis=1)
        return list_ids, np.column_stack(codes).astype(np.uint8), errors

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> list[np.ndarray]:
        """Return the inverted lists to probe for each point.

        For any pair within ``radius``, at least one point probes the other's list. Points in
        different lists lie on opposite sides of the hyperplane halfway between their centroids, so
        one of the pair must be within half the radius of that hyperplane.
        """
        probe_lists = []
        for rows in _split_blocks(np.arange(len(points)), self.centres):
            distances = _squared_distances(points[rows], self.centres)
            excess = distances - np.take_along_axis(
                distances, list_ids[rows, None], axis=1
            )
            centre_distances = np.sqrt(
                _squared_distances(self.centres[list_ids[rows]], self.centres).clip(0)
            )
            probe_lists += map(
                np.flatnonzero, excess <= radius * centre_distances + _TOLERANCE
            )
        return probe_lists

    def candidates(
        self,
        points: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of the (query point, encoded list member) pairs that may be within ``radius``.

        The asymmetric distance to a member is computed by summing lookup table entries. It exceeds
        the true distance by at most that member's reconstruction error.
        """
        estimates = np.zeros((len(codes), len(points)), np.float32)
        subspaces = _split_subspaces(points - self.centres[list_id])
        for subvectors, codebook, code in zip(subspaces, self.codebooks, codes.T):
            estimates += _squared_distances(codebook, subvectors).astype(np.float32)[
                code
            ]
        return estimates.T <= (radius + errors) ** 2 + _TOLERANCE
