"""Exact top-k search for integer inner products within score ranges, with angle-based pruning.

If two vectors are at angles ``a`` and ``b`` to a reference direction, the angle between them lies between ``a - b``
and ``a + b``. The cosines of those limits, scaled by both norms and rounded outwards, bound the inner product. Pairs
whose bounds overlap no active score range are pruned without computing their inner product.
"""

from typing import NamedTuple

import numpy as np

from skerry.llm.batches import run_bounds

# Tolerance added to each end of a cosine interval. It far exceeds the rounding error of an angle, even near zero.
COSINE_SLACK = 1e-4
# Integer inner products below this magnitude are also exact in floating point, which is much faster.
MAX_EXACT_FLOAT = 2**52
# Once this fraction of anchor-row pairs survives pruning, a single dense matrix product scores them faster.
DENSE_FRACTION = 1 / 16
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
KMEANS_ITERATIONS = 8


class Points(NamedTuple):
    """Integer vectors with their ids, labels and norms, and their angles to each reference direction."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Points":
        return Points(*(values[indices] for values in self))


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def fit_references(sample: np.ndarray, max_references: int) -> np.ndarray:
    """Fit up to ``max_references`` unit vectors using spherical k-means with farthest-point initialization.

    Search results do not depend on the reference directions, but well-fitted ones give tighter bounds.
    """
    unit_vectors, norms = _normalize_vectors(sample)
    unit_vectors = (
        unit_vectors[norms > 0] if norms.any() else np.eye(1, sample.shape[1])
    )
    seed_indices = [0]
    max_similarity = unit_vectors @ unit_vectors[0]
    while len(seed_indices) < min(max_references, len(unit_vectors)):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    references = unit_vectors[seed_indices]
    for _ in range(KMEANS_ITERATIONS):
        assignments = (unit_vectors @ references.T).argmax(axis=1) == np.arange(
            len(references)
        )[:, None]
        centroids, sum_norms = _normalize_vectors(assignments @ unit_vectors)
        references = np.where(sum_norms[:, None] > 0, centroids, references)
    return references


def norms_and_angles(
    vectors: np.ndarray, references: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angles to the references. Zero vectors are orthogonal to every reference."""
    unit_vectors, norms = _normalize_vectors(vectors)
    return norms, np.arccos(np.clip(unit_vectors @ references.T, -1, 1))


def tile_bounds(anchors: Points, tile: Points) -> tuple[np.ndarray, np.ndarray]:
    """Bound each anchor's score against any row of a tile, using the tile's range of angles to all references."""
    tile_min = tile.angles.min(axis=0)
    tile_max = tile.angles.max(axis=0)
    min_angle = (
        np.maximum(tile_min - anchors.angles, anchors.angles - tile_max)
        .max(axis=1)
        .clip(0)
    )
    max_angle = (
        np.minimum(anchors.angles + tile_max, 2 * np.pi - anchors.angles - tile_min)
        .min(axis=1)
        .clip(max=np.pi)
    )
    norm_products = np.outer(anchors.norms, [tile.norms.min(), tile.norms.max()])
    lower = (norm_products * (np.cos(max_angle) - COSINE_SLACK)[:, None]).min(
        axis=1, keepdims=True
    )
    upper = (norm_products * (np.cos(min_angle) + COSINE_SLACK)[:, None]).max(
        axis=1, keepdims=True
    )
    return np.floor(lower), np.ceil(upper)


def pair_bounds(
    anchors: Points, tile: Points, reference_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bound the score of each anchor-row pair, using their angles to a single reference.

    Uses the identity ``cos(a +/- b) = cos(a) * cos(b) -/+ sin(a) * sin(b)``.
    """

    def compute_factors(points: Points) -> np.ndarray:
        angles = points.angles[:, reference_idx]
        return points.norms * np.stack(
            [np.cos(angles), np.sin(angles), np.full_like(angles, COSINE_SLACK**0.5)]
        )

    anchor_factors = compute_factors(anchors).T
    tile_factors = compute_factors(tile)
    return np.floor(anchor_factors * [1, -1, -1] @ tile_factors), np.ceil(
        anchor_factors @ tile_factors
    )


class ScoreRangeSearch:
    """Track the top ``k`` rows seen so far for each anchor and score range, breaking ties by smaller id.

    ``low`` and ``high`` are inclusive bounds, with one row per anchor and one column per range. A candidate must have a
    different id from the anchor, and the same or a different label depending on ``same_label``. Once a range holds
    ``k`` results, its lower bound is raised to the lowest score among them.
    """

    def __init__(
        self,
        anchors: Points,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        same_label: bool,
    ):
        self._anchors = anchors
        self._low = low.copy()
        self._high = high
        self._same_label = same_label
        self._scores = np.full((low.size, k), LOWEST)
        self._ids = np.zeros((low.size, k), np.int64)
        self.scored_pairs = 0

    def _overlap(
        self, anchor_idx: np.ndarray | slice, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        low = self._low[anchor_idx]
        high = self._high[anchor_idx]
        ranges = zip(
            np.where(low <= high, low, np.inf).T, high.T.astype(float), strict=True
        )
        return np.logical_or.reduce(
            [
                (upper >= start[:, None]) & (lower <= end[:, None])
                for start, end in ranges
            ]
        )

    def _score(
        self, active_idx: np.ndarray, tile: Points, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor index, row id and exact score of each pair in ``mask``; out-of-range pairs may be omitted."""
        vectors = self._anchors.vectors[active_idx]
        if (
            mask.mean() < DENSE_FRACTION
            or self._anchors.norms[active_idx].max() * tile.norms.max()
            >= MAX_EXACT_FLOAT
        ):
            anchor_idx, row_idx = np.nonzero(mask)
            self.scored_pairs += len(row_idx)
            scores = np.einsum(
                "ij,ij->i", vectors[anchor_idx], tile.vectors[row_idx], dtype=np.int64
            )
            return active_idx[anchor_idx], tile.ids[row_idx], scores
        self.scored_pairs += mask.size
        scores = (vectors.astype(float) @ tile.vectors.T.astype(float)).astype(np.int64)
        low = self._low[active_idx].min(axis=1, keepdims=True)
        high = self._high[active_idx].max(axis=1, keepdims=True)
        anchor_idx, row_idx = np.nonzero(mask & (scores >= low) & (scores <= high))
        return active_idx[anchor_idx], tile.ids[row_idx], scores[anchor_idx, row_idx]

    def _keep_best(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        pair_idx, range_idx = np.nonzero(
            (scores[:, None] >= self._low[anchor_idx])
            & (scores[:, None] <= self._high[anchor_idx])
        )
        flat_idx = anchor_idx[pair_idx] * self._low.shape[1] + range_idx
        k = self._ids.shape[1]
        updated = np.unique(flat_idx)
        flat_idx = np.append(flat_idx, np.repeat(updated, k))
        ids = np.append(ids[pair_idx], self._ids[updated])
        scores = np.append(scores[pair_idx], self._scores[updated])
        order = np.lexsort((ids, ~scores, flat_idx))
        top_k = order[run_bounds(flat_idx[order])[: len(updated), None] + np.arange(k)]
        self._ids[updated], self._scores[updated] = ids[top_k], scores[top_k]
        self._low.flat[updated] = np.maximum(
            self._low.flat[updated], self._scores[updated, -1]
        )

    def offer(self, tile: Points, reference_idx: int) -> None:
        """Update the top-k results with a tile of candidates. Bounds are tight if they lie close to the reference."""
        active_idx = np.flatnonzero(
            self._overlap(slice(None), *tile_bounds(self._anchors, tile))
        )
        anchors = self._anchors.take(active_idx)
        mask = self._overlap(active_idx, *pair_bounds(anchors, tile, reference_idx))
        mask &= ((anchors.labels[:, None] == tile.labels) == self._same_label) & (
            anchors.ids[:, None] != tile.ids
        )
        anchor_mask = mask.any(axis=1)
        row_mask = mask.any(axis=0)
        if row_mask.any():
            self._keep_best(
                *self._score(
                    active_idx[anchor_mask],
                    tile.take(row_mask),
                    mask[anchor_mask][:, row_mask],
                )
            )

    def found(self) -> dict[str, np.ndarray]:
        """Return the ``anchor_id``, ``window`` (1-based range number), ``vec_id`` and ``score`` of each result."""
        flat_idx, ranks = np.nonzero(self._scores > LOWEST)
        anchor_idx, range_idx = np.divmod(flat_idx, self._low.shape[1])
        return {
            "anchor_id": self._anchors.ids[anchor_idx],
            "window": range_idx + 1,
            "vec_id": self._ids[flat_idx, ranks],
            "score": self._scores[flat_idx, ranks],
        }
