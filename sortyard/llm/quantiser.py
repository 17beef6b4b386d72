"""Inverted file index with product-quantized residuals (IVF-PQ) for unit vectors.

Follows Jégou, Douze and Schmid, "Product quantization for nearest neighbor search", 2011: a
vector is approximated by the centroid of its inverted list plus one of 256 codewords per subspace.
"""

import math
from dataclasses import dataclass

import numpy as np

_SUBSPACE_DIMENSIONS = 8
_CODEBOOK_SIZE = 256
_LLOYD_STEPS = 8
_CALIBRATION_POINTS = 2048
_DISTANCE_BATCH_SIZE = 1 << 22


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero ``vectors`` to unit length in double precision."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_euclidean(cosine: float) -> float:
    """Convert the cosine similarity of two unit vectors to their Euclidean distance."""
    return math.sqrt(2 - 2 * cosine)


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ model: list centroids, per-subspace codebooks and the number of lists to probe."""

    centres: np.ndarray
    codebooks: np.ndarray
    n_probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, threshold: float, recall: float
    ) -> "Quantiser":
        """Train on shuffled unit vectors and calibrate ``n_probes`` to reach the target ``recall``.

        Recall is measured twice on held-out vectors: on synthetic neighbors exactly at the cosine
        ``threshold``, which are the hardest to find, and on the real pairs among those vectors.
        """
        n_subspaces = math.ceil(sample.shape[1] / _SUBSPACE_DIMENSIONS)
        points = _resize_vectors(sample, n_subspaces * _SUBSPACE_DIMENSIONS)
        n_held_out = min(_CALIBRATION_POINTS, len(points) // 2)
        held_out = points[:n_held_out]
        points = points[n_held_out:]
        centroids = _prune_close_centroids(
            _k_means(points, n_lists), cosine_to_euclidean(threshold)
        )
        residuals = (
            points - centroids[_find_nearest_centroids(points, centroids, 1)[:, 0]]
        )
        codebooks = [
            _k_means(subvectors, _CODEBOOK_SIZE)
            for subvectors in np.hsplit(residuals, n_subspaces)
        ]
        left_idx, right_idx = np.nonzero(np.triu(held_out @ held_out.T >= threshold, 1))
        augmented = np.concatenate(
            [held_out, _synthesize_neighbors(held_out, threshold)]
        )
        held_out_idx = np.arange(n_held_out)
        n_probes = max(
            _estimate_n_probes(
                augmented, centroids, held_out_idx, held_out_idx + n_held_out, recall
            ),
            _estimate_n_probes(held_out, centroids, left_idx, right_idx, recall),
        )
        return cls(centroids, np.stack(codebooks), n_probes)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the index dimension. This never increases a distance."""
        return _resize_vectors(unit_vectors, self.centres.shape[1])

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each point, starting with its assigned list."""
        return _find_nearest_centroids(points, self.centres, self.n_probes)

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes and reconstruction errors of ``points`` assigned to ``list_ids``."""
        residuals = points - self.centres[list_ids]
        subvectors = np.hsplit(residuals, len(self.codebooks))
        codes = np.hstack(
            [
                _find_nearest_centroids(*pair, 1)
                for pair in zip(subvectors, self.codebooks)
            ]
        )
        decoded = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            residuals.shape
        )
        return codes.astype(np.uint8), np.linalg.norm(residuals - decoded, axis=1)

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Look up squared distances from a list's ``codes`` (rows) to exact ``queries`` (columns)."""
        query_residuals = np.hsplit(
            queries - self.centres[list_id], len(self.codebooks)
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvectors, subspace_codes in zip(
            self.codebooks, query_residuals, codes.T
        ):
            distances += _squared_distances(codebook, subvectors)[subspace_codes]
        return distances


def _resize_vectors(vectors: np.ndarray, n_dimensions: int) -> np.ndarray:
    resized = np.zeros((len(vectors), n_dimensions), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :n_dimensions]
    return resized


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += (left**2).sum(axis=1, keepdims=True)
    distances += (right**2).sum(axis=1)
    return distances


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    nearest = []
    for batch in np.array_split(
        points, 1 + len(points) * len(centroids) // _DISTANCE_BATCH_SIZE
    ):
        distances = _squared_distances(batch, centroids)
        order = (
            distances.argmin(axis=1, keepdims=True)
            if n == 1
            else distances.argsort(axis=1)
        )
        nearest.append(order[:, :n].astype(np.int32))
    return np.concatenate(nearest)


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _find_nearest_centroids(points, centroids, 1)[:, 0]
        totals = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(totals, assignments, points)
        np.divide(totals, counts[:, None], out=centroids, where=counts[:, None] > 0)
    return centroids


def _prune_close_centroids(centroids: np.ndarray, min_distance: float) -> np.ndarray:
    """Drop centroids within ``min_distance`` of another; they would split near-duplicate groups."""
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= (
                np.linalg.norm(centroids[i + 1 :] - centroid, axis=1) > min_distance
            )
    return centroids[keep_mask]


def _synthesize_neighbors(points: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each point toward another until its similarity to the original equals ``cosine``."""
    others = np.roll(points, 1, axis=0)
    orthogonal = others - (others * points).sum(axis=1, keepdims=True) * points
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def _estimate_n_probes(
    points: np.ndarray,
    centroids: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    recall: float,
) -> int:
    """Return the fewest probes that reach ``recall`` on the given pairs, searching from either side."""
    if not len(left_idx):
        return 1
    probe_order = _find_nearest_centroids(points, centroids, len(centroids))
    probe_rank = probe_order.argsort(axis=1)
    list_ids = probe_order[:, 0]
    first_hit_rank = np.minimum(
        probe_rank[left_idx, list_ids[right_idx]],
        probe_rank[right_idx, list_ids[left_idx]],
    )
    return int(np.quantile(first_hit_rank, recall, method="higher")) + 1
