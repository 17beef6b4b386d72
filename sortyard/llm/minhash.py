"""Shingle sets, MinHash signatures, and a sequential Bayesian similarity test.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search", 2012, in the variant that prunes by the posterior and verifies exactly.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sortyard.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    run_start_mask,
    mix64,
    concat_ranges,
    segment_sums,
)
from sortyard.llm.words import Words

SIGNATURE_DTYPE = np.dtype("<u2")
_N_HASHES = 192
_BATCH_HASHES = 32

# Shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
_PERMUTATIONS = mix64(np.arange(1, _N_HASHES + 1)).astype(np.uint32) | 1
_BAND_WEIGHTS = mix64(_PERMUTATIONS) | 1


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text and their segment bounds.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words yields one
    shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    offsets = lengths_to_bounds(words.counts + shingle_words)
    padded_hashes = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)])
    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[bounds[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_bounds(
        segment_sums(is_first, bounds, np.int64)
    )


def compute_shingle_lists(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the sets from :func:`compute_shingle_sets` as Arrow lists of signed integers."""
    shingles, bounds = compute_shingle_sets(texts, shingle_words)
    return pa.ListArray.from_arrays(bounds, shingles.view(np.int64))


def compute_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a 128-bit fingerprint of each set, used to detect identical sets."""
    return np.stack(
        [segment_sums(shingles, bounds), segment_sums(mix64(shingles), bounds)], axis=1
    )


def compute_signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each set's MinHash signature: the low 16 bits of its minimum hash per permutation."""
    non_empty = np.flatnonzero(np.diff(bounds))
    starts = bounds[non_empty]
    high_bits = (shingles >> 32).astype(np.uint32)
    signatures = np.zeros((len(bounds) - 1, _N_HASHES), SIGNATURE_DTYPE)
    for column, multiplier in enumerate(_PERMUTATIONS):
        signatures[non_empty, column] = np.minimum.reduceat(
            high_bits * multiplier, starts
        )
    return signatures


@dataclass(frozen=True)
class SimilarityTest:
    """Three-stage test of whether two sets reach the Jaccard similarity ``threshold``.

    The signatures must match on at least one full LSH band, then have at least ``least_matches[i]``
    equal hashes after batch ``i``. Remaining pairs are verified exactly on the full sets.
    """

    threshold: Fraction
    band_hashes: int
    least_matches: tuple[int, ...]

    @classmethod
    def of(cls, threshold: float, miss_probability: float) -> "SimilarityTest":
        """Build the strictest test whose false negative rate is within ``miss_probability``.

        The error budget is split equally between LSH banding and batch pruning.
        """
        if not (0 < threshold <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "threshold must lie in (0, 1] and miss_probability in (0, 1)"
            )
        error_budget = miss_probability / 2
        band_widths = [
            width
            for width in range(1, _N_HASHES + 1)
            if (1 - threshold**width) ** (_N_HASHES // width) <= error_budget
        ]
        if not band_widths:
            raise ValueError(f"{_N_HASHES} hashes are too few for so low a threshold")
        hash_counts = range(_BATCH_HASHES, _N_HASHES + 1, _BATCH_HASHES)
        min_matches = (
            _min_required_matches(n, threshold, error_budget / len(hash_counts))
            for n in hash_counts
        )
        return cls(
            Fraction(threshold).limit_denominator(10**6),
            max(band_widths),
            tuple(min_matches),
        )

    @property
    def n_bands(self) -> int:
        """The number of LSH bands per signature."""
        return _N_HASHES // self.band_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a hash key for each band of each signature."""
        bands = signatures[:, : self.n_bands * self.band_hashes].reshape(
            len(signatures), self.n_bands, -1
        )
        return bands @ _BAND_WEIGHTS[: self.band_hashes]

    def survivors(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs ``(a, b)`` of row indices into ``signatures`` that no batch prunes."""
        matches = np.zeros(len(a), np.int64)
        for batch_index, min_matches in enumerate(self.least_matches):
            batch = signatures[
                :, batch_index * _BATCH_HASHES : (batch_index + 1) * _BATCH_HASHES
            ]
            matches += (batch[a] == batch[b]).sum(axis=1)
            passed = matches >= min_matches
            a = a[passed]
            b = b[passed]
            matches = matches[passed]
        return a, b

    def confirms[Counts](self, intersection: Counts, union: Counts) -> Counts:
        """Check whether ``intersection / union`` reaches the threshold, for arrays or columns."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def _min_required_matches(n: int, threshold: float, error_budget: float) -> int:
    """Return the fewest matches in ``n`` hashes with P(similarity >= threshold) >= error_budget.

    Under a uniform prior, m matches give the posterior Beta(m + 1, n - m + 1). Its mass above the
    threshold equals the probability of at most m successes in n + 1 trials at the threshold.
    """
    posterior_tails = accumulate(
        math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        for m in range(n)
    )
    return sum(tail < error_budget for tail in posterior_tails)
