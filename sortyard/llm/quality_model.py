"""Text quality grading using ordinal regression on hashed word features.

All grades share one weight vector, and ordered thresholds map the score to a grade:
``P(grade >= k) = sigmoid(score - threshold[k])``. This is the cumulative logit model of McCullagh,
"Regression models for ordinal data", 1980.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    from_binary,
    mix64,
    segment_ids,
    segment_sums,
)
from sortyard.llm.batches import iter_slices_by_size, with_derived_columns
from sortyard.llm.sampling import LabelledTexts, SampleLimits, fit_on_sample
from sortyard.llm.words import Words

JUNK, TOXIC, CLEAN = 0, 1, 2

_FEATURE_BITS = 20
_MAX_SHAPE_LENGTH = 12

# Word shapes map lowercase letters and non-ASCII bytes to "a", uppercase to "A" and digits to "0".
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[0x80:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")

_MIN_DOC_FREQUENCY = 3
_STEPS = 200
_LEARNING_RATE = 1.5
_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.05
_DAMPING = 1e-5
_L1_PENALTY = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: sorted ``grades``, the thresholds between them, and a weight per feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def grade(
        self, docs: DataFrame, least_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Score each row's text and add ``expected_grade``, ``tail_probability`` and ``kept``.

        The tail probability is ``P(grade >= least_grade)``, and a row is kept if it is at least
        ``min_probability``. A text that is null or has no words gets a null expected grade and a
        tail probability of 0, and is not kept. A model fitted on no ratings returns null for both
        values and keeps every text that has words.
        """
        schema = "expected_grade double, tail_probability double, kept boolean"
        return with_derived_columns(
            docs, partial(self._predict, least_grade, min_probability), schema
        )

    def _predict(
        self, least_grade: float, min_probability: float, texts: pa.Array
    ) -> dict:
        features, values, n_features = _extract_features(texts)
        has_words = n_features > 0
        if not len(self.grades):
            nulls = pa.nulls(len(texts))
            return {
                "expected_grade": nulls,
                "tail_probability": nulls,
                "kept": has_words,
            }
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        tail_probs = _tail_probabilities(
            segment_sums(weights[features] * values, lengths_to_bounds(n_features)),
            self.thresholds,
        )
        pass_prob = tail_probs[:, np.searchsorted(self.grades, least_grade)] * has_words
        return {
            "expected_grade": pa.array(
                -np.diff(tail_probs) @ self.grades, mask=~has_words
            ),
            "tail_probability": pass_prob,
            "kept": has_words & (pass_prob >= min_probability),
        }


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Derive grades from the binary ``quality`` and ``toxic`` labels, or null if undetermined."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 1), TOXIC)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit on a sample, capped by ``limits``, of the ``docs`` that have a ``grade`` in ``ratings``.

    Grades are numeric, but only their order affects the fit. Ratings with a null value or no
    matching document are dropped. A document with conflicting ratings counts once per grade.
    """
    labels = ratings.select("doc_id", F.col("grade").alias("label"))
    return QualityModel(**fit_on_sample(_fit, docs, labels, limits))


def _fit(sample: LabelledTexts) -> QualityModel:
    grades = np.array(sample.labels, float)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, int), np.empty(0))
    common_features, columns, values, bounds = _select_common_features(sample.texts)
    likelihood = _OrdinalLikelihood(
        columns, values, bounds, sample.classes, sample.weights
    )
    weights, thresholds = likelihood.maximise(len(common_features), len(grades))
    nonzero = np.flatnonzero(weights)
    return QualityModel(grades, thresholds, common_features[nonzero], weights[nonzero])


def _select_common_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return features meeting ``_MIN_DOC_FREQUENCY`` and their CSR columns, values and bounds."""
    chunks = [
        _extract_features(texts[text_slice])
        for text_slice in iter_slices_by_size(texts)
    ]
    doc_frequency = sum(
        np.bincount(features, minlength=1 << _FEATURE_BITS) for features, *_ in chunks
    )
    is_common = doc_frequency >= _MIN_DOC_FREQUENCY
    feature_to_column = np.cumsum(is_common, dtype=np.int32) - 1
    for i, (features, values, n_features) in enumerate(chunks):
        mask = is_common[features]
        chunks[i] = (
            feature_to_column[features[mask]],
            values[mask],
            segment_sums(mask, lengths_to_bounds(n_features), int),
        )
    columns, values, row_lengths = map(np.concatenate, zip(*chunks))
    return np.flatnonzero(is_common), columns, values, lengths_to_bounds(row_lengths)


@dataclass(frozen=True)
class _OrdinalLikelihood:
    """Likelihood over a CSR feature matrix (one row per text), class indices and sample weights."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    def maximise(self, n_columns: int, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
        """Fit the weights and thresholds using Adam with L1 soft-thresholding.

        The L1 penalty keeps the few predictive words from being outweighed by the many that are
        spuriously correlated with a grade in the sample.
        """
        penalty = np.zeros(n_columns + n_grades - 1)
        penalty[:n_columns] = _L1_PENALTY / len(self.classes)
        parameters, velocity, variance = np.zeros((3, len(penalty)))
        weights, thresholds = np.split(parameters, [n_columns])
        thresholds += np.arange(n_grades - 1)
        for step, learning_rate in enumerate(
            np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False), 1
        ):
            gradient = self._gradient(weights, thresholds)
            velocity += (1 - _MOMENTUM) * (gradient - velocity)
            variance += max(1 / step, _VARIANCE_DECAY) * (gradient**2 - variance)
            step_size = learning_rate / (np.sqrt(variance) + _DAMPING)
            parameters += step_size * velocity
            parameters -= parameters.clip(-step_size * penalty, step_size * penalty)
            thresholds.sort()
        return weights, thresholds

    def _gradient(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the mean log-likelihood gradient with respect to the weights, then thresholds."""
        scores = segment_sums(
            weights.astype(np.float32)[self.columns] * self.values, self.bounds
        )
        tail_probs = _tail_probabilities(scores, thresholds)
        rows = np.arange(len(scores))
        p_at_least = tail_probs[rows, self.classes]
        p_above = tail_probs[rows, self.classes + 1]
        scale = self.shares / np.maximum(p_at_least - p_above, 1e-12)
        n_cutpoints = len(thresholds) + 2
        cutpoint_grad = np.bincount(
            self.classes + 1, scale * p_above * (1 - p_above), n_cutpoints
        )
        cutpoint_grad -= np.bincount(
            self.classes, scale * p_at_least * (1 - p_at_least), n_cutpoints
        )
        score_grad = np.repeat(
            self.shares * (1 - p_at_least - p_above), np.diff(self.bounds)
        )
        weight_grad = np.bincount(self.columns, score_grad * self.values, len(weights))
        return np.concatenate([weight_grad, cutpoint_grad[1:-1]])


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each score and grade ``k``, plus a final column of zeros."""
    return 0.5 + 0.5 * np.tanh((scores[:, None] - [-np.inf, *thresholds, np.inf]) / 2)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features, their values, and the number of features per text.

    A value is the square root of the feature's count divided by the text's word count. Each word
    yields two features: the lowercased word and its shape. The shape encodes the first and last
    byte, the length, and whether the word repeats the previous one.
    """
    words = Words.of(texts)
    text_ids = segment_ids(words.bounds)
    hashes = replace(words, data=from_binary(pc.ascii_lower(texts))[0]).hashes()
    shapes = (
        _BYTE_SHAPES[words.data[words.starts]] << 8
        | _BYTE_SHAPES[words.data[words.ends - 1]]
    )
    shapes = shapes << 8 | np.minimum(
        words.ends - words.starts, _MAX_SHAPE_LENGTH
    ).view(np.uint64)
    shapes = shapes << 1 | ~run_start_mask(hashes, text_ids)
    features = (np.stack([hashes, mix64(shapes)]) >> 64 - _FEATURE_BITS).view(np.int64)
    packed_keys, counts = np.unique(
        text_ids << _FEATURE_BITS | features, return_counts=True
    )
    text_ids = packed_keys >> _FEATURE_BITS
    return (
        (packed_keys & (1 << _FEATURE_BITS) - 1).astype(np.int32),
        np.sqrt(counts / words.counts[text_ids], dtype=np.float32),
        np.bincount(text_ids, minlength=len(texts)),
    )
