"""Language identification using averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2017: a linear
softmax over the mean embedding of a text's n-grams, here taken from its lowercased UTF-8 bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.llm.arrays import from_binary, segment_sums
from sortyard.llm.batches import iter_slices_by_size, with_derived_columns
from sortyard.llm.sampling import LabelledTexts, SampleLimits, fit_on_sample

UNDETERMINED = "und"

_BUCKET_BITS = 16
_EMBEDDING_DIM = 16
_NGRAM_MASKS = tuple(np.uint32((1 << 8 * n_bytes) - 1) for n_bytes in (2, 3, 4))
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Non-letter ASCII characters carry little language signal, so they are mapped to spaces.
_LETTERS_ONLY = np.uint8(
    [b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)]
)

_STEPS = 1500
_TEXTS_PER_STEP = 32
_POSITIONS_PER_TEXT = 32
_LEARNING_RATE = 0.5

_HOLDOUT_STRIDE = 5
_INVERSE_TEMPERATURES = np.geomspace(0.25, 8, 16)
_HALF_SATURATION_LENGTHS = (0, 4, 16, 64, 256)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier over hashed byte n-grams.

    ``logits`` holds the product of each bucket's embedding and the weights of each language. To
    calibrate probabilities, a text's mean logits are scaled by an inverse temperature that grows
    with text length towards ``sharpness``, reaching half of it at ``half_length`` bytes.
    Predictions scoring below ``least_score`` are rejected.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    least_score: float = 0.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability as ``score``, and a ``rejected`` flag.

        Each row is classified independently, using only its full text. Text that is null or has no
        letters is labelled ``und``, scored 0 and rejected. Ties are broken by language name.
        """
        return with_derived_columns(
            docs, self._predict, "lang_pred string, score double, rejected boolean"
        )

    def _predict(self, texts: pa.Array) -> dict:
        probabilities = self._probabilities(*self._mean_logits(texts))
        predicted = np.array(self.languages)[probabilities.argmax(axis=1)]
        is_known = _has_letter(texts) & (predicted != UNDETERMINED)
        score = np.where(is_known, probabilities.max(axis=1), 0.0)
        return {
            "lang_pred": np.where(is_known, predicted, UNDETERMINED),
            "score": score,
            "rejected": ~is_known | (score < self.least_score),
        }

    def _mean_logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits averaged over all its n-grams, and its length."""
        fourgrams, bounds = _extract_byte_4grams(texts)
        totals = np.zeros((len(self.languages), len(texts)))
        for buckets in _hash_ngrams(fourgrams):
            totals += [segment_sums(row.take(buckets), bounds) for row in self.logits]
        lengths = np.diff(bounds)
        return (totals / (len(_NGRAM_MASKS) * lengths)).T, lengths

    def _probabilities(
        self, mean_logits: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        scale = self.sharpness * lengths / (lengths + self.half_length)
        return _softmax(mean_logits * scale[:, None])

    def calibrated(
        self, texts: pa.Array, classes: np.ndarray, precision: float
    ) -> "LanguageModel":
        """Return a copy calibrated on held-out texts, with a threshold that meets ``precision``."""
        outputs = zip(
            *(self._mean_logits(texts[span]) for span in iter_slices_by_size(texts))
        )
        logits_and_lengths = [np.concatenate(chunks) for chunks in outputs]

        # Smooth the targets, as in Platt scaling, to avoid overconfidence on an error-free sample.
        targets = np.eye(len(self.languages))[classes] + 1 / len(classes) / len(
            self.languages
        )

        def loss(model: LanguageModel) -> float:
            return -(
                targets * np.log(model._probabilities(*logits_and_lengths) + 1e-300)
            ).sum()

        param_grid = product(_INVERSE_TEMPERATURES, _HALF_SATURATION_LENGTHS)
        best = min(
            (replace(self, sharpness=s, half_length=h) for s, h in param_grid), key=loss
        )
        probabilities = best._probabilities(*logits_and_lengths)
        scores = probabilities.max(axis=1)
        is_correct = probabilities.argmax(axis=1) == classes
        order = np.argsort(-scores)
        meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
            1, len(order) + 1
        )
        n_accepted = len(np.trim_zeros(meets_precision, "b"))
        highest_rejected = np.append(scores[order], 0.0)[n_accepted]
        return replace(
            best, least_score=float(np.nextafter(max(highest_rejected, 0.5), 2))
        )


def fit_language_model(
    docs: DataFrame, limits: SampleLimits = SampleLimits(), precision: float = 0.995
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of a sample of ``docs`` bounded by ``limits``.

    Every fifth text of each language is held out to calibrate the scores and choose a threshold
    that achieves ``precision``. The threshold is always above 0.5. Rows with no id, no language
    or no letters are ignored. If no rows remain, the model predicts ``und`` for every text.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return LanguageModel(
        **fit_on_sample(partial(_fit, precision), docs, labels, limits)
    )


def _fit(precision: float, sample: LabelledTexts) -> LanguageModel:
    is_usable = _has_letter(sample.texts)
    if not is_usable.any():
        return LanguageModel(
            (UNDETERMINED,), np.zeros((1, 1 << _BUCKET_BITS), np.float32)
        )
    texts = sample.texts.filter(is_usable)
    label_ids, classes = np.unique(sample.classes[is_usable], return_inverse=True)
    is_holdout = np.zeros(len(texts), bool)
    for class_id in range(len(label_ids)):
        class_indices = np.flatnonzero(classes == class_id)
        is_holdout[class_indices[_HOLDOUT_STRIDE - 1 :: _HOLDOUT_STRIDE]] = True
    logits = _train_sgd(texts.filter(~is_holdout), classes[~is_holdout], len(label_ids))
    model = LanguageModel(
        tuple(sample.labels[label_id] for label_id in label_ids), logits
    )
    if not is_holdout.any():
        return model
    return model.calibrated(texts.filter(is_holdout), classes[is_holdout], precision)


def _train_sgd(texts: pa.Array, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Train with mini-batch SGD, sampling n-grams from random positions in each text."""
    rng = np.random.default_rng(0)
    fourgrams, bounds = _extract_byte_4grams(texts)
    embeddings = (
        rng.uniform(-1, 1, (1 << _BUCKET_BITS, _EMBEDDING_DIM)) / _EMBEDDING_DIM**2
    )
    weights = rng.normal(size=(_EMBEDDING_DIM, n_classes))
    # Whitespace-only n-grams must stay neutral, or they would dominate texts in an unseen script.
    whitespace_buckets = np.concatenate(
        list(_hash_ngrams(np.frombuffer(b"    ", "<u4")))
    )
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False):
        batch_indices = rng.integers(len(texts), size=(_TEXTS_PER_STEP, 1))
        shape = (_TEXTS_PER_STEP, _POSITIONS_PER_TEXT)
        positions = rng.integers(
            bounds[batch_indices], bounds[batch_indices + 1], shape
        )
        buckets = np.hstack(list(_hash_ngrams(fourgrams[positions])))
        hidden = embeddings[buckets].mean(axis=1)
        error = _softmax(hidden @ weights) - (
            classes[batch_indices] == np.arange(n_classes)
        )
        embedding_update = learning_rate * error @ weights.T / buckets.shape[1]
        weights -= learning_rate * hidden.T @ error / _TEXTS_PER_STEP
        np.subtract.at(embeddings, buckets, embedding_update[:, None])
        embeddings[whitespace_buckets] = 0
    return np.ascontiguousarray((embeddings @ weights).T, np.float32)


def _extract_byte_4grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte 4-gram at each position of the space-padded texts, and each text's bounds."""
    padding, separator = (pa.scalar(value, texts.type) for value in ("   ", ""))
    data, bounds = from_binary(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts), separator)
    )
    letters = np.concatenate([_LETTERS_ONLY[data], np.full(3, 0x20, np.uint8)])
    return np.ndarray(len(data), "<u4", letters, strides=(1,)), bounds


def _hash_ngrams(fourgrams: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash buckets of the prefixes of ``fourgrams``."""
    aligned = np.ascontiguousarray(fourgrams)
    for mask in _NGRAM_MASKS:
        yield ((aligned & mask) * _NGRAM_HASH_MULTIPLIER >> 32 - _BUCKET_BITS).astype(
            np.intp
        )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\pL"), bool)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
