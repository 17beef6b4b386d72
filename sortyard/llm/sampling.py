"""Size-limited stratified sampling of labelled texts for training classifiers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortyard.llm.batches import run_on_executor
from sortyard.llm.columns import document_id, uniform, sanitized_text

# Maximum fraction of the sample's byte limit that a single text may use.
_MAX_TEXT_FRACTION = 1 / 16

_SORT_COLUMNS = ("turn", "label", "doc_id")


@dataclass(frozen=True)
class SampleLimits:
    """Limits a sample to ``max_rows`` untruncated texts and ``max_bytes`` in total."""

    max_rows: int = 8_000
    max_bytes: int = 1 << 25


@dataclass(frozen=True)
class LabelledTexts:
    """Text ``i`` has label ``labels[classes[i]]``; ``label_rows`` counts each label before sampling."""

    texts: pa.Array
    classes: np.ndarray
    labels: list
    label_rows: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Sample weights: the fraction of all labelled rows that each text represents."""
        class_weights = (
            self.label_rows / np.bincount(self.classes) / self.label_rows.sum()
        )
        return class_weights[self.classes]


def fit_on_sample(
    fit_fn: Callable[[LabelledTexts], object],
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
) -> dict:
    """Run ``fit_fn`` on a sample of ``docs`` in a single task and return the fitted model's fields.

    ``labels`` has ``doc_id`` and ``label`` columns. Sampling is class-balanced: a rare label is
    drawn as often as a common one until it is exhausted. The draw is deterministic given the ids.
    Rows with a null id or label are dropped, and an id counts once per distinct label.
    """
    labels = labels.select(document_id(), "label").dropna().distinct()
    label_counts_df = labels.groupBy("label").agg(F.count("*").alias("label_rows"))
    label_counts_df = label_counts_df.orderBy(F.desc("label_rows"), "label").limit(
        limits.max_rows
    )
    sampled_ids_df = (
        labels.join(F.broadcast(label_counts_df), "label")
        .withColumn("turn", uniform("doc_id") * F.col("label_rows"))
        .where(F.col("turn") < 2 * limits.max_rows)
        .orderBy(*_SORT_COLUMNS)
        .limit(limits.max_rows)
    )
    n_bytes = F.octet_length("text")
    sample_df = (
        docs.select(document_id(), sanitized_text().alias("text"))
        .join(F.broadcast(sampled_ids_df), "doc_id")
        .groupBy(*_SORT_COLUMNS, "label_rows")
        .agg(F.max("text").alias("text"))
        .where(n_bytes <= limits.max_bytes * _MAX_TEXT_FRACTION)
        .withColumn("bytes_so_far", F.sum(n_bytes).over(Window.orderBy(*_SORT_COLUMNS)))
        .where(F.col("bytes_so_far") <= limits.max_bytes)
    )
    return run_on_executor(
        sample_df, lambda table: vars(fit_fn(_to_labelled_texts(table)))
    )


def _to_labelled_texts(sample: pa.Table) -> LabelledTexts:
    """Convert the sample, which the running-total window has already sorted deterministically."""
    labels, first_idx, classes = np.unique(
        sample["label"], return_index=True, return_inverse=True
    )
    label_rows = sample["label_rows"].to_numpy()[first_idx]
    return LabelledTexts(
        sample["text"].combine_chunks(), classes, labels.tolist(), label_rows
    )
