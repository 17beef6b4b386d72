"""Resample a corpus's sources to target weights using only Spark built-in functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortyard.llm.columns import WORD, quoted_columns_except, uniform, sanitized_text
from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import Measured, stage


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.regexp_count(sanitized_text(), F.lit(WORD)).cast("bigint")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return a column that maps each ``source`` name to its weight, for :meth:`Mix.plan`."""
    weight = F.when(F.lit(False), default)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), value)
    return weight.otherwise(default)


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to sources sorted by name (code point order, nulls last)."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


@dataclass(frozen=True)
class Mix:
    """Per-source sampling plan: ``source_size``, ``target``, their ratio ``rate``, and ``seed``."""

    sources: Measured

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight: Column,
        size: Column | None = None,
        budget: float = 1.0,
        max_repeats: int = 3,
        seeds: Sequence[int] = range(16),
    ) -> "Mix":
        """Allocate ``budget`` times the total ``size`` (word count by default) across the sources.

        ``weight`` is evaluated on one row per ``source``, which includes its ``source_size``. Each
        target is capped at ``max_repeats`` times the source's size, and the excess is redistributed
        by weight to the other sources, up to their caps. A null source is treated as a separate
        source. Sources with no words, or with a null or non-positive weight, get a target of 0.

        Sampling variance can leave a source with few documents far from its target, so each source
        uses the seed in ``seeds`` that comes closest. Pass a single seed for independent draws.
        """
        if budget < 0 or max_repeats < 1 or not seeds:
            raise ValueError("a mix needs a budget of at least 0, a repeat and a seed")
        size = word_count() if size is None else F.coalesce(size, F.lit(0))
        sized_docs = docs.select(
            "source", _source_key(), _document_key(), size.alias("size")
        )
        doc_sizes = stage(sized_docs).rows
        sources = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
            .withColumn("cap", F.col("source_size") * float(max_repeats))
        )
        # Water-filling: sources reach their caps in order of cap / weight. Assuming that only the
        # preceding sources are capped gives each row a lower bound on the size per unit of weight.
        # The bound is exact for one row, so take the maximum.
        saturation_window = Window.orderBy(
            F.try_divide("cap", "weight").asc_nulls_last(), "source"
        )
        preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        global_window = Window.partitionBy()

        def remaining_total(total: Column, consumed_col: str) -> Column:
            return F.sum(total).over(global_window) - F.coalesce(
                F.sum(consumed_col).over(preceding_window), F.lit(0.0)
            )

        size_per_weight = F.try_divide(
            remaining_total(F.col("source_size") * float(budget), "cap"),
            remaining_total(F.col("weight"), "weight"),
        )
        max_size_per_weight = F.coalesce(
            F.max("per_weight").over(global_window), F.lit(0.0)
        )
        allocations = (
            sources.withColumn(
                "per_weight", F.when(F.col("weight") > 0, size_per_weight)
            )
            .withColumn("target", F.least("cap", max_size_per_weight * F.col("weight")))
            .withColumn(
                "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
            )
        )
        rates = stage(
            allocations.select(_source_key(), "source_size", "target", "rate")
        )
        return cls(stage(_with_best_seed(doc_sizes, rates, seeds)))

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add each row's ``copies`` count and its source's ``source_size`` and ``target``.

        A row gets ``floor(rate)`` copies, plus one more with probability equal to the fractional
        part. Sampling uses a null-safe hash of id and text, so it is deterministic across reruns
        and task retries, and duplicate rows get the same count. Rows whose source is not in the
        plan get 0 copies.
        """
        row = F.struct(
            *quoted_columns_except(docs, ("source_size", "target", "copies"))
        ).alias("row")
        keyed_docs = docs.select(row, _source_key(), _document_key())
        with_rates = lookup_join(keyed_docs, self.sources, ["source_key"])
        copies = F.coalesce(_sample_copy_count(F.col("seed")), F.lit(0)).alias("copies")
        return with_rates.select("row.*", "source_size", "target", copies)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs``, unchanged, by its copy count from :meth:`with_copies`."""
        packed_docs = docs.select(
            "doc_id", "text", "source", F.struct("*").alias("whole")
        )
        return self.with_copies(packed_docs).select(
            F.inline(F.array_repeat("whole", "copies"))
        )


def _with_best_seed(
    doc_sizes: DataFrame, rates: Measured, seeds: Sequence[int]
) -> DataFrame:
    """Add to ``rates`` the ``seed`` that brings each source's sample closest to its target."""

    def evaluate_seed(seed: Column) -> Column:
        abs_error = F.abs(
            F.sum(F.col("size") * _sample_copy_count(seed)) - F.col("target")
        )
        return F.struct(abs_error.alias("miss"), seed.alias("seed"))

    best = F.array_min(
        F.array(*(evaluate_seed(F.lit(seed).cast("bigint")) for seed in seeds))
    )
    with_rates = lookup_join(doc_sizes, rates, ["source_key"], "inner")
    return with_rates.groupBy(*rates.rows.columns).agg(best["seed"].alias("seed"))


def _sample_copy_count(seed: Column) -> Column:
    base_copies = F.floor("rate")
    has_extra_copy = uniform(seed, "document_key") < F.col("rate") - base_copies
    return (base_copies + has_extra_copy.cast("int")).cast("int")


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("source_key")


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("document_key")
