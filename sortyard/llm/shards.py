"""Range-partition encoded documents by id into shards with roughly equal token counts.

Spark's range partitioning balances row counts rather than sizes and resamples its boundaries on
every run. These boundaries depend only on the documents, so output is the same on any cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.llm.columns import uniform
from sortyard.operators.staging import Measured

SHARD_TOKENS = 1 << 23

# Approximate cap, beyond which shards grow instead. Tasks stream their shard, so any size is safe.
MAX_SHARDS = 100_000

_SAMPLES_PER_SHARD = 32
_SORT_KEY_DTYPE = np.dtype([("place", "i8"), ("tie", "i4")])


def partition_into_shards(encoded: Measured, shard_tokens: int) -> DataFrame:
    """Repartition the output of :func:`encode_documents` into one sorted partition per ``shard``."""
    if shard_tokens < 1:
        raise ValueError("a shard holds at least one token")
    boundaries = _estimate_shard_boundaries(encoded, shard_tokens)

    @F.arrow_udf("int")
    def assign_shard(sort_key: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries, _build_sort_keys(sort_key, tiebreaker), side="right"
            ),
            pa.int32(),
        )

    sharded = encoded.rows.withColumn("shard", assign_shard(*_SORT_KEY_DTYPE.names))
    return sharded.repartitionById(len(boundaries) + 1, "shard").sortWithinPartitions(
        *_SORT_KEY_DTYPE.names
    )


def _estimate_shard_boundaries(encoded: Measured, shard_tokens: int) -> np.ndarray:
    """Estimate the start key of every shard after the first from a size-weighted sample."""
    n_tokens = encoded.metrics["n_tokens"] or 0
    tokens_per_sample = max(shard_tokens, n_tokens / MAX_SHARDS) / _SAMPLES_PER_SHARD
    sampled_df = encoded.rows.where(
        uniform(*_SORT_KEY_DTYPE.names) * tokens_per_sample < F.col("size")
    )
    samples = (
        sampled_df.groupBy(*_SORT_KEY_DTYPE.names)
        .agg(F.max("size").alias("size"))
        .toArrow()
    )
    samples = samples.sort_by([(name, "ascending") for name in _SORT_KEY_DTYPE.names])
    cumulative_weights = np.cumsum(
        np.maximum(samples["size"].to_numpy() / tokens_per_sample, 1)
    )
    is_shard_start = np.diff(cumulative_weights // _SAMPLES_PER_SHARD, prepend=0) > 0
    return np.unique(_build_sort_keys(samples["place"], samples["tie"])[is_shard_start])


def _build_sort_keys(sort_key: pa.Array, tiebreaker: pa.Array) -> np.ndarray:
    keys = np.empty(len(sort_key), _SORT_KEY_DTYPE)
    keys["place"], keys["tie"] = sort_key.to_numpy(), tiebreaker.to_numpy()
    return keys
