"""Joins and aggregations that stay balanced under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.operators.staging import Measured, stage
from sortyard.settings import BROADCAST_THRESHOLD_BYTES, MAX_ROWS_PER_GROUP

# Keys ranked beyond this limit each hold under 0.1% of the rows and are not salted.
_MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_GROUP = 100

# A stream cannot be sampled in advance, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 32


def estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt bucket count, or None if there are no hot keys.

    Key sizes are estimated from a sample. The estimates affect only partitioning, never results.
    """
    max_group_rows = MAX_ROWS_PER_GROUP.of(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_GROUP / max_group_rows)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        rows.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .agg((F.count("*") / (fraction * max_group_rows)).alias("pieces"))
        .where("pieces > 1")
        .orderBy(F.desc("pieces"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    map_entries = ", ".join(
        f"{row.key_hash}L, {math.ceil(row.pieces)}" for row in hot_keys
    )
    is_hot = key_hash.isin([row.key_hash for row in hot_keys])
    return F.when(is_hot, F.expr(f"map({map_entries})")[key_hash]).otherwise(1)


def is_broadcastable(lookup: Measured) -> bool:
    """Return whether the measured size of ``lookup`` is within the broadcast threshold."""
    return lookup.n_bytes <= BROADCAST_THRESHOLD_BYTES.of(lookup.rows.sparkSession)


def broadcast_if_small(lookup: Measured) -> DataFrame:
    """Add a broadcast hint if ``lookup`` is small enough. Use only for joins without key skew."""
    return F.broadcast(lookup.rows) if is_broadcastable(lookup) else lookup.rows


def materialize_if_shuffled(joined_df: DataFrame, lookup: Measured) -> DataFrame:
    """Materialize ``joined_df`` if joining ``lookup`` needs a shuffle, so reuse does not repeat it."""
    return joined_df if is_broadcastable(lookup) else stage(joined_df).rows


def lookup_join(
    rows: DataFrame,
    lookup: Measured,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` (batch or streaming, possibly skewed) to a ``lookup`` with few rows per key.

    Broadcasts a small lookup table to avoid a shuffle; otherwise falls back to :func:`salted_join`.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup.rows), list(on), how)
    return salted_join(rows, lookup.rows, on, how, keys_from)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys in ``rows`` across several tasks.

    The salt is a hash of the whole row, so partitioning is deterministic across task retries;
    ``rows`` should include a unique identifier. Hot keys are detected by sampling ``rows``. If that
    is expensive to compute, pass a materialized table with the same keys as ``keys_from``.
    """
    keys_df = rows if keys_from is None else keys_from
    n_buckets = (
        F.lit(_STREAM_SALT_BUCKETS)
        if keys_df.isStreaming
        else estimate_salt_buckets(keys_df, on)
    )
    if n_buckets is None:
        return rows.join(lookup_df, list(on), how)
    salt = F.when(n_buckets > 1, F.pmod(F.hash(*rows.columns), n_buckets)).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Hash-partition distinct ``rows`` across all shuffle partitions before compute-heavy work."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, *rows.columns)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    last_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_last")
    )
    return last_df.select(*keys, "_last.*").select(*rows.columns)
