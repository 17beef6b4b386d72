"""Tuning thresholds, read from the Spark session config so they can be set with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Threshold:
    """A size at which an operator switches execution strategy. Thresholds never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast if its measured size is at most this, and shuffled otherwise.
BROADCAST_THRESHOLD_BYTES = Threshold("spark.sortyard.broadcastBytes", 48 * 1024 * 1024)

# A key with more rows than this is treated as skewed and split across several tasks.
MAX_ROWS_PER_GROUP = Threshold("spark.sortyard.groupRows", 100_000)

# A graph is contracted with joins until at most this many edges remain.
MAX_EDGES_PER_TASK = Threshold("spark.sortyard.taskEdges", 500_000)

# Stacks of values replaced by active overrides, the user's original first. Shared by all threads.
_active_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_override_lock = Lock()


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the ``defaults`` that the user has not already set, and return the applied keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` like :func:`set_defaults`, and unset the applied keys on exit."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def session_override(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override ``key``, even if the user has set it, and restore it on exit.

    Concurrent threads may set the same ``value``: it stays in effect until the last one exits.
    """
    with _override_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        _active_overrides.setdefault((spark, key), []).append(previous_value)
    try:
        yield
    finally:
        with _override_lock:
            previous_value = _active_overrides[spark, key].pop()
            if not _active_overrides[spark, key]:
                del _active_overrides[spark, key]
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
