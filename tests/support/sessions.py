"""Local Spark sessions tuned for small inputs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sortyard.settings import (
    BROADCAST_THRESHOLD_BYTES,
    MAX_ROWS_PER_GROUP,
    MAX_EDGES_PER_TASK,
)

# Thresholds low enough that a few hundred rows hit the code paths for data too large for one task.
LARGE_SCALE_CONFIG = {
    BROADCAST_THRESHOLD_BYTES.key: "0",
    MAX_ROWS_PER_GROUP.key: "12",
    MAX_EDGES_PER_TASK.key: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_MAX_WORKERS = 8


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session in a time zone far from UTC to expose session time zone bugs."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Planning and compilation dominate runtime on small inputs; these settings reduce both.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.ui.explainMode", "simple")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def new_session_with_config(
    spark: SparkSession, config: Mapping[str, str]
) -> SparkSession:
    """Create an isolated session from ``spark`` with ``config`` applied."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def run_concurrently[T](
    func: Callable[[str], T], names: Iterable[str]
) -> dict[str, Future[T]]:
    """Call ``func`` for each name in a thread pool. Each future holds a result or an exception."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        return {name: pool.submit(func, name) for name in names}


def selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameters of selected tests that use the requesting fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(test.callspec.params["name"] for test in tests))
