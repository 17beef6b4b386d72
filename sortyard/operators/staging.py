"""Materialise intermediate results in shared storage so that they survive executor loss."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from sortyard import storage

# Exceptions raised by a Spark action when its input is unreadable or its job fails.
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

# Per-row and per-column overhead in a join hash table, excluding string and binary data.
_ROW_OVERHEAD_BYTES = 16
_COLUMN_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class Measured:
    """A DataFrame with a measured upper bound on its size, used to choose a join strategy."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns, keeping the size statistics as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column | str) -> "Measured":
        """Filter rows, keeping the size statistics as an upper bound."""
        return replace(self, rows=self.rows.where(condition))


def stage(
    rows: DataFrame, compression: str | None = None, **metrics: Column
) -> Measured:
    """Write ``rows`` to a scratch table, collecting size statistics and ``metrics`` in one pass."""
    spark = rows.sparkSession
    path = storage.join_path(storage.create_scratch_folder(spark, "stage"), "rows")
    metric_values = observe(
        rows,
        lambda observed_df: observed_df.write.parquet(path, compression=compression),
        n_rows=F.count("*"),
        n_bytes=F.sum(_estimate_row_bytes(rows.schema)),
        **metrics,
    )
    staged_df = spark.read.schema(rows.schema).parquet(path)
    return Measured(
        staged_df,
        metric_values.pop("n_rows") or 0,
        metric_values.pop("n_bytes") or 0,
        metric_values,
    )


def observe(
    rows: DataFrame, action: Callable[[DataFrame], object], **metrics: Column
) -> dict[str, Any]:
    """Run ``action`` on ``rows`` and return the observed ``metrics`` without a second pass.

    A metric is None if it has no value, for example when Spark detects that the input is empty.
    """
    observation = Observation()
    action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    metric_values = observation.get
    return {name: metric_values.get(name) for name in metrics}


def run_and_count(rows: DataFrame, action: Callable[[DataFrame], object]) -> int:
    """Run ``action`` on ``rows`` and return the number of rows processed."""
    return observe(rows, action, n_rows=F.count("*"))["n_rows"] or 0


def write_noop(rows: DataFrame) -> None:
    """Evaluate and discard ``rows``. A stream only commits state for a fully consumed batch."""
    rows.write.format("noop").mode("append").save()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the DDL ``schema`` that the optimiser recognises as empty."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row to ``rows``, for aggregations that require at least one row."""
    null_row_df = rows.sparkSession.range(1, numPartitions=1).select()
    return rows.unionByName(null_row_df, allowMissingColumns=True)


def _estimate_row_bytes(schema: StructType) -> Column:
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _COLUMN_OVERHEAD_BYTES * len(schema)}L"]
    for column in schema:
        if isinstance(column.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{column.name}`), 0)")
        elif isinstance(column.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                f"coalesce(2 * octet_length(cast(`{column.name}` AS string)), 0)"
            )
    return F.expr(" + ".join(size_exprs))
