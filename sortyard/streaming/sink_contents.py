"""Read the four sinks of the folder and topic routing job into a common schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.operators.parsing import parse_messages
from sortyard.operators.routing import with_country
from sortyard.schema import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SCHEMA,
    ENVELOPE_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
)
from sortyard.sinks.folders import Folder


def read_sinks(spark: SparkSession, sinks: Mapping[str, Folder]) -> DataFrame:
    """Return one row per stored record: ``sink``, the customer columns and, for alerts, ``payload``.

    The message position columns are null unless they were written to the sink.
    """
    sink_dfs = [
        _read_sink(spark, name, sink).select(
            F.lit(name).alias("sink"),
            *MESSAGE_POSITION_COLUMNS,
            *CUSTOMER_COLUMNS,
            "payload",
        )
        for name, sink in sinks.items()
    ]
    return reduce(DataFrame.union, sink_dfs)


def _read_sink(spark: SparkSession, name: str, sink: Folder) -> DataFrame:
    if name == "alerts_folder":
        envelopes_df = sink.read(spark, f"{POSITION_SCHEMA}, {ENVELOPE_SCHEMA}")
        return envelopes_df.withColumnRenamed("value", "payload")
    if name == "alerts_topic":
        return with_country(parse_messages(sink.read(spark, MESSAGE_SCHEMA)))
    if name == "usa_topic":
        customers_df = parse_messages(
            sink.read(spark, MESSAGE_SCHEMA), CUSTOMER_COLUMNS
        )
    else:
        customers_df = sink.read(spark, f"{POSITION_SCHEMA}, {CUSTOMER_SCHEMA}")
    return customers_df.withColumn("payload", F.lit(None).cast("binary"))
