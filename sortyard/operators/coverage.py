"""Count the offset ranges that cover each message, without joining messages to ranges.

Ranges may have any length and overlap arbitrarily. A sweep line over their endpoints produces
disjoint segments with coverage counts, so each message joins to exactly one segment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortyard.operators.ordered import OrderedGroups
from sortyard.operators.skew import broadcast_if_small
from sortyard.operators.staging import Measured, stage

# Segments never cross a multiple of 2 ** _BUCKET_BITS, which makes the range join an equi-join.
_BUCKET_BITS = 7


def build_coverage_segments(
    ranges_df: DataFrame, messages_df: DataFrame, **conditions: Column
) -> DataFrame:
    """Split the message offsets into segments with a constant number of covering ranges.

    ``ranges_df`` has ``partition_id``, ``from_offset`` and ``until_offset`` (exclusive).
    ``conditions`` maps each output count column to the predicate a range must meet to be counted.
    """
    endpoints_df = (
        ranges_df.where(F.col("from_offset") < F.col("until_offset"))
        .selectExpr("*", "stack(2, from_offset, 1, until_offset, -1) AS (start, step)")
        .select(
            "partition_id",
            "start",
            *(
                F.when(condition, F.col("step")).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    bucket_starts_df = messages_df.select(
        "partition_id",
        F.shiftleft(_offset_bucket("msg_offset"), _BUCKET_BITS).alias("start"),
    )
    deltas_df = (
        endpoints_df.unionByName(bucket_starts_df, allowMissingColumns=True)
        .groupBy("partition_id", "start")
        .agg(*(F.zeroifnull(F.sum(name)).alias(f"{name}_step") for name in conditions))
    )
    running_totals = OrderedGroups.by_position(
        deltas_df, ["partition_id"], ["start"]
    ).with_preceding(**{name: (F.sum, F.col(f"{name}_step")) for name in conditions})
    bucket_window = Window.partitionBy("partition_id", "bucket").orderBy("start")
    return running_totals.rows.withColumn("bucket", _offset_bucket("start")).select(
        F.col("partition_id").alias("segment_partition"),
        "bucket",
        "start",
        F.lead("start").over(bucket_window).alias("next_start"),
        *(
            (F.zeroifnull(name) + F.col(f"{name}_step")).alias(name)
            for name in conditions
        ),
    )


def join_segments(df: DataFrame, segments: Measured) -> DataFrame:
    """Join each row to its segment's counts, dropping rows outside the given ``segments``."""
    offset = F.col("msg_offset")
    join_condition = (
        (F.col("partition_id") == F.col("segment_partition"))
        & (_offset_bucket("msg_offset") == F.col("bucket"))
        & (offset >= F.col("start"))
        & (F.isnull("next_start") | (offset < F.col("next_start")))
    )
    return df.join(broadcast_if_small(segments), join_condition).drop(
        "segment_partition", "bucket", "start", "next_start"
    )


def with_range_minimums(
    segments: Measured, ranges_df: DataFrame, **values: Column
) -> DataFrame:
    """Add to each segment the minimum of each of ``values`` over the ranges that cover it.

    Unlike a count, a minimum cannot be subtracted where a range ends. Each range is therefore
    decomposed into a few aligned power-of-two blocks, and a segment looks up its block of each
    size. The segments must already be split at the endpoints of these ranges.
    """
    min_exprs = [F.min(name).alias(name) for name in values]
    blocks = stage(
        ranges_df.where("from_offset < until_offset")
        .withColumns(values)
        .withColumn(
            "bits",
            F.expr("explode(sequence(0, length(bin(until_offset - from_offset))))"),
        )
        .withColumn("first", F.expr("shiftright(from_offset - 1, bits) + 1"))
        .withColumn("last", F.expr("shiftright(until_offset, bits) - 1"))
        .where("first <= last")
        .withColumn("block", F.explode(F.array("first", "last")))
        .groupBy(F.col("partition_id").alias("segment_partition"), "bits", "block")
        .agg(*min_exprs),
        widest=F.max("bits"),
    )
    block_bits = F.sequence(F.lit(0), F.lit(blocks.metrics["widest"] or 0))
    return (
        segments.rows.withColumn("bits", F.explode(block_bits))
        .withColumn("block", F.expr("shiftright(start, bits)"))
        .join(
            broadcast_if_small(blocks), ["segment_partition", "bits", "block"], "left"
        )
        .groupBy(*segments.rows.columns)
        .agg(*min_exprs)
    )


def _offset_bucket(offset_col: str) -> Column:
    return F.shiftright(offset_col, _BUCKET_BITS)
