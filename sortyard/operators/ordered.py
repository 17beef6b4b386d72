"""Running aggregates and run detection (gaps and islands) over ordered groups of any size.

A window function processes a whole group in one task. To avoid skew, large groups are split into
blocks of consecutive rows and windowed per block. Only one summary row per block is needed to
combine results across blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sortyard.operators.skew import estimate_salt_buckets
from sortyard.operators.staging import stage
from sortyard.settings import MAX_ROWS_PER_GROUP

# An aggregate function (F.sum, F.min or F.max) and its input expression.
AggregateSpec = tuple[Callable[[Column | str], Column], Column]

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order`` within each group.

    ``whole`` holds the groups that fit in one task. ``cut`` holds the groups split into blocks,
    with a block number that is non-decreasing in the sort order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    cut: DataFrame | None

    @classmethod
    def by_position(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Split groups at fixed intervals of the first order column, a counter such as an offset."""
        block_id = F.floor(F.col(order[0]) / MAX_ROWS_PER_GROUP.of(df.sparkSession))
        return cls(keys, order, None, df.withColumn(_BLOCK_COLUMN, block_id))

    @classmethod
    def by_size(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition only the large groups, giving even blocks even if order values are skewed."""
        staged = stage(df)
        may_be_skewed = staged.n_rows > MAX_ROWS_PER_GROUP.of(df.sparkSession)
        n_buckets = estimate_salt_buckets(staged.rows, keys) if may_be_skewed else None
        if n_buckets is None:
            return cls(keys, order, staged.rows, None)
        partitioned_df = staged.rows.where(n_buckets > 1).repartitionByRange(
            *keys, *order
        )
        # Range bounds are sampled, so materialize the block numbers before using them.
        split_df = stage(
            partitioned_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        ).rows
        return cls(keys, order, staged.rows.where(n_buckets == 1), split_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return _union_by_name(self.whole, self.cut and self.cut.drop(_BLOCK_COLUMN))

    def with_preceding(self, **aggregates: AggregateSpec) -> "OrderedGroups":
        """Add each aggregate over the group's preceding rows; null for the first row."""
        return self._with_folds(aggregates, F.asc)

    def with_following(self, **aggregates: AggregateSpec) -> "OrderedGroups":
        """Add each aggregate over the group's following rows; null for the last row."""
        return self._with_folds(aggregates, F.desc)

    def runs(self, label_col: str, sums: Sequence[str] = ()) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same ``label_col`` value.

        The result has the keys, ``run_no`` (1-based), the label, ``n_rows``, the totals of ``sums``,
        and three structs of the order columns: ``first`` and ``last`` for the run's first and last
        rows, and ``next`` for the row after it. Keys and labels must not be null.
        """
        unsplit_runs_df = self.whole and self._runs_within(
            self.whole, self.keys, label_col, sums
        )
        if self.cut is None:
            return unsplit_runs_df
        block_runs_df = stage(
            self._runs_within(self.cut, [*self.keys, _BLOCK_COLUMN], label_col, sums)
        ).rows
        return _union_by_name(
            unsplit_runs_df, self._join_across_blocks(block_runs_df, label_col, sums)
        )

    def _with_folds(
        self,
        aggregates: Mapping[str, AggregateSpec],
        direction: Callable[[str], Column],
    ) -> "OrderedGroups":
        values = {name: value for name, (_, value) in aggregates.items()}
        order = [direction(name) for name in self.order]

        def aggregate_over(df: DataFrame, window: WindowSpec) -> DataFrame:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return df.withColumns(
                {
                    name: agg_fn(name).over(preceding_window)
                    for name, (agg_fn, _) in aggregates.items()
                }
            )

        def aggregate_blocks(df: DataFrame) -> DataFrame:
            totals_df = df.groupBy(*self.keys, _BLOCK_COLUMN).agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            # Prepend one carry-in row to each block, holding the aggregate of all preceding blocks.
            carry_df = aggregate_over(
                totals_df,
                Window.partitionBy(*self.keys).orderBy(direction(_BLOCK_COLUMN)),
            )
            combined_df = df.withColumn("_own", F.lit(True)).unionByName(
                carry_df.withColumn("_own", F.lit(False)), allowMissingColumns=True
            )
            block_window = Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(
                "_own", *order
            )
            return aggregate_over(combined_df, block_window).where("_own").drop("_own")

        group_window = Window.partitionBy(*self.keys).orderBy(*order)
        return replace(
            self,
            whole=self.whole
            and aggregate_over(self.whole.withColumns(values), group_window),
            cut=self.cut and aggregate_blocks(self.cut.withColumns(values)),
        )

    def _runs_within(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        label_col: str,
        sums: Sequence[str],
    ) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        starts_run = ~F.lag(label_col).over(window).eqNullSafe(F.col(label_col))
        position = F.struct(*self.order)
        return (
            df.withColumn("_starts_run", starts_run.cast("int"))
            .withColumn("run_no", F.sum("_starts_run").over(running_window))
            .groupBy(*group_cols, "run_no", label_col)
            .agg(
                F.count("*").alias("n_rows"),
                *(F.sum(name).alias(name) for name in sums),
                F.min(position).alias("first"),
                F.max(position).alias("last"),
            )
            .withColumn(
                "next",
                F.lead("first").over(Window.partitionBy(*group_cols).orderBy("run_no")),
            )
        )

    def _join_across_blocks(
        self, block_runs_df: DataFrame, label_col: str, sums: Sequence[str]
    ) -> DataFrame:
        blocks_df = block_runs_df.groupBy(*self.keys, _BLOCK_COLUMN).agg(
            F.max("run_no").alias("n_runs"),
            F.min_by(label_col, "run_no").alias("opening"),
            F.max_by(label_col, "run_no").alias("closing"),
            F.min("first").alias("first"),
        )
        window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        continues_run = (
            F.lag("closing").over(window).eqNullSafe(F.col("opening")).cast("int")
        )
        block_offsets_df = blocks_df.withColumn(
            "n_new", F.col("n_runs") - continues_run
        ).select(
            *self.keys,
            _BLOCK_COLUMN,
            (F.sum("n_new").over(window) - F.col("n_runs")).alias("_shift"),
            F.lead("first").over(window).alias("_next_block"),
        )
        return (
            block_runs_df.join(block_offsets_df, [*self.keys, _BLOCK_COLUMN])
            .groupBy(
                *self.keys,
                (F.col("run_no") + F.col("_shift")).alias("run_no"),
                label_col,
            )
            .agg(
                *(F.sum(name).alias(name) for name in ("n_rows", *sums)),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max_by(F.coalesce("next", "_next_block"), _BLOCK_COLUMN).alias(
                    "next"
                ),
            )
        )


def _union_by_name(*dfs: DataFrame | None) -> DataFrame:
    return reduce(DataFrame.unionByName, [df for df in dfs if df is not None])
