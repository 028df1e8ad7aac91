"""Running sums and lags over ordered groups that may be too large for a single task.

A window sends all rows of a key to one task. To avoid that, a hot key's rows are split into blocks that are
contiguous in sort order. Each block is windowed independently, a second window over one summary row per block
computes the carry-over from preceding blocks, and the result is joined back. Other keys use a regular window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from basketry.functions.numbers import coalesce_zero
from basketry.storage.scratch import materialize

_BLOCK_BITS = 14


def number_block(number: Column | str) -> Column:
    """Map distinct integers to block ids, with at most 2^14 rows per block and 2^18 blocks for the 32-bit range."""
    return shiftright(number, _BLOCK_BITS)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window functions, partitioned by `keys` and sorted by `order`.

    `order` must be unique and non-null within a group, and `block` must be non-decreasing in that order. `hot`
    identifies the groups to split into blocks, by all or some of the key columns.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column
    hot: DataFrame | None

    def running_sum(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the cumulative sum of `value`, including the current row."""
        df, window = self._in_blocks(df)
        summed = df.withColumn(
            output_col,
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        if self.hot is None:
            return summed
        preceding_sum = F.sum("_summary").over(
            self._across_blocks().rowsBetween(Window.unboundedPreceding, -1)
        )
        joined = self._inherit(summed, df, F.sum(value), preceding_sum)
        return joined.withColumn(
            output_col, col(output_col) + coalesce_zero("_inherited")
        ).drop("_inherited")

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's `value`, or null for a group's first row. Values must not be null."""
        df, window = self._in_blocks(df)
        lagged = df.withColumn(output_col, lag(value).over(window))
        if self.hot is None:
            return lagged
        last_value = max_by(value, struct(*self.order))
        joined = self._inherit(
            lagged, df, last_value, lag("_summary").over(self._across_blocks())
        )
        return joined.withColumn(output_col, coalesce(output_col, "_inherited")).drop(
            "_inherited"
        )

    def _in_blocks(self, df: DataFrame) -> tuple[DataFrame, WindowSpec]:
        if self.hot is None:
            return df, Window.partitionBy(*self.keys).orderBy(*self.order)
        flagged = df.join(
            self.hot.withColumn("_hot", lit(True)), self.hot.columns, "left"
        )
        with_block_ids = flagged.withColumn(
            "_block", when(col("_hot"), self.block)
        ).drop("_hot")
        return materialize(with_block_ids, "blocks"), Window.partitionBy(
            *self.keys, "_block"
        ).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")

    def _inherit(
        self, windowed: DataFrame, df: DataFrame, summary: Column, carry_over: Column
    ) -> DataFrame:
        block_keys = [*self.keys, "_block"]
        block_summaries = (
            df.filter(col("_block").isNotNull())
            .groupBy(*block_keys)
            .agg(summary.alias("_summary"))
        )
        return windowed.join(
            block_summaries.select(*block_keys, carry_over.alias("_inherited")),
            block_keys,
            "left",
        ).drop("_block")
