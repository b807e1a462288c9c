"""Running totals and lag/lead values over sequences too large for one task.

A window sends all rows of a key, or the whole table if there is no key, to a single task. This
module range-partitions the rows into evenly sized blocks instead. Windows run within each block,
and values carried across block boundaries are computed from one summary row per key and block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.runtime.scratch import materialize

NamedColumns = Mapping[str, Column]

_BLOCK_COLUMN = "_block"
_GLOBAL_KEY_COLUMN = "_whole_table"


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by `keys` and ordered ascending by `order`. Tie order is nondeterministic."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        # Range boundaries come from sampling, so materialize the blocks before they are used.
        blocks = df.repartitionByRange(*keys, *order).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
        if not keys:
            blocks = blocks.withColumn(_GLOBAL_KEY_COLUMN, lit(0))
            keys = [_GLOBAL_KEY_COLUMN]
        return cls(materialize(blocks), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN, _GLOBAL_KEY_COLUMN)

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, blocks=self.blocks.where(condition))

    def scan(
        self,
        sums: NamedColumns | None = None,
        previous: NamedColumns | None = None,
        following: NamedColumns | None = None,
    ) -> OrderedRows:
        """Add running total, lag and lead columns within each key.

        `sums` totals a value up to and including each row, `previous` gives the last non-null
        value before it, and `following` the first non-null value after it.
        """
        block_aggs, carry_exprs, output_cols = {}, {}, {}
        row_window, block_window = self._windows(asc)
        for name, expr in (sums or {}).items():
            block_aggs[name] = F.sum(expr)
            carry_exprs[name] = F.sum(name).over(block_window)
            terms = (col("_carry")[name], F.sum(expr).over(row_window), expr)
            output_cols[name] = sum(coalesce(term, lit(0)) for term in terms)
        for exprs, direction, boundary_agg in (
            (previous, asc, max_by),
            (following, desc, min_by),
        ):
            row_window, block_window = self._windows(direction)
            for name, expr in (exprs or {}).items():
                block_aggs[name] = boundary_agg(
                    expr, when(expr.isNotNull(), struct(*self.order))
                )
                carry_exprs[name] = last(name, ignorenulls=True).over(block_window)
                nearest_in_block = last(expr, ignorenulls=True).over(row_window)
                output_cols[name] = coalesce(nearest_in_block, col("_carry")[name])

        sequence_key = struct(*self.keys)
        summary_df = self.blocks.groupBy(
            sequence_key.alias("_sequence"), _BLOCK_COLUMN
        ).agg(*_alias_columns(block_aggs))
        # Only keys that span a block boundary need carry values, and each block has two
        # boundaries. This table therefore has at most two rows per block and is safe to broadcast.
        carry_df = summary_df.select(
            "_sequence",
            col(_BLOCK_COLUMN).alias("_into"),
            struct(*_alias_columns(carry_exprs)).alias("_carry"),
            count("*").over(Window.partitionBy("_sequence")).alias("_blocks"),
        ).where(col("_blocks") > 1)
        join_condition = (sequence_key == col("_sequence")) & (
            col(_BLOCK_COLUMN) == col("_into")
        )
        result_df = self.blocks.join(
            broadcast(carry_df), join_condition, "left"
        ).withColumns(output_cols)
        return replace(self, blocks=result_df.drop(*carry_df.columns))

    def _windows(self, direction) -> tuple[WindowSpec, WindowSpec]:
        """Return windows over the preceding rows within a block and over the preceding blocks."""
        row_window = Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(
            *map(direction, self.order)
        )
        block_window = Window.partitionBy("_sequence").orderBy(direction(_BLOCK_COLUMN))
        frame_bounds = (Window.unboundedPreceding, -1)
        return row_window.rowsBetween(*frame_bounds), block_window.rowsBetween(
            *frame_bounds
        )


def _alias_columns(exprs: NamedColumns) -> list[Column]:
    return [expr.alias(name) for name, expr in exprs.items()]
