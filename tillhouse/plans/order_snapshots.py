"""Rebuild and summarize historical order snapshots.

The orders table is append-only, so unlike the other tables its past state can be reconstructed
from each row's `recorded_at` timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.dates import day_start
from tillhouse.runtime.frames import union_all
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import staged
from tillhouse.storage.lake import Layer


def rebuild_order_snapshots(
    silver: Layer, order_lines_df: DataFrame, dates: Sequence[date]
) -> None:
    """Overwrite each date's snapshot with the distinct order lines recorded on or before it.

    Lines with a null `recorded_at` are included in every snapshot.
    """

    def write_snapshot(deduplicated_df: DataFrame, day: date) -> None:
        recorded_at = col("recorded_at")
        in_snapshot = recorded_at.isNull() | (
            recorded_at < day_start(day + timedelta(days=1))
        )
        silver.write("orders", day, deduplicated_df.where(in_snapshot))

    if len(dates) == 1:
        write_snapshot(order_lines_df.distinct(), dates[0])
        return
    with staged(order_lines_df.distinct()) as staged_df:
        run_concurrently(
            silver.spark, lambda day: write_snapshot(staged_df, day), dates
        )


def order_snapshot_summary(silver: Layer, dates: Sequence[date]) -> DataFrame:
    """Return each snapshot's row count, total units, latest `recorded_at` and column count."""

    def summarize_snapshot(day: date) -> DataFrame:
        snapshot_df = silver.read("orders", day)
        return snapshot_df.agg(
            lit(day).alias("run_date"),
            count("*").alias("row_count"),
            sum_or_zero("quantity").alias("units"),
            F.max("recorded_at").alias("last_recorded_at"),
            lit(len(snapshot_df.columns)).alias("column_count"),
        )

    return union_all(map(summarize_snapshot, dates))
