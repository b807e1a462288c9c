"""Approximate aggregates from mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
    to_date,
    unix_date,
)

from tillhouse.functions.amounts import line_amount, sum_money
from tillhouse.functions.dates import month_start, week_start
from tillhouse.functions.nulls import all_not_null
from tillhouse.runtime.scratch import resolve_storage_root
from tillhouse.sources.tables import Source, read_order_facts, read_table
from tillhouse.storage.keyed_table import KeyedTable

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Top-k sketch size; keeps the count error below 1/2,000 of the total row count.
TRACKED_VALUES = 6_000

# Sketches of the input partitions are merged in this many groups before the final merge.
MERGE_GROUPS = 256


def approx_clients_per_product(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct clients per product and month."""
    lines = read_table(spark, source, "orders")
    return (
        lines.where(all_not_null("product_id", "client_id", "ordered_at"))
        .groupBy("product_id", month_start("ordered_at").alias("order_month"))
        .agg(hll_sketch_estimate(hll_sketch_agg("client_id", HLL_BITS)))
        .toDF("product_id", "order_month", "client_estimate")
    )


class DailyClientSketches:
    """Persisted HyperLogLog sketches of client ids, one per store and day.

    Updates are sketch unions, so they are idempotent and late-arriving lines can be added any time.
    """

    def __init__(self, spark: SparkSession, root: str):
        keys = ["order_date", "store_id"]
        self.table = KeyedTable(spark, f"{root}/summaries/daily_clients", keys)

    def add(self, lines: DataFrame) -> None:
        sketches = (
            lines.where(all_not_null("store_id", "client_id", "ordered_at"))
            .groupBy(to_date("ordered_at").alias("order_date"), "store_id")
            .agg(hll_sketch_agg("client_id", HLL_BITS).alias("clients"))
        )
        merged_sketch = hll_union_agg("clients").alias("clients")
        self.table.merge(
            sketches, lambda df: df.groupBy(*self.table.keys).agg(merged_sketch)
        )

    def active_clients(self, days: int) -> DataFrame:
        """Estimate distinct clients per store and day over a trailing window of `days` days."""
        store_window = Window.partitionBy("store_id").orderBy(unix_date("order_date"))
        rolling_sketch = hll_union_agg("clients").over(
            store_window.rangeBetween(1 - days, 0)
        )
        estimate = hll_sketch_estimate(rolling_sketch).alias("active_estimate")
        return self.table.read().select("store_id", "order_date", estimate)


def approx_rolling_active_clients(
    spark: SparkSession, source: Source, days: int = 28, root: str | None = None
) -> DataFrame:
    """Merge the source's orders into the daily sketches and estimate rolling active clients."""
    sketches = DailyClientSketches(spark, resolve_storage_root(spark, root))
    sketches.add(read_table(spark, source, "orders"))
    return sketches.active_clients(days)


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the weekly p50, p90 and p99 order values, without interpolating between orders."""
    orders = (
        read_order_facts(
            spark, source, "order_id", "ordered_at", "quantity", "unit_price"
        )
        .groupBy("order_id")
        .agg(
            F.min("ordered_at").alias("ordered_at"),
            sum_money(line_amount()).alias("value"),
        )
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("value", list(levels.values()), QUANTILE_ACCURACY)
    return orders.groupBy(week_start("ordered_at").alias("week_start")).agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(levels)),
    )


def approx_heavy_keys(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = ("client_id", "product_id", "store_id"),
) -> DataFrame:
    """Find heavy hitters (values in about 1% or more of the raw order lines) in a single scan.

    The threshold is 0.75% of the rows, so that sketch error cannot exclude a value at 1%.
    """
    unpivoted = read_table(spark, source, "orders").unpivot(
        [], list(columns), "column_name", "value"
    )
    partial_sketches = unpivoted.groupBy(
        "column_name", spark_partition_id() % MERGE_GROUPS
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES})").alias("sketch"),
    )
    # At most 133 values can reach the threshold.
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_VALUES}), 150)"
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), top_k.alias("top")
    )
    return (
        merged.select(
            "column_name", "rows", inline("top").alias("key_value", "row_estimate")
        )
        .where(
            col("key_value").isNotNull() & (col("row_estimate") >= col("rows") * 0.0075)
        )
        .drop("rows")
    )
