"""Column-level profiling statistics for a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.runtime.frames import union_all

AggregateBuilder = Callable[[Column, str], Mapping[str, Column]]

# These settings only tune partitioning; they do not affect results.
VALUES_PER_TASK = 1_000_000
SAMPLES_PER_TASK = 1_000
HOT_KEY_SAMPLE_THRESHOLD = 100


def column(name: str) -> Column:
    """Return a column reference, quoting the name so it can contain special characters."""
    return col("`{}`".format(name.replace("`", "``")))


def aggregate_per_column(
    table: str, rows: DataFrame, build_aggs: AggregateBuilder
) -> DataFrame:
    """Aggregate all columns in one scan, returning one row per `table_name` and `column_name`.

    `build_aggs` takes a column and its data type and returns aggregate expressions by alias.
    """
    column_stats = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            *(
                expr.alias(alias)
                for alias, expr in build_aggs(column(name), dtype).items()
            ),
        )
        for name, dtype in rows.dtypes
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def column_counts(table: str, rows: DataFrame) -> DataFrame:
    """Return `row_count`, `null_count` and `distinct_count` for each column of a stored table.

    Each column is scanned and aggregated separately. In a single aggregate, a task would hold the
    values of all columns at once, each in a row as wide as the table. An initial scan estimates
    each column's cardinality to choose its partition count; the returned counts are exact.
    """
    approx_counts = (
        approx_count_distinct(column(name), rsd=0.1) for name in rows.columns
    )
    row_count, *cardinalities = rows.agg(count("*"), *approx_counts).first()

    def profile_column(name: str, cardinality: int) -> DataFrame:
        num_partitions = ceil(cardinality / VALUES_PER_TASK)
        counts_df = _value_counts(
            rows.select(column(name).alias("value")), row_count, num_partitions
        )
        return counts_df.select(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(isnull("value"), col("count")))).alias("null_count"),
            count("value").alias("distinct_count"),
        )

    return union_all(map(profile_column, rows.columns, cardinalities))


def _value_counts(values: DataFrame, row_count: int, num_partitions: int) -> DataFrame:
    """Return the `count` of each `value`, aggregating across `num_partitions` partitions.

    By default, Spark sizes tasks by compressed bytes and caps their number at the session's
    shuffle partition count. Hot keys would skew a partition, but there are few of them, so they
    skip the repartition and are pre-aggregated map-side.
    """
    if num_partitions <= 1:
        return values.groupBy("value").count()
    value_hash = xxhash64("value")
    sample_df = values.sample(
        min(1.0, num_partitions * SAMPLES_PER_TASK / row_count), seed=0
    )
    hot_keys_df = (
        sample_df.groupBy(value_hash)
        .count()
        .where(col("count") > HOT_KEY_SAMPLE_THRESHOLD)
    )
    is_hot_key = value_hash.isin([hot_hash for hot_hash, _ in hot_keys_df.collect()])
    split_dfs = [
        values.where(is_hot_key),
        values.where(~is_hot_key).repartition(num_partitions, "value"),
    ]
    return union_all(df.groupBy("value").count() for df in split_dfs)
