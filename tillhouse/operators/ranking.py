"""Sorting and top-N selection, with most rows pruned before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, struct


def sort_by_measure_desc(df: DataFrame, measure_col: str, label_col: str) -> DataFrame:
    """Sort by `measure_col` descending, breaking ties by `label_col` ascending, with nulls last."""
    return df.orderBy(desc_nulls_last(measure_col), asc_nulls_last(label_col))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `place`.

    For `n` up to 1,000, Spark applies the group limit within each input partition first, so a
    skewed group shuffles at most `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by `order`, breaking ties on the remaining columns.

    Nulls sort lowest and strings compare by code point. Using an aggregate makes the result
    independent of batching and duplicates, and reduces hot keys before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_df = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_row"))
    return max_df.select(*keys, "_row.*").select(*df.columns)
