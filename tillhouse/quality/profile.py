"""Exact column statistics, as a basis for choosing validation rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, trim

from tillhouse.operators.profiling import column_counts, aggregate_per_column
from tillhouse.runtime.frames import union_all
from tillhouse.sources.tables import LARGE_EXPORTS, Source, read_table_all_columns


def source_profile(
    spark: SparkSession, source: Source, tables: Sequence[str] = LARGE_EXPORTS
) -> DataFrame:
    """Profile every raw column: duplicate rows, null, distinct and blank counts, and max length."""
    return union_all(
        _profile_table(table, read_table_all_columns(spark, source, table))
        for table in tables
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    distinct_row_count = df.distinct().agg(count("*")).scalar()
    string_stats = aggregate_per_column(table, df, _blank_and_length_aggregates)
    return string_stats.join(
        column_counts(table, df), ["table_name", "column_name"]
    ).select(
        "table_name",
        "column_name",
        "row_count",
        (col("row_count") - distinct_row_count).alias("repeated_rows"),
        "null_count",
        "distinct_count",
        "blank_count",
        "max_length",
    )


def _blank_and_length_aggregates(value: Column, kind: str) -> dict[str, Column]:
    if kind == "string":
        blank_count = count_if(trim(value) == "")
        max_length = F.max(length(value))
    else:
        blank_count = lit(None).cast("bigint")
        max_length = lit(None).cast("int")
    return {"blank_count": blank_count, "max_length": max_length}


SOURCE_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS row_count,
           count(*) - (SELECT count(DISTINCT t) FROM {table} t) AS repeated_rows,
           count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
           CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
           CASE WHEN is_text THEN max(length(value))::INT END AS max_length
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    JOIN (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE {table}))
         USING (column_name)
    GROUP BY column_name, is_text
    """ for table in LARGE_EXPORTS)
