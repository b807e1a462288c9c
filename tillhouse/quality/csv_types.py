"""Report the column types that would be inferred from CSV snapshots without their schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.type_inference import (
    TYPE_PATTERNS,
    ZERO_PADDED_PATTERN,
    infer_types,
)
from tillhouse.runtime.frames import union_all
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import resolve_storage_root
from tillhouse.sources.tables import LARGE_EXPORTS, Source, read_table_all_columns
from tillhouse.storage import formats


def infer_csv_types(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Infer column types for CSV files with a header but no schema, given a path per table name."""

    def infer_table_types(table: str) -> DataFrame:
        return infer_types(
            table, formats.create_reader(spark, formats.CSV).load(paths[table])
        )

    return union_all(run_concurrently(spark, infer_table_types, paths))


def csv_type_inference(
    spark: SparkSession, source: Source, tables: Sequence[str] = LARGE_EXPORTS
) -> DataFrame:
    """Export tables as CSV and report the types inferred when they are read without a schema."""
    export_root = resolve_storage_root(spark)
    paths = {table: f"{export_root}/{table}" for table in tables}

    def export_table(table: str) -> None:
        formats.create_writer(
            read_table_all_columns(spark, source, table), formats.CSV
        ).save(paths[table])

    run_concurrently(spark, export_table, tables)
    return infer_csv_types(spark, paths)


# Timestamp columns per table. The SQL below must format them to match the CSV files.
_TIME_COLUMNS = {
    "order_lines": ("ordered_at", "recorded_at"),
    "shoppers": ("updated_at",),
    "products": ("updated_at",),
    "stores": (),
}

CSV_TYPE_INFERENCE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
           CASE WHEN bool_and(regexp_full_match(text, '{TYPE_PATTERNS["integer"]}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(text, '{TYPE_PATTERNS["number"]}')) THEN 'number'
                WHEN bool_and(regexp_full_match(text, '{TYPE_PATTERNS["timestamp"]}')) THEN 'timestamp'
                ELSE 'text' END AS inferred_type,
           count(text) AS value_count,
           count(*) FILTER (regexp_full_match(text, '{ZERO_PADDED_PATTERN}')) AS zero_padded
    FROM (
        SELECT column_name,
               CASE WHEN column_name IN {list(timestamp_columns)}
                    THEN strftime(TRY_CAST(value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
                    ELSE nullif(value, '') END AS text
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    )
    GROUP BY column_name
    """ for table, timestamp_columns in _TIME_COLUMNS.items())
