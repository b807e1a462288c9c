"""Load schemaless CSV database exports into typed silver tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit

from tillhouse.operators.profiling import column_counts, aggregate_per_column
from tillhouse.operators.type_inference import infer_column_casts
from tillhouse.operators.validation import RulesByTable
from tillhouse.plans.silver import write_silver_tables
from tillhouse.runtime.frames import union_all
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.storage import formats
from tillhouse.storage.lake import Lake

_TYPE_NAMES = {"bigint": "integer", "timestamp_ntz": "timestamp", "string": "text"}


def exports_to_silver(
    lake: Lake,
    export_paths: Mapping[str, str],
    run_date: date,
    rules: RulesByTable | None = None,
) -> DataFrame:
    """Deduplicate each table's CSV export and write it to silver without changing any value.

    Column names come from the header, and types are inferred from all rows. If any table fails
    validation, no table is written. Returns each stored column's type, counts, and minimum and
    maximum values in export format.
    """

    def read_typed_export(path: str) -> DataFrame:
        reader = formats.create_reader(
            lake.spark, formats.CSV, line_end=formats.line_end(lake.spark, path)
        )
        raw_df = reader.load(path)
        return raw_df.select(infer_column_casts(raw_df))

    typed_dfs = dict(
        zip(
            export_paths,
            run_concurrently(lake.spark, read_typed_export, export_paths.values()),
            strict=True,
        )
    )
    write_silver_tables(lake, typed_dfs, run_date, rules or {})
    silver_dfs = {table: lake.silver.read(table, run_date) for table in typed_dfs}
    ranges_df = union_all(
        aggregate_per_column(table, df, _value_range_aggregates)
        for table, df in silver_dfs.items()
    )
    count_dfs = run_concurrently(
        lake.spark, lambda table: column_counts(table, silver_dfs[table]), silver_dfs
    )
    # Join once: per-table joins would run in the same task, each reserving its own memory.
    return ranges_df.join(union_all(count_dfs), ["table_name", "column_name"]).select(
        *(
            "table_name",
            "column_name",
            "stored_type",
            "row_count",
            "null_count",
            "distinct_count",
        ),
        *("least_value", "greatest_value"),
    )


def _value_range_aggregates(value: Column, kind: str) -> dict[str, Column]:
    def to_export_string(bound: Column) -> Column:
        return (
            left(bound.cast("string"), lit(1))
            if kind == "boolean"
            else bound.cast("string")
        )

    type_name = (
        "integer"
        if kind.endswith(",0)")
        else _TYPE_NAMES.get(kind, kind.partition("(")[0])
    )
    return {
        "stored_type": lit(type_name),
        "least_value": to_export_string(F.min(value)),
        "greatest_value": to_export_string(F.max(value)),
    }
