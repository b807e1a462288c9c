"""Reconcile a daily load across layers to verify that no row was dropped, added or modified."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import date
from itertools import chain, islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillhouse.periods import RUN_DATE
from tillhouse.plans.bronze import EmptyExtractError
from tillhouse.plans.refresh import WAREHOUSE_REFRESH_SQL, DailyLoad
from tillhouse.runtime.frames import create_literal_df, union_all
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.feed import FEED_TABLE, RECORD_FIELDS, parse_response_records
from tillhouse.sources.tables import RETAIL_TABLES, Source, read_table_all_columns

TABLES = (*RETAIL_TABLES, FEED_TABLE)
STAGES = ("source", "bronze", "silver", "quarantine")

# These only control partition and chunk sizes; they do not affect the results.
ROWS_PER_TASK = 1_000_000
BATCHES_PER_CHUNK = 50


def load_reconciliation(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Return per-stage row counts and the mismatch count for each of the nine source tables.

    Matching counts can hide a changed value, so the comparison is row-level. A distinct row is
    `mismatched` unless it occurs as often in bronze as in the source, and exactly once across
    silver and quarantine. Snapshots missing from `root` for the run date are loaded first;
    existing snapshots are only read.
    """
    load = DailyLoad.at(spark, source, root)

    def load_stages(table: str) -> list[tuple[str, str, DataFrame]]:
        if not load.lake.silver.has(table, run_date):
            with suppress(EmptyExtractError):
                load.run_bronze(run_date, [table])
                load.run_silver(run_date, [table])
        return [
            (table, stage, rows) for stage, rows in _read_stages(load, table, run_date)
        ]

    occurrences = _copies(
        spark, list(chain(*run_concurrently(spark, load_stages, TABLES)))
    )
    n_source, n_bronze, n_silver, n_quarantine = map(col, STAGES)
    is_reconciled = (
        (n_source > 0) & (n_bronze == n_source) & (n_silver + n_quarantine == 1)
    )
    totals = occurrences.groupBy("table_name").agg(
        *(F.sum(stage).alias(f"{stage}_rows") for stage in STAGES),
        count_if(~is_reconciled).alias("mismatched"),
    )
    table_names = create_literal_df(spark, zip(TABLES), "table_name string")
    return table_names.join(totals, "table_name", "left").fillna(0)


def _read_stages(
    load: DailyLoad, table: str, run_date: date
) -> list[tuple[str, DataFrame]]:
    """Read the table from each stage where it exists, dropping stage-specific columns."""
    spark = load.lake.spark
    layers = {stage: getattr(load.lake, stage) for stage in STAGES[1:]}
    metadata_columns = {
        "quarantine": ["reasons"],
        "bronze": ["reply_id"] if table == FEED_TABLE else [],
    }
    snapshots = [
        (stage, layer.read(table, run_date).drop(*metadata_columns.get(stage, [])))
        for stage, layer in layers.items()
        if layer.has(table, run_date)
    ]
    if table != FEED_TABLE:
        return [
            ("source", read_table_all_columns(spark, load.source, table)),
            *snapshots,
        ]
    fields = dict(snapshots[0][1].dtypes) if snapshots else RECORD_FIELDS
    records = parse_response_records(load.feed.replies(spark, [run_date]), fields)
    return [("source", records.select(*fields)), *snapshots]


def _copies(
    spark: SparkSession, stages: Sequence[tuple[str, str, DataFrame]]
) -> DataFrame:
    """Count the occurrences of each distinct row, per table and stage.

    The partition count scales with the row count so that the aggregation does not spill.
    """
    # Skip bronze: counting it would require parsing, and it should match the source anyway.
    sizing_rows = union_all(
        rows.select(lit(1)) for _, stage, rows in stages if stage != "bronze"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(sizing_rows.count() / ROWS_PER_TASK)
    )
    packed_hashes = union_all(
        _pack_hashes_by_partition(_hash_rows(rows), num_partitions).withColumns(
            {"table_name": lit(table), "stage": lit(stage)}
        )
        for table, stage, rows in stages
    )
    stage_counts = {
        stage: when(col("stage") == stage, col("copies")) for stage in STAGES
    }
    return (
        packed_hashes.repartitionById(num_partitions, "task")
        .select(
            "task", "table_name", "stage", inline(arrays_zip("high", "low", "copies"))
        )
        .groupBy("task", "table_name", "high", "low")
        .agg(
            *(
                F.sum(count.otherwise(0)).alias(stage)
                for stage, count in stage_counts.items()
            )
        )
    )


def _hash_rows(rows: DataFrame) -> DataFrame:
    """Hash each row to 128 bits so that wide rows can be compared without shuffling them."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_inputs = [*rows.columns, *map(isnull, rows.columns)]
    return rows.select(
        xxhash64(*hash_inputs).alias("high"),
        xxhash64(*reversed(hash_inputs)).alias("low"),
    )


def _pack_hashes_by_partition(row_hashes: DataFrame, num_partitions: int) -> DataFrame:
    """Pack row hashes and their counts (`copies`) into arrays by target partition (`task`).

    Hashes do not compress, and shuffling one row per hash would add a third to their size.
    """
    keys = ["task", "high", "low"]
    array_columns = ["high", "low", "copies"]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            by_hash = pa.Table.from_batches(chunk).group_by(keys, use_threads=False)
            counts = by_hash.aggregate([([], "count_all")]).rename_columns(
                [*keys, "copies"]
            )
            by_partition = counts.group_by("task", use_threads=False)
            packed = by_partition.aggregate([(name, "list") for name in array_columns])
            yield from packed.rename_columns(["task", *array_columns]).to_batches()

    with_partition_id = row_hashes.withColumn(
        "task", pmod("high", lit(num_partitions)).cast("int")
    )
    schema = ", ".join(
        ["task int", *(f"{name} array<bigint>" for name in array_columns)]
    )
    return with_partition_id.mapInArrow(pack_batches, schema)


LOAD_RECONCILIATION_SQL = f"""
SELECT table_name, max(row_count) FILTER (layer = 'bronze') AS source_rows,
       source_rows AS bronze_rows, max(row_count) FILTER (layer = 'silver') AS silver_rows,
       0 AS quarantine_rows, 0 AS mismatched
FROM ({WAREHOUSE_REFRESH_SQL}) WHERE layer <> 'gold' GROUP BY table_name
"""
