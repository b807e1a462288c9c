"""Helpers for building small inputs and for comparing results with SQL run in DuckDB."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.tables import SCHEMAS


def sample_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_export(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a Parquet export of every source table, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder of exports and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return run_sql(folder, sql)[1]


def as_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset so that comparisons ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def max_rows_by_key(
    rows: Iterable[tuple], key: Sequence[int], order: Sequence[int]
) -> list[tuple]:
    """Return the maximum row per key, comparing the `order` positions with nulls lowest."""
    sorted_rows = sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in order]
    )
    return list({tuple(row[i] for i in key): row for row in sorted_rows}.values())


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns, column order and rows match the query, with a tolerance for doubles."""
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    actual = df.collect()
    double_indices = [i for i, (_, dtype) in enumerate(df.dtypes) if dtype == "double"]

    def get_key(row: Sequence) -> tuple:
        return tuple(value for i, value in enumerate(row) if i not in double_indices)

    actual_keys = as_multiset(map(get_key, actual))
    expected_keys = as_multiset(map(get_key, expected))
    extra = list(actual_keys - expected_keys)[:5]
    missing = list(expected_keys - actual_keys)[:5]
    assert not extra and not missing, f"{folder}: surplus {extra}, missing {missing}"
    expected_by_key = {get_key(row): row for row in expected}
    for row in actual:
        for i in double_indices:
            value, expected_value = row[i], expected_by_key[get_key(row)][i]
            assert value == expected_value or math.isclose(
                value, expected_value, abs_tol=1e-9
            ), (row, expected_value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration within a `with` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture shuffle records written per stage, available after the `with` block."""
    return stage_figures(spark, "shuffleWriteRecords")


def capture_stage_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Capture total shuffle, spill and output bytes per stage, available after the `with` block."""
    return stage_figures(spark, "shuffleWriteBytes", "diskBytesSpilled", "outputBytes")


@contextmanager
def stage_figures(spark: SparkSession, *metrics: str) -> Iterator[list[int]]:
    """Capture the sum of the given metrics per stage, available after the `with` block."""
    totals = []
    with _capture_stages(spark) as stages:
        yield totals
    totals.extend(
        sum(getattr(stage, metric)() for metric in metrics) for stage in stages
    )


@contextmanager
def task_memory(spark: SparkSession) -> Iterator[list[int]]:
    """Capture peak execution memory in bytes per task, available after the `with` block."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    peak_bytes = []
    with _capture_stages(spark) as stages:
        yield peak_bytes
    for stage in stages:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        for task in map(tasks.apply, range(tasks.size())):
            peak_bytes.append(task.taskMetrics().get().peakExecutionMemory())


@contextmanager
def _capture_stages(spark: SparkSession) -> Iterator[list]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        stages.extend(
            map(status_store.lastStageAttempt, tracker.getJobInfo(job_id).stageIds)
        )


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of every file under a folder, for detecting writes."""
    files = filter(Path.is_file, Path(folder).rglob("*"))
    return {str(file): file.stat().st_mtime_ns for file in files}
