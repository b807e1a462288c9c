"""Scan counts and row partitioning when refining a bronze snapshot to silver."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from tests.costs.orders import order_lines
from tests.odd_rows import make_edge_case_tables
from tests.support import as_multiset, stage_figures
from tillhouse.operators import repeats
from tillhouse.periods import RUN_DATE
from tillhouse.plans.bronze import ingest_table
from tillhouse.plans.silver import refine
from tillhouse.storage.lake import MANIFEST, Lake


@pytest.fixture
def lake(spark, root) -> Lake:
    return Lake(spark, root)


@pytest.mark.parametrize("rows_per_task", [1_000, repeats.ROWS_PER_TASK])
def test_refine_reads_bronze_table_once(
    spark, lake, export, monkeypatch, rows_per_task
):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", rows_per_task)
    lines = order_lines(200)
    ingest_table(lake, export(order_lines=lines * 2), "orders", RUN_DATE)
    with stage_figures(spark, "inputRecords") as input_records:
        refine(lake, "orders", RUN_DATE)
    assert as_multiset(lake.silver.read("orders", RUN_DATE)) == as_multiset(lines)
    assert sum(input_records) == 2 * len(lines)


@pytest.mark.parametrize("sketched", [2, 100_000])
def test_hot_and_null_keys_are_split_across_files_for_any_sketch_size(
    lake, export, monkeypatch, sketched
):
    # Sample every row so that the number of tasks is deterministic.
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", repeats.SAMPLES_PER_TASK)
    monkeypatch.setattr(repeats, "SKETCHED_VALUES", sketched)
    lines = [([None, 7, n][n % 3], n, *[None] * 6) for n in range(6_000)]
    ingest_table(lake, export(order_lines=lines * 2), "orders", RUN_DATE)
    refine(lake, "orders", RUN_DATE)
    silver_df = lake.silver.read("orders", RUN_DATE)
    assert as_multiset(silver_df) == as_multiset(lines)
    assert (
        max(as_multiset(silver_df.select("order_id", input_file_name())).values())
        < 1_000
    )


def test_reload_resamples_keys_for_edge_case_and_empty_inputs(
    lake, export, monkeypatch
):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", repeats.SAMPLES_PER_TASK)
    for lines in ([], make_edge_case_tables(seed=2)["order_lines"] * 3, []):
        ingest_table(lake, export(order_lines=lines), "orders", RUN_DATE)
        refine(lake, "orders", RUN_DATE)
        assert lake.bronze.manifest("orders", RUN_DATE).key_sample["size"] == len(lines)
        assert as_multiset(lake.bronze.read("orders", RUN_DATE)) == as_multiset(lines)
        assert as_multiset(lake.silver.read("orders", RUN_DATE)) == as_multiset(
            set(lines)
        )


def test_refine_handles_manifest_without_key_sample(spark, lake):
    df = spark.range(3).union(spark.range(2))
    snapshot_dir = lake.bronze.path("t", RUN_DATE)
    df.write.parquet(snapshot_dir)
    manifest = {
        "file_format": "parquet",
        "schema": df.schema.jsonValue(),
        "load_id": "first",
    }
    Path(snapshot_dir, MANIFEST).write_text(json.dumps(manifest))
    refine(lake, "t", RUN_DATE)
    assert as_multiset(lake.silver.read("t", RUN_DATE)) == as_multiset(
        [(0,), (1,), (2,)]
    )
