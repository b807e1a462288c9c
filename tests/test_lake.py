from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import as_multiset, get_file_mtimes
from tillhouse.plans.migration import migrate_snapshots
from tillhouse.runtime.frames import create_literal_df
from tillhouse.runtime.scratch import IterationCheckpointer, get_checkpoint_dir, staged
from tillhouse.storage import formats
from tillhouse.storage.commits import CommitLog
from tillhouse.storage.lake import Lake, MissingSnapshotError

FIRST, SECOND, THIRD = (date(2021, 5, day) for day in (7, 8, 9))


@pytest.fixture
def silver(spark, root):
    return Lake(spark, root).silver


def test_empty_overwrite_clears_only_target_partition(spark, silver):
    for run_date in (FIRST, SECOND):
        silver.write("t", run_date, spark.range(3))
    other_partition_mtimes = get_file_mtimes(silver.path("t", SECOND))
    silver.write("t", FIRST, spark.range(0))
    assert silver.read("t", FIRST).columns == ["id"]
    assert as_multiset(silver.row_counts("t", [FIRST, SECOND])) == as_multiset(
        [(FIRST, 0), (SECOND, 3)]
    )
    assert get_file_mtimes(silver.path("t", SECOND)) == other_partition_mtimes


@pytest.mark.parametrize("file_format", [formats.CSV, formats.PARQUET])
def test_failed_overwrite_preserves_committed_snapshot(spark, silver, file_format):
    df = spark.range(0, 100, 1, 4).withColumn("note", lit("a"))
    silver.write("t", FIRST, df, file_format)
    failing_df = df.withColumn(
        "note", when(col("id") < 90, "b").otherwise(raise_error("cut"))
    )
    with pytest.raises(Exception, match="cut"):
        silver.write("t", FIRST, failing_df, file_format)
    assert as_multiset(silver.read("t", FIRST)) == as_multiset(df)
    silver.write("t", FIRST, df.where("id = 5"), file_format)
    assert silver.read("t", FIRST).collect() == [(5, "a")]


def test_migration_supports_lf_and_crlf_csv(spark, silver, tmp_path):
    files = {"2021-07-05": b"id,area\n1,5\n", "2021-08-05": b"id,area\r\n2,6\r\n"}
    for dir_name, content in files.items():
        (tmp_path / "old" / dir_name).mkdir(parents=True)
        (tmp_path / "old" / dir_name / "t.csv").write_bytes(content)
    migrate_snapshots(str(tmp_path / "old"), silver, "t", "t.csv", formats.CSV)
    assert as_multiset(silver.read_dates("t").select("id", "area")) == as_multiset(
        [(1, 5), (2, 6)]
    )


def test_partition_without_manifest_is_treated_as_missing(spark, silver):
    spark.range(3).write.parquet(silver.path("t", FIRST))
    assert silver.dates("t") == []
    for run_date in (FIRST, SECOND):
        with pytest.raises(MissingSnapshotError):
            silver.read("t", run_date)


def test_write_dates_overwrites_and_commits_only_input_partitions(spark, silver):
    uncommitted_date = date(2021, 5, 1)
    for run_date in (uncommitted_date, THIRD):
        spark.range(9).write.parquet(silver.path("t", run_date))
    for run_date in (FIRST, SECOND):
        silver.write("t", run_date, spark.range(1))
    df = create_literal_df(spark, [(5, SECOND), (6, THIRD)], "id bigint, run_date date")
    assert silver.write_dates("t", df) == [SECOND, THIRD]
    assert as_multiset(silver.read_dates("t")) == as_multiset(
        [(0, FIRST), (5, SECOND), (6, THIRD)]
    )


def test_read_dates_merges_partition_schemas(spark, silver):
    silver.write("t", FIRST, create_literal_df(spark, [(1,)], "id int"))
    silver.write(
        "t", SECOND, create_literal_df(spark, [(2, "new")], "id int, note string")
    )
    assert as_multiset(silver.read_dates("t").select("id", "note")) == as_multiset(
        [(1, None), (2, "new")]
    )


def test_commit_fails_on_version_conflict(spark, root):
    commit_log = CommitLog(spark, root)
    base_commit = commit_log.latest()
    commit_log.commit(base_commit, owner="first")
    with pytest.raises(FileExistsError):
        commit_log.commit(base_commit, owner="second")
    assert commit_log.latest() == {"owner": "first", "version": 1}


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(5)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert staged_file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
        assert staged_file.exists()
    assert not staged_file.exists()


def test_checkpointer_keeps_only_latest_checkpoint_and_preserves_session_config(spark):
    checkpointer = IterationCheckpointer()
    original_conf = spark.conf.getAll
    first_df = checkpointer.store(spark.range(5))
    second_df = checkpointer.store(first_df.groupBy(first_df["id"] % 2).count())
    assert not Path(first_df.inputFiles()[0].removeprefix("file:")).exists()
    assert as_multiset(second_df) == as_multiset([(0, 3), (1, 2)])
    assert spark.conf.getAll == original_conf


def test_migration_parses_dates_from_year_day_month_directories(
    spark, silver, tmp_path
):
    legacy_root = tmp_path / "old"
    for dir_name, row_count in {
        "2021-08-05": 3,
        "2021-05-05": 2,
        "2021-30-04": 0,
        "2021-04-30": 9,
    }.items():
        spark.range(row_count).write.parquet(f"{legacy_root}/{dir_name}/orders")
    original_mtimes = get_file_mtimes(legacy_root)
    expected = as_multiset(
        [
            ("2021-08-05", date(2021, 5, 8), 3, True),
            ("2021-05-05", date(2021, 5, 5), 2, False),
            ("2021-30-04", date(2021, 4, 30), 0, False),
        ]
    )
    for _ in range(2):
        assert (
            as_multiset(migrate_snapshots(str(legacy_root), silver, "orders"))
            == expected
        )
    assert as_multiset(silver.read("orders", date(2021, 5, 8))) == as_multiset(
        [(0,), (1,), (2,)]
    )
    assert get_file_mtimes(legacy_root) == original_mtimes


def test_migration_supports_raw_json_documents(spark, root, tmp_path):
    snapshot_dir = tmp_path / "old" / "2021-08-05"
    snapshot_dir.mkdir(parents=True)
    records = [{"date": "2021-05-08", "product_id": 1}] * 2
    (snapshot_dir / "out_of_stock.json").write_text(json.dumps(records, indent=4))
    bronze = Lake(spark, root).bronze
    migrate_snapshots(
        str(snapshot_dir.parent),
        bronze,
        "out_of_stock",
        "out_of_stock.json",
        formats.JSON_DOCUMENT,
    )
    assert as_multiset(bronze.read("out_of_stock", SECOND)) == as_multiset(
        [("2021-05-08", 1)] * 2
    )
