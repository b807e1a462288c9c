"""Each task counts the values of a single column, regardless of table width."""

from __future__ import annotations

from tests.support import (
    as_multiset,
    executed_plan,
    settings,
    capture_shuffle_rows,
    task_memory,
)
from tillhouse.operators import profiling
from tillhouse.operators.profiling import column_counts
from tillhouse.runtime.frames import create_literal_df

SCHEMA = "count int, `a.b` string, value date"


def test_column_counts_avoids_expand_in_plan(spark):
    df = create_literal_df(
        spark, [(1, "", None), (1, None, None), (2, "x", None)], SCHEMA
    )
    counts = column_counts("t", df)
    assert as_multiset(counts) == as_multiset(
        [("t", "count", 3, 0, 2), ("t", "a.b", 3, 1, 2), ("t", "value", 3, 3, 0)]
    )
    assert "Expand" not in executed_plan(counts)


def test_empty_table_returns_zero_counts_for_each_column(spark):
    df = create_literal_df(spark, [], SCHEMA)
    assert as_multiset(column_counts("t", df)) == as_multiset(
        ("t", name, 0, 0, 0) for name in df.columns
    )


def test_task_memory_does_not_scale_with_cardinality(spark):
    def measure_peak_memory(num_values: int) -> int:
        with settings(spark, {"spark.sql.shuffle.partitions": 1}), task_memory(
            spark
        ) as memory_per_task:
            counts = as_multiset(column_counts("t", spark.range(num_values)))
        assert counts == as_multiset([("t", "id", num_values, 0, num_values)])
        return max(memory_per_task)

    assert measure_peak_memory(8_000_000) < 2 * measure_peak_memory(2_000_000)


def test_frequent_values_in_high_cardinality_column_are_aggregated_map_side(
    spark, monkeypatch
):
    monkeypatch.setattr(profiling, "VALUES_PER_TASK", 500)
    df = spark.range(12_000).selectExpr(
        "array(NULL, 0D, double('-0.0'), double('NaN'), 0.5D, double(id))[id % 6] AS value"
    )
    with capture_shuffle_rows(spark) as shuffle_rows:
        assert as_multiset(column_counts("t", df)) == as_multiset(
            [("t", "value", 12_000, 2_000, 2_003)]
        )
    assert max(shuffle_rows) == 2_000
