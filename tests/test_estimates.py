"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import sql_rows
from tillhouse.retail import estimates


@pytest.fixture(params=["larger_samples", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated_df, exact_rows):
    exact_counts = {row[:2]: row[2] for row in exact_rows}
    estimated_counts = {row[:2]: row[2] for row in estimated_df.collect()}
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05)


def test_clients_per_product(spark, folder):
    exact_sql = """
        SELECT product_id, date_trunc('month', ordered_at)::DATE, count(DISTINCT client_id)
        FROM order_lines WHERE product_id + client_id IS NOT NULL AND ordered_at IS NOT NULL
        GROUP BY ALL"""
    estimated_df = estimates.approx_clients_per_product(spark, folder)
    assert_close_counts(estimated_df, sql_rows(folder, exact_sql))


def test_rolling_active_clients(spark, folder):
    exact_sql = """
        WITH visits AS (
            SELECT DISTINCT store_id, ordered_at::DATE AS day, client_id FROM order_lines
            WHERE client_id IS NOT NULL
        )
        SELECT d.store_id, d.day, count(DISTINCT client_id)
        FROM (SELECT DISTINCT store_id, day FROM visits) d
        JOIN visits v ON v.store_id = d.store_id AND v.day BETWEEN d.day - 27 AND d.day
        GROUP BY ALL"""
    estimated_df = estimates.approx_rolling_active_clients(spark, folder)
    assert_close_counts(estimated_df, sql_rows(folder, exact_sql))


def test_daily_sketches_have_bounded_size_and_handle_late_and_duplicate_rows(
    spark, root
):
    sketches = estimates.DailyClientSketches(spark, root)
    noon = lit(str(datetime(2021, 5, 8, 12))).cast("timestamp_ntz")
    for start, end in [(0, 200_000), (100_000, 300_000)]:
        lines_df = spark.range(start, end).toDF("client_id")
        sketches.add(lines_df.withColumns({"store_id": lit(1), "ordered_at": noon}))
    assert sketches.active_clients(28).first().active_estimate == pytest.approx(
        300_000, rel=0.03
    )
    assert [len(row.clients) < 17_000 for row in sketches.table.read().collect()] == [
        True
    ]


def test_order_value_quantiles(spark, folder):
    exact_sql = """
        SELECT week, list(value ORDER BY value) FROM (
            SELECT date_trunc('week', min(ordered_at))::DATE AS week,
                   sum(quantity * unit_price) AS value
            FROM (SELECT DISTINCT * FROM order_lines)
            WHERE order_id + quantity + unit_price IS NOT NULL AND ordered_at IS NOT NULL
            GROUP BY order_id
        ) GROUP BY week"""
    values_by_week = dict(sql_rows(folder, exact_sql))
    rows = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert {row[:2] for row in rows} == {
        (week, len(values)) for week, values in values_by_week.items()
    }
    for week, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values_by_week[week], value) + 1
            max_rank = bisect_right(values_by_week[week], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_keys(spark, folder):
    [(total,)] = sql_rows(folder, "SELECT count(*) FROM order_lines")
    exact_sql = """
        SELECT name, value, count(*) FROM (UNPIVOT order_lines ON client_id, product_id, store_id)
        GROUP BY ALL"""
    exact_counts = {row[:2]: row[2] for row in sql_rows(folder, exact_sql)}
    estimated_counts = {
        row[:2]: row[2] for row in estimates.approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.005 * total
            and abs(estimate - exact_counts[key]) <= 0.0025 * total
        )


def test_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    client_id = when(col("id") % 100 == 0, -1).otherwise(col("id")).alias("client_id")
    spark.range(500_000).select(client_id).write.parquet(
        f"{tmp_path}/order_lines.parquet"
    )
    [(_, key, estimate)] = estimates.approx_heavy_keys(
        spark, tmp_path, ["client_id"]
    ).collect()
    assert (key, estimate) == (-1, pytest.approx(5_000, abs=250))
