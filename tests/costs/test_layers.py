"""Bytes moved per order line from the source to the gold layer."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from tests.costs.orders import order_lines
from tests.support import as_multiset, capture_stage_bytes
from tillhouse.operators import repeats
from tillhouse.periods import RUN_DATE
from tillhouse.plans.refresh import DailyLoad
from tillhouse.runtime.frames import create_literal_df


def test_daily_load_stays_within_byte_budget_per_line(spark, export, root, monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 10_000)
    lines = order_lines(5_000)
    load = DailyLoad.at(spark, export(order_lines=lines + lines[::50]), root)
    with capture_stage_bytes(spark) as stage_bytes:
        load.run(RUN_DATE, ["facts_orders"])
    assert as_multiset(load.warehouse.read(spark, "facts_orders")) == as_multiset(lines)
    assert 0 < sum(stage_bytes) < 50 * len(lines)


def test_hot_and_null_leading_keys_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 1_000)
    rows = [([None, 7, n][n % 3], n % 5_000 or None) for n in range(6_000)]
    deduped_df = repeats.deduplicate_colocated(
        create_literal_df(spark, rows * 2, "`a.b` int, count int")
    )
    assert as_multiset(deduped_df) == as_multiset(set(rows))
    key_partitions = deduped_df.select("`a.b`", spark_partition_id()).collect()
    assert max(as_multiset(key_partitions).values()) < 1_000
