"""Bytes moved per order line during loading and reconciliation."""

from __future__ import annotations

from tests.costs.orders import order_lines
from tests.support import capture_stage_bytes, settings
from tillhouse.quality import reconciliation
from tillhouse.quality.reconciliation import load_reconciliation


def test_reconciliation_stays_within_byte_budget_per_line(spark, export, root):
    source = export(order_lines=order_lines(5_000))
    with capture_stage_bytes(spark) as stage_bytes:
        report = load_reconciliation(spark, source, root=root).collect()
    assert ("orders", 40_000, 40_000, 40_000, 0, 0) in map(tuple, report)
    assert 0 < sum(stage_bytes) < 125 * 40_000


def test_comparing_three_layers_moves_little_more_than_row_fingerprints(
    spark, export, root
):
    source = export(order_lines=order_lines(5_000))
    report = load_reconciliation(spark, source, root=root)
    with capture_stage_bytes(spark) as stage_bytes:
        assert ("orders", 40_000, 40_000, 40_000, 0, 0) in map(tuple, report.collect())
    assert 0 < sum(stage_bytes) < 3 * 17 * 40_000


def test_detects_all_mismatches_across_batches_and_tasks(
    spark, export, root, monkeypatch
):
    monkeypatch.setattr(reconciliation, "ROWS_PER_TASK", 300)
    frequent, deleted, duplicated, updated, *unchanged = lines = order_lines(100)
    load_reconciliation(spark, export(order_lines=lines + [frequent] * 999), root=root)
    current_lines = [
        *unchanged,
        duplicated,
        duplicated,
        (*updated[:4], 2, *updated[5:]),
    ] + [frequent] * 1_000
    assert deleted not in current_lines
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        report = load_reconciliation(
            spark, export(order_lines=current_lines), root=root
        ).collect()
    assert ("orders", 1_799, 1_799, 800, 0, 4) in map(tuple, report)
