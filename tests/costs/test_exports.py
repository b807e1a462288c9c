"""Profiling a loaded export never holds the values of all its columns in a single task."""

from __future__ import annotations

from tests.support import as_multiset, executed_plan, settings
from tillhouse.operators.type_inference import infer_column_casts
from tillhouse.periods import RUN_DATE
from tillhouse.plans.exports import exports_to_silver
from tillhouse.runtime.frames import create_literal_df
from tillhouse.storage.lake import Lake


def test_export_is_profiled_per_column(spark, tmp_path, root):
    (tmp_path / "t.csv").write_text("id,code\n1,007\n1,007\n2,\n")
    report = exports_to_silver(
        Lake(spark, root), {"t": str(tmp_path / "t.csv")}, RUN_DATE
    )
    assert as_multiset(report) == as_multiset(
        [
            ("t", "id", "integer", 2, 0, 2, "1", "2"),
            ("t", "code", "text", 2, 1, 1, "007", "007"),
        ]
    )
    assert "Expand" not in executed_plan(report)


def test_single_outlier_among_duplicates_determines_inferred_type(spark):
    rows = [(str(n), "7", "1.5", None) for n in range(20)] + [
        ("0", "007", "1.125", None)
    ]
    raw_df = create_literal_df(
        spark, rows, "id string, `a.b` string, price string, unset string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        types = dict(raw_df.select(infer_column_casts(raw_df)).dtypes)
    assert types == {
        "id": "bigint",
        "a.b": "string",
        "price": "decimal(18,3)",
        "unset": "string",
    }
