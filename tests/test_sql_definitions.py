"""Every job that has a SQL definition gives the same rows as that SQL does in DuckDB."""

from __future__ import annotations

import sys

import pytest

from tests.support import assert_matches_sql
from tillhouse.plans import bronze, gold_tables, refresh, silver, star
from tillhouse.reports import REPORTS
from tillhouse.runtime.parallel import run_concurrently


def get_sql_definition(job) -> str | None:
    """The constant that is named after a job, beside it or among the star schema's."""
    name = f"{job.__name__.removeprefix('approx_').upper()}_SQL"
    return getattr(sys.modules[job.__module__], name, None) or getattr(star, name, None)


LOADS = [
    bronze.table_to_bronze,
    silver.table_to_silver,
    silver.feed_to_silver,
    gold_tables.dim_clients,
    gold_tables.dim_stores,
    gold_tables.dim_products,
    gold_tables.facts_orders,
    gold_tables.facts_out_of_stock,
    refresh.warehouse_refresh,
]
EXACT_REPORTS = [report for report in REPORTS.values() if get_sql_definition(report)]


@pytest.mark.parametrize("job", LOADS + EXACT_REPORTS, ids=lambda job: job.__name__)
def test_job_matches_its_sql_definition(spark, samples, odd, job):
    def compare(folder: str) -> None:
        assert_matches_sql(job(spark, folder), folder, get_sql_definition(job))

    run_concurrently(spark, compare, [samples, odd])


def test_the_other_reports_cope_with_odd_rows(spark, odd):
    others = [report for report in REPORTS.values() if report not in EXACT_REPORTS]
    assert all(
        run_concurrently(spark, lambda report: report(spark, odd).collect(), others)
    )


def test_all_reports_cope_with_empty_tables(spark, empty):
    results = run_concurrently(
        spark, lambda report: report(spark, empty).collect(), REPORTS.values()
    )
    sizes = {
        name: len(rows) for name, rows in zip(REPORTS, results, strict=True) if rows
    }
    # These have a row per column, rule or table, whatever the data.
    assert sizes == {
        "source_profile": 24,
        "csv_type_inference": 24,
        "validation_gate": 13,
        "load_reconciliation": 9,
    }
