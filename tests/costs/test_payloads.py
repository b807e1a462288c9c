"""How many times payload records are read when loading to silver. All payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.support import as_multiset, settings, stage_figures
from tillhouse.operators.validation import QuarantineUnless
from tillhouse.plans.payloads import PAYLOAD_TABLE, payloads_to_silver
from tillhouse.runtime.frames import create_literal_df
from tillhouse.storage import formats
from tillhouse.storage.lake import Lake

FIRST, SECOND, THIRD = (date(2021, 5, day) for day in (7, 8, 9))


@pytest.fixture
def lake(spark, root) -> Lake:
    return Lake(spark, root)


def land(lake: Lake, payloads_by_date: dict[date, str]) -> list[date]:
    payloads_df = create_literal_df(
        lake.spark, payloads_by_date.items(), "run_date date, payload string"
    )
    return lake.bronze.write_dates(PAYLOAD_TABLE, payloads_df, formats.VERBATIM)


def test_parsed_records_are_read_once(spark, lake):
    records = [{"product_id": i % 50} for i in range(100)]
    dates = land(lake, {FIRST: json.dumps(records)})
    with stage_figures(spark, "inputRecords") as input_records:
        payloads_to_silver(lake, dates)
    assert as_multiset(lake.silver.read(PAYLOAD_TABLE, FIRST)) == as_multiset(
        (i,) for i in range(50)
    )
    assert sum(input_records) == len(dates) + len(records)


def test_schema_is_inferred_across_all_partitions(spark, lake):
    payloads_by_date = {
        FIRST: '[{"id": 7, "note": null}, {"id": 7}, {"id": 7}, null, {}, 5]',
        SECOND: '[{"id": "n/a", "shelf": {"row": 2}}, {"id": null}]',
        THIRD: '{"shelf": {"side": "left"}}',
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        payloads_to_silver(lake, land(lake, payloads_by_date))
    silver_df = lake.silver.read_dates(PAYLOAD_TABLE).select(
        "run_date", "id", "note", "shelf.*"
    )
    assert as_multiset(silver_df) == as_multiset(
        [
            (FIRST, "7", None, None, None),
            (SECOND, "n/a", None, 2, None),
            (SECOND, None, None, None, None),
            (THIRD, None, None, None, "left"),
        ]
    )


def test_skips_snapshot_for_date_without_records(lake):
    dates = land(lake, {FIRST: "[{}, null]", SECOND: '{"id": 1}'})
    payloads_to_silver(lake, [FIRST])
    assert lake.silver.tables() == []
    payloads_to_silver(lake, dates)
    assert lake.silver.dates(PAYLOAD_TABLE) == [SECOND]


def test_skips_snapshot_for_date_with_all_records_quarantined(lake):
    dates = land(lake, {FIRST: '{"id": null}', SECOND: '{"id": 1}'})
    payloads_to_silver(lake, dates, [QuarantineUnless("known", "id > 0")])
    assert lake.quarantine.dates(PAYLOAD_TABLE) == [FIRST]
    assert lake.silver.dates(PAYLOAD_TABLE) == [SECOND]
