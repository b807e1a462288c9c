"""Test loading CSV exports and JSON payloads without a predefined schema. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import as_multiset, get_file_mtimes
from tillhouse.operators.validation import Require, ValidationError
from tillhouse.plans.exports import exports_to_silver
from tillhouse.plans.payloads import PAYLOAD_TABLE, payloads_to_gold
from tillhouse.runtime.frames import create_literal_df
from tillhouse.storage.lake import Lake

FRIDAY = date(2021, 5, 7)
SATURDAY = date(2021, 5, 8)


@pytest.fixture
def lake(spark, root) -> Lake:
    return Lake(spark, root)


def make_payloads_df(spark, payloads_by_date: dict[date, str]):
    return create_literal_df(
        spark, payloads_by_date.items(), "run_date date, payload string"
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_load_infers_types_and_preserves_values(lake, tmp_path, line_end):
    lines = [
        "id,code,note,day,paid,at,price,no_day",
        '1,"","a\r\nb",2021-05-08,t,2021-05-08 10:00:00,-0.50,2021-02-30',
        '1,,"c\nd\re",2021-05-09,false,2021-05-08 10:00:00.5,12,',
        '2,7,"""q"" ",,,2021-03-14 02:30:00.123456,,"x\r\n"',
    ]
    csv_path = tmp_path / "t.csv"
    csv_path.write_bytes(line_end.join([*lines, lines[1], ""]).encode())
    report_df = exports_to_silver(lake, {"t": str(csv_path)}, SATURDAY)
    base_time = datetime(2021, 5, 8, 10)
    negative_price = Decimal("-0.5")
    assert as_multiset(lake.silver.read("t", SATURDAY)) == as_multiset(
        [
            (1, "", "a\r\nb", SATURDAY, True, base_time, negative_price, "2021-02-30"),
            (
                1,
                None,
                "c\nd\re",
                date(2021, 5, 9),
                False,
                base_time + timedelta(seconds=0.5),
                12,
                None,
            ),
            (
                2,
                "7",
                '"q" ',
                None,
                None,
                datetime(2021, 3, 14, 2, 30, 0, 123456),
                None,
                "x\r\n",
            ),
        ]
    )
    column_profiles = {row.column_name: row[2:] for row in report_df.collect()}
    assert column_profiles["id"] == ("integer", 3, 0, 2, "1", "2")
    assert column_profiles["code"] == ("text", 3, 1, 2, "", "7")
    assert column_profiles["day"] == ("date", 3, 1, 2, "2021-05-08", "2021-05-09")
    assert column_profiles["paid"] == ("boolean", 3, 1, 2, "f", "t")
    assert column_profiles["at"][-2:] == (
        "2021-03-14 02:30:00.123456",
        "2021-05-08 10:00:00.5",
    )
    assert column_profiles["price"] == ("decimal", 3, 1, 2, "-0.50", "12.00")


def test_nothing_is_written_if_any_export_fails_validation(lake, tmp_path):
    (tmp_path / "t.csv").write_text("id,units\n1,-5\n")
    exports = dict.fromkeys(["first", "second"], str(tmp_path / "t.csv"))
    with pytest.raises(ValidationError):
        exports_to_silver(
            lake, exports, SATURDAY, {"second": [Require("sold", "units > 0")]}
        )
    assert not get_file_mtimes(lake.root)


def test_all_payload_fields_are_loaded_to_gold(spark, lake):
    record = {
        "date": "d",
        "product_id": 7,
        "shelf": {"row": 2, "tags": ["a"]},
        "a.b": True,
    }
    duplicate_record = {**dict(reversed(record.items())), "reason": None}
    conflicting_record = {"product_id": "n/a", "Date": 1, "run_date": "x", "blank": {}}
    payload = json.dumps(
        [record, duplicate_record, conflicting_record, {}, 5], indent=2
    )
    facts_df = payloads_to_gold(
        lake, make_payloads_df(spark, {FRIDAY: payload, SATURDAY: "[]"})
    )
    assert lake.bronze.read_dates(PAYLOAD_TABLE).collect() == [(payload + "\n", FRIDAY)]
    rows = [
        row.asDict(recursive=True) for row in facts_df.orderBy("product_id").collect()
    ]
    assert [{name: value for name, value in row.items() if value} for row in rows] == [
        {
            "run_date": FRIDAY,
            "oos_date": "d",
            "product_id": "7",
            "shelf": record["shelf"],
            "a.b": 1,
        },
        {
            "run_date": FRIDAY,
            "product_id": "n/a",
            "Date_": 1,
            "run_date_": "x",
            "blank": "{}",
        },
    ]


def test_schema_evolution_supports_new_fields_and_type_changes(spark, lake):
    payloads_to_gold(lake, make_payloads_df(spark, {FRIDAY: '{"product_id": 7}'}))
    evolved_df = make_payloads_df(
        spark, {SATURDAY: '[{"product_id": "n/a", "units": 3}]'}
    )
    for _ in range(2):
        facts_df = payloads_to_gold(lake, evolved_df)
        assert as_multiset(facts_df) == as_multiset(
            [(FRIDAY, "7", None), (SATURDAY, "n/a", 3)]
        )


def test_malformed_payload_or_validation_failure_raises_before_write(spark, lake):
    with pytest.raises(Exception, match="the payload of 2021-05-07 is not JSON"):
        payloads_to_gold(
            lake, make_payloads_df(spark, {FRIDAY: '[{"product_id": 7}, {"pro'})
        )
    assert not get_file_mtimes(lake.root)
    rules = [Require("known", "product_id > 9")]
    with pytest.raises(ValidationError):
        payloads_to_gold(
            lake, make_payloads_df(spark, {FRIDAY: '{"product_id": 7}'}), rules
        )
    assert lake.silver.tables() == []
