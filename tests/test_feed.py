"""Tests for parsing stock service responses. Bodies are synthetic, many deliberately malformed."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, repeat

from tests.support import as_multiset
from tillhouse.quality.feed_audit import feed_schema_drift
from tillhouse.runtime.frames import create_literal_df
from tillhouse.sources.feed import (
    RECORD_FIELDS,
    classify_responses,
    outages,
    parse_response_records,
)
from tillhouse.sources.tables import SCHEMAS

DAY = date(2021, 5, 8)


def make_response_rows(bodies, status=200):
    return [
        (i, 1, DAY, datetime(2021, 5, 8, 20), status, body)
        for i, body in enumerate(bodies)
    ]


def replies(spark, bodies, status=200):
    return create_literal_df(
        spark, make_response_rows(bodies, status), SCHEMAS["stock_feed"]
    )


def test_classifies_response_outcomes(spark):
    expected = {
        '{"other": null}': "good",
        ' [1, {"date": null}]\n': "good",
        "[]": "empty",
        "{}": "empty",
        "null": "empty",
        '"{\\"date\\": 1}"': "empty",
        '[{}, [{"date": "x"}]]': "empty",
        None: "malformed",
        " ": "malformed",
        '[{"date": "x"}, {"da': "malformed",
        '[{"date": "x"}] trailing': "malformed",
        '[{"date": "x"}]]': "malformed",
        '{"date": "x"}, {"date": "y"}': "malformed",
        "{'date': 'x'}": "malformed",
        '{"product_id": NaN}': "malformed",
        '[{"date": "x"},]': "malformed",
        '[{"date": "x"}], [{"date": "y"}]': "malformed",
        '{"date": "x"}], ["end of document"]]': "malformed",
        '{"product_id": 007}': "malformed",
    }
    classified_df = classify_responses(replies(spark, expected))
    assert dict(classified_df.select("body", "outcome").collect()) == expected


def test_parses_response_exceeding_variant_size_limit(spark):
    record = json.dumps({"product_id": 1, "reason": "x" * 100_000})
    body = concat(lit("["), repeat(lit(f"{record},"), "id"), lit(f"{record}]"))
    large_response_df = spark.range(1399, 1400).select("id", lit(200), body)
    records_df = parse_response_records(
        large_response_df.toDF("store_id", "status", "body")
    )
    assert records_df.agg(F.sum(length("reason"))).first()[0] == 140_000_000


def test_non_200_responses_yield_no_records(spark):
    for status in (None, 500):
        failed_df = replies(spark, ['{"product_id": 1}'], status)
        assert classify_responses(failed_df).first().outcome == "failed"
        assert parse_response_records(failed_df).isEmpty()


def test_fields_with_mismatched_types_parse_as_null(spark):
    body = """[
        {"date": 20210508, "product_id": "7", "reason": ["a"], "substitute_id": 2.0},
        {"Date": "x", "product_id": 99999999999999999999, "substitute_id": true},
        {"substitute_id": -3, "reason": "caf\\u00e9\\n", "product_id": 9000000000, "date": ""}
    ]"""
    records_df = parse_response_records(replies(spark, [body])).select(*RECORD_FIELDS)
    assert as_multiset(records_df) == as_multiset(
        [(None,) * 4, (None,) * 4, ("", 9000000000, "café\n", -3)]
    )


def test_duplicate_json_key_uses_last_value(spark, export):
    body = '{"product_id": "n/a", "product_id": 4}'
    assert parse_response_records(replies(spark, [body])).first().product_id == 4
    drift_df = feed_schema_drift(spark, export(stock_feed=make_response_rows([body])))
    assert as_multiset(drift_df) == as_multiset([("product_id", "number", 1, DAY, DAY)])


def test_outages_require_valid_iso_date(spark):
    date_strings = [
        "2021-05-08",
        "2021-5-8",
        "2021-02-30",
        "2021-05-07 ",
        "2021-05-06T00",
        "08.05.2021",
    ]
    bodies = [
        f'{{"product_id": 1, "date": "{date_string}"}}'
        for date_string in date_strings * 2
    ]
    assert as_multiset(outages(replies(spark, bodies))) == as_multiset([(1, 1, DAY)])
