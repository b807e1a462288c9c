from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.odd_rows import TEXTS
from tests.support import as_multiset
from tillhouse.operators.type_inference import infer_column_casts
from tillhouse.runtime.frames import create_literal_df
from tillhouse.storage import formats

edge_case_text = st.none() | st.text(
    alphabet="\",\n\r\\ N#\t\0'a﻿\U0001f33f", max_size=6
)


def round_trip(df, file_format, path):
    formats.create_writer(df, file_format).mode("overwrite").save(str(path))
    return formats.create_reader(df.sparkSession, file_format, df.schema).load(
        str(path)
    )


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(
    rows=st.lists(st.tuples(edge_case_text, edge_case_text), min_size=40, max_size=80)
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, rows):
    df = create_literal_df(spark, rows, "a string, b string")
    assert as_multiset(
        round_trip(df, formats.CSV, tmp_path_factory.mktemp("csv"))
    ) == as_multiset(rows)


@pytest.mark.parametrize(
    "file_format", [formats.CSV, formats.JSON_LINES, formats.PARQUET]
)
def test_round_trip_preserves_all_types(spark, tmp_path, file_format):
    dst_gap_ts = datetime(2021, 3, 14, 2, 30, 0, 123456)
    rows = [
        (2**62, Decimal("-0.10"), dst_gap_ts, date(2021, 5, 8), True, 0.1, text)
        for text in [*TEXTS, "x" * 50_000]
    ] + [(None,) * 7]
    schema = "a bigint, b decimal(12,2), c timestamp_ntz, d date, e boolean, f double, g string"
    assert as_multiset(
        round_trip(create_literal_df(spark, rows, schema), file_format, tmp_path)
    ) == as_multiset(rows)


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    round_trip(
        create_literal_df(spark, rows, "id int, text string").coalesce(1),
        formats.CSV,
        tmp_path,
    )
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["id", "text"],
            *([str(i), text] for i, text in rows),
        ]


def test_reads_database_exported_csv(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        'id,v\n1,"a ""b"", c"\n2,"l1\nl2"\n3,""\n4,\n6,"a,b\\"\n'
    )
    values = dict(
        formats.create_reader(spark, formats.CSV).load(str(tmp_path)).collect()
    )
    assert values == {"1": 'a "b", c', "2": "l1\nl2", "3": "", "4": None, "6": "a,b\\"}


def test_malformed_csv_raises_instead_of_returning_nulls(spark, tmp_path):
    # Synthetic file with a string in an integer column.
    (tmp_path / "t.csv").write_text("a,b\n1,two\n")
    schema = create_literal_df(spark, [], "a int, b int").schema
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        formats.create_reader(spark, formats.CSV, schema).load(str(tmp_path)).collect()


def test_json_document_yields_one_row_per_element(spark, tmp_path: Path):
    (tmp_path / "array.json").write_text('[\n  {\n "id": 1\n },\n  {"id": 1}\n]')
    (tmp_path / "object.json").write_text('{\n  "id": 2\n}')
    df = formats.create_reader(spark, formats.JSON_DOCUMENT).load(str(tmp_path))
    assert as_multiset(df) == as_multiset([(1,), (1,), (2,)])


def test_type_inference_is_lossless(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "code,big,huge,price,at,no_time,nothing\n"
        f"007,3000000000,{10**20},1.10,2021-05-08 10:00:00.000001,2021-13-08 10:00:00.000000,\n"
        "7,-1,1,12,,2021-05-08 10:00:00.000000,\n"
    )
    raw_df = formats.create_reader(spark, formats.CSV).load(str(tmp_path))
    typed_df = raw_df.select(infer_column_casts(raw_df))
    assert dict(typed_df.dtypes) == {
        "code": "string",
        "big": "bigint",
        "huge": "decimal(38,0)",
        "price": "decimal(18,2)",
        "at": "timestamp_ntz",
        "no_time": "string",
        "nothing": "string",
    }
    assert as_multiset(typed_df.select("code", "price")) == as_multiset(
        [("007", Decimal("1.10")), ("7", Decimal(12))]
    )
