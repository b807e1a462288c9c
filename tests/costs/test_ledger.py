"""The pushed-down scan predicate stays small regardless of how many days a batch spans."""

from __future__ import annotations

from datetime import date, timedelta

from tests.support import as_multiset, executed_plan, settings
from tillhouse.runtime.frames import create_literal_df
from tillhouse.storage.ledger import DatePartitionedTable


def test_multi_day_lookup_pushes_down_few_range_filters(spark, root):
    table = DatePartitionedTable(spark, root, "day date, value int", "day", ["value"])
    days = [None, *(date(2021, 1, 1) + timedelta(n) for n in range(30))]
    batch = [(day, 5 * n or None) for n, day in enumerate(days)]
    table.append(
        create_literal_df(spark, batch + [(day, 1_000) for day in days], table.schema)
    )
    filtered_df = table.within(
        table.extent_of(create_literal_df(spark, batch, table.schema))
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 100_000}):
        pushed_filters = executed_plan(filtered_df).partition("PushedFilters")[2]
    assert as_multiset(filtered_df) == as_multiset(batch)
    assert 0 < pushed_filters.count("LessThanOrEqual(value") <= 4
