"""How many times a merge scans the incoming batch and the existing data files."""

from __future__ import annotations

from pyspark.sql.functions import lit

from tests.costs.orders import order_lines
from tests.odd_rows import make_edge_case_tables
from tests.support import as_multiset, max_rows_by_key, stage_figures
from tillhouse.incremental.orders import OrderFacts
from tillhouse.runtime.frames import create_literal_df
from tillhouse.sources.tables import SCHEMAS
from tillhouse.storage.keyed_table import KeyedTable


def test_incremental_batch_is_scanned_once_for_facts_and_quarantine(spark, root):
    lines = order_lines(4)
    null_key_line = (None, 1, *[None] * 6)
    facts = OrderFacts(spark, root)
    rows_scanned = spark.sparkContext.accumulator(0)
    facts.merge(create_literal_df(spark, lines[:8], SCHEMAS["order_lines"]))

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    incremental_df = create_literal_df(
        spark, [*lines, null_key_line], SCHEMAS["order_lines"]
    )
    facts.merge(incremental_df.mapInArrow(count_rows, incremental_df.schema))
    assert as_multiset(facts.read()) == as_multiset(lines)
    assert as_multiset(facts.quarantine.read()) == as_multiset([null_key_line])
    assert rows_scanned.value == len(lines) + 1


def test_change_detection_reads_existing_rows_once(spark, root):
    table = KeyedTable(spark, root, ["id"])
    num_rows = 5_000
    table.merge(spark.range(num_rows).withColumn("value", lit(0)))
    with stage_figures(spark, "inputRecords") as input_records:
        table.merge(
            spark.range(3).withColumn("value", lit(0)), lambda df: df.distinct()
        )
    assert table.read().count() == num_rows
    assert num_rows <= sum(input_records) < 2 * num_rows


def test_merge_handles_empty_batches_duplicates_and_nulls(spark, root, many_partitions):
    lines = [(*line, None) for line in make_edge_case_tables(seed=3)["order_lines"]]
    for key in [(None, None), (1, None), (None, 1), (-1, -1)]:
        lines += [(*key, *[None] * 6, note) for note in (None, "", "gift")]
    facts = OrderFacts(spark, root)
    for batch in ([], lines[::2], [], lines * 2):
        facts.merge(
            create_literal_df(spark, batch, f"{SCHEMAS['order_lines']}, note string")
        )
    null_key_lines = {line for line in lines if None in line[:2]}
    expected = max_rows_by_key(
        set(lines) - null_key_lines, key=[0, 1], order=[7, 4, 5, 6, 2, 3, 8]
    )
    assert as_multiset(facts.read()) == as_multiset(expected)
    assert as_multiset(facts.quarantine.read()) == as_multiset(null_key_lines)
