from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import make_edge_case_tables
from tests.support import as_multiset, get_file_mtimes, max_rows_by_key, settings
from tillhouse.incremental.merges import merge_clients, merge_outages, merge_products
from tillhouse.incremental.orders import OrderFacts
from tillhouse.runtime.frames import create_literal_df
from tillhouse.sources.tables import SCHEMAS
from tillhouse.storage import keyed_table
from tillhouse.storage.keyed_table import KeyedTable
from tillhouse.storage.ledger import DatePartitionedTable


def make_key_value_df(spark, rows):
    return create_literal_df(spark, rows, "key bigint, value bigint")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


def test_merge_rewrites_only_files_with_changed_keys(spark, root, many_partitions):
    table = KeyedTable(spark, root, ["key"])
    expected = {None: 0, **dict.fromkeys(range(400), 0)}
    table.merge(make_key_value_df(spark, expected.items()))
    assert len(table.read().inputFiles()) == 4
    for changes, superseded_count in [({1000: 1}, 0), ({None: 2, 3: 2}, 1)]:
        table.merge(make_key_value_df(spark, changes.items()))
        expected |= changes
        assert len(table.superseded_files()) == superseded_count
    assert as_multiset(table.read()) == as_multiset(expected.items())


def test_replayed_or_stale_batch_writes_no_files(spark, root, many_partitions):
    facts = OrderFacts(spark, root)
    lines = make_edge_case_tables(seed=2)["order_lines"]
    facts.merge(create_literal_df(spark, lines, SCHEMAS["order_lines"]))
    mtimes_before = get_file_mtimes(root)
    facts.merge(create_literal_df(spark, lines[::2], SCHEMAS["order_lines"]))
    assert get_file_mtimes(root) == mtimes_before


def test_upsert_of_existing_and_new_keys_skips_unaffected_files(
    spark, root, many_partitions
):
    table = KeyedTable(spark, root, ["key"])
    table.merge(make_key_value_df(spark, [(key, 0) for key in range(400)]))
    changes_df = make_key_value_df(spark, [(3, 1), (1000, 1)])
    (affected_file,) = table.read(near=changes_df).inputFiles()
    # Corrupt the other files so that any attempt to read them fails.
    for file in set(table.read().inputFiles()) - {affected_file}:
        Path(urlparse(file).path).write_bytes(b"damaged")
    table.merge(changes_df, add_up)
    assert as_multiset(table.read(near=changes_df).where("value = 1")) == as_multiset(
        changes_df
    )


def test_merge_compacts_small_files(spark, root, many_partitions, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_SMALL_FILES", 6)
    table = KeyedTable(spark, root, ["key"])
    file_counts = []
    for start in (0, 40, 80):
        table.merge(
            make_key_value_df(spark, [(key, 0) for key in range(start, start + 40)] * 2)
        )
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [4, 8, 1]
    assert as_multiset(table.read()) == as_multiset(
        [(key, 0) for key in range(120)] * 2
    )


@pytest.mark.parametrize("files", [1, 4])
def test_area_rename_updates_clients_regardless_of_file_count(
    spark, export, root, files
):
    all_clients = [(i, "Ann", i % 2, None, None, None) for i in range(100)]
    batches = [(all_clients, "North"), ([(7, "Bo", 1, None, None, None)], "Upland")]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": files == 1}):
        for shoppers, area_name in batches:
            areas = [(0, "location_areas", "South"), (1, "location_areas", area_name)]
            clients_df = merge_clients(
                spark, export(shoppers=shoppers, lookups=areas), root
            )
            assert len(clients_df.inputFiles()) == files
    assert as_multiset(clients_df.select("client_name", "area")) == {
        ("Ann", "South"): 50,
        ("Ann", "Upland"): 49,
        ("Bo", "Upland"): 1,
    }


def test_failed_merge_preserves_previous_state(spark, root):
    table = KeyedTable(spark, root, ["key"])
    table.merge(make_key_value_df(spark, [(1, 2**62)]), add_up)
    with pytest.raises(Exception, match="OVERFLOW"):
        table.merge(make_key_value_df(spark, [(1, 2**62)]), add_up)
    assert as_multiset(table.read()) == as_multiset([(1, 2**62)])


def test_merge_is_idempotent_per_batch_id(spark, root, many_partitions):
    table = KeyedTable(spark, root, ["key"])
    for batch_id in ("0", "1", "1"):
        table.merge(
            make_key_value_df(spark, [(key, 5) for key in (None, 1, 2, 3)]),
            add_up,
            batch_id,
        )
    assert as_multiset(table.read()) == as_multiset(
        (key, 10) for key in (None, 1, 2, 3)
    )


def test_partitioned_table_completes_partially_written_batch(spark, root):
    day = date(2021, 5, 8)
    rows = [(day, 1), (day, 1), (day, None), (None, 1), (None, None)]
    table = DatePartitionedTable(spark, root, "day date, value int", "day")
    for batch in (rows[2:4], rows, rows):
        table.add(create_literal_df(spark, batch, table.schema))
    assert as_multiset(table.read()) == as_multiset(set(rows))
    assert as_multiset(table.read([None])) == as_multiset(rows[3:])


def test_partitioned_table_ignores_task_output_from_killed_application(spark, root):
    table = DatePartitionedTable(spark, root, "day date, value int", "day")
    batch_df = create_literal_df(spark, [(date(2021, 5, 8), 1)], table.schema)
    batch_df.write.partitionBy("day").parquet(f"{root}/_temporary/0/task_0001_m_000000")
    table.add(batch_df)
    assert as_multiset(table.read()) == as_multiset(batch_df)


def test_stale_client_row_does_not_overwrite_newer_row(spark, export, root):
    old_ts = datetime(2021, 1, 1)
    new_ts = datetime(2021, 5, 1)
    areas = [(1, "location_areas", label) for label in ("b", "a", None)]
    first_batch = [(1, "Ann", 1, None, None, new_ts), (2, "Bo", 1, None, None, None)]
    second_batch = [
        (1, "Old", 9, None, None, old_ts),
        (2, None, 9, None, None, old_ts),
        (None,) * 6,
    ]
    for batch in (first_batch, second_batch, first_batch):
        clients_df = merge_clients(spark, export(shoppers=batch, lookups=areas), root)
    assert as_multiset(clients_df) == as_multiset(
        [(1, "Ann", 1, "a", new_ts), (2, None, 9, None, old_ts)]
    )


def test_late_change_between_unchanged_records_adds_two_versions(spark, export, root):
    jan, feb, mar = (datetime(2021, month, 1) for month in (1, 2, 3))

    def make_row(product_id, price, ts):
        return product_id, "Tea", 1, None, Decimal(price), "untracked " + str(ts), ts

    first_batch = [
        make_row(1, 5, jan),
        make_row(1, 4, jan),
        make_row(1, 5, mar),
        make_row(2, 1, jan),
        make_row(2, 9, None),
    ]
    assert merge_products(spark, export(products=first_batch), root).count() == 2
    history_df = merge_products(spark, export(products=[make_row(1, 7, feb)]), root)
    assert as_multiset(
        history_df.drop("product_name", "aisle_id", "department_id")
    ) == as_multiset(
        [
            (1, 1, 5, jan, feb),
            (1, 2, 7, feb, mar),
            (1, 3, 5, mar, None),
            (2, 1, 1, jan, None),
        ]
    )


def test_order_facts_do_not_depend_on_batching(spark, root, many_partitions):
    lines = make_edge_case_tables(seed=2)["order_lines"]
    facts = OrderFacts(spark, root)
    for batch in (lines[300:], lines[:20], lines[:350]):
        facts.merge(create_literal_df(spark, batch, SCHEMAS["order_lines"]))
    null_key_lines = {line for line in lines if None in line[:2]}
    expected = max_rows_by_key(
        set(lines) - null_key_lines, key=[0, 1], order=[7, 4, 5, 6, 2, 3]
    )
    assert as_multiset(facts.read()) == as_multiset(expected)
    assert as_multiset(facts.quarantine.read()) == as_multiset(null_key_lines)


def test_newer_response_with_records_replaces_outages_for_store_and_date(
    spark, export, root
):
    def make_response(reply_id, store_id, hour, product_ids, status=200):
        body = json.dumps([{"product_id": product_id} for product_id in product_ids])
        return (
            reply_id,
            store_id,
            date(2021, 5, 8),
            datetime(2021, 5, 8, hour),
            status,
            body,
        )

    first_batch = [make_response(1, 1, 10, [1, 2]), make_response(2, 2, 10, [3, 3])]
    second_batch = [
        make_response(3, 1, 11, [2]),
        make_response(4, 2, 11, []),
        make_response(5, 2, 12, [9], status=500),
    ]
    for batch in (first_batch, second_batch, first_batch):
        history_df = merge_outages(spark, export(stock_feed=batch), root)
    assert as_multiset(
        history_df.select("store_id", "reply_id", "product_id")
    ) == as_multiset([(1, 3, 2), (2, 2, 3)])
