from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import as_multiset, executed_plan, get_file_mtimes
from tillhouse.operators.validation import (
    Require,
    QuarantineUnless,
    Unique,
    ValidationError,
)
from tillhouse.plans import gold_tables, silver
from tillhouse.plans.backfill import backfill_feed
from tillhouse.plans.bronze import EmptyExtractError
from tillhouse.plans.order_snapshots import (
    order_snapshot_summary,
    rebuild_order_snapshots,
)
from tillhouse.plans.refresh import DailyLoad
from tillhouse.quality.feed_audit import empty_extract_guard
from tillhouse.quality.gate import orders_quarantine, validation_gate
from tillhouse.quality.reconciliation import load_reconciliation
from tillhouse.retail.sales import late_orders_by_day
from tillhouse.sources.feed import RECORD_FIELDS, ReplyArchive
from tillhouse.sources.tables import RETAIL_TABLES, read_order_facts, read_table
from tillhouse.storage.lake import Lake, MissingSnapshotError
from tillhouse.storage.warehouse import ParquetWarehouse

FRIDAY, SATURDAY, SUNDAY = (date(2021, 5, day) for day in (7, 8, 9))


def client(client_id, name, area_id):
    return client_id, name, area_id, None, None, None


def make_response(reply_id, day, body, status=200):
    return reply_id, 1, day, datetime(2021, 5, 9), status, body


def test_dim_clients_drops_orphans_and_keeps_duplicate_ids_in_key_order(spark, export):
    source = export(
        shoppers=[
            client(2, "Bo", 20),
            client(1, "Ann", 10),
            client(1, "Ann", 10),
            client(2, "Bo", 10),
            client(3, "Orphan", 99),
            client(4, "No area", None),
        ],
        lookups=[
            (10, "location_areas", "North"),
            (20, "location_areas", "South"),
            (None, "location_areas", "Nowhere"),
            (99, "aisles", "Not an area"),
        ],
    )
    rows = gold_tables.dim_clients(spark, source).collect()
    assert as_multiset(rows) == as_multiset(
        [(1, "Ann", "North"), (2, "Bo", "North"), (2, "Bo", "South")]
    )
    assert [row.client_id for row in rows] == [1, 2, 2]


def test_facts_preserve_undeclared_columns(spark, tmp_path):
    orders_df = spark.range(2).withColumn("channel", lit("web"))
    orders_df.union(orders_df).write.parquet(f"{tmp_path}/order_lines.parquet")
    assert as_multiset(gold_tables.facts_orders(spark, tmp_path)) == as_multiset(
        [(0, "web"), (1, "web")]
    )


def test_failed_load_resumes_and_preserves_previous_day(spark, odd, root):
    attempts = Counter()

    class FailingLoad(DailyLoad):
        def refine(self, table, run_date):
            attempts[table] += 1
            if table == "orders" or (table == "stores" and attempts[table] == 1):
                raise OSError("staged failure")
            super().refine(table, run_date)

    load = DailyLoad.at(spark, odd, root)
    load.run(SATURDAY)
    with pytest.raises(OSError):
        FailingLoad.at(spark, odd, root).run(SUNDAY)
    assert (attempts["orders"], attempts["stores"], attempts["clients"]) == (2, 2, 1)
    assert set(load.warehouse.run_dates().values()) == {SATURDAY}

    mtimes_before = get_file_mtimes(root)
    replace(load, source="/no/such/folder").run(SUNDAY)
    assert mtimes_before.items() <= get_file_mtimes(root).items()
    assert set(load.warehouse.run_dates().values()) == {SUNDAY}
    assert as_multiset(load.warehouse.read(spark, "facts_orders")) == as_multiset(
        read_order_facts(spark, odd)
    )


def test_silver_is_rebuilt_when_bronze_is_reloaded(spark, export, root):
    areas = [(1, "location_areas", "North")]
    names = []
    for name, reload in [("Ann", False), ("Bo", False), ("Cy", True)]:
        load = DailyLoad.at(
            spark, export(shoppers=[client(1, name, 1)], lookups=areas), root
        )
        load.run(SATURDAY, ["dim_clients"], reload)
        names += [
            row.client_name
            for row in load.warehouse.read(spark, "dim_clients").collect()
        ]
    assert names == ["Ann", "Ann", "Cy"]


def test_empty_feed_extract_fails_before_silver(spark, export, root):
    load = DailyLoad.at(
        spark, export(stock_feed=[make_response(1, SATURDAY, "[]")]), root
    )
    with pytest.raises(EmptyExtractError):
        load.run(SATURDAY)
    assert load.lake.silver.tables() == []


def test_empty_feed_extract_leaves_out_of_stock_facts_unchanged(spark, export, root):
    source = export(
        stock_feed=[
            make_response(1, FRIDAY, '{"product_id": 7}'),
            make_response(2, SATURDAY, "{}"),
        ]
    )
    facts_df = gold_tables.facts_out_of_stock(spark, source, [FRIDAY, SATURDAY], root)
    assert [row.product_id for row in facts_df.collect()] == [7]


def test_missing_snapshot_leaves_gold_unchanged(spark, odd, root):
    load = DailyLoad.at(spark, odd, root)
    load.run(SATURDAY, ["dim_clients"])
    mtimes_before = get_file_mtimes(f"{root}/gold")
    with pytest.raises(MissingSnapshotError):
        load.run_gold(SATURDAY, ["dim_clients", "dim_stores"])
    assert get_file_mtimes(f"{root}/gold") == mtimes_before


def test_warehouse_publish_is_atomic_across_tables(spark, root):
    warehouse = ParquetWarehouse(spark, root)
    warehouse.publish({"one": spark.range(1), "two": spark.range(2)}, FRIDAY)
    failing_df = spark.range(1).select(raise_error("staged").cast("int").alias("id"))
    with pytest.raises(Exception, match="staged"):
        warehouse.publish({"one": spark.range(9), "two": failing_df}, SATURDAY)
    assert [warehouse.read(spark, table).count() for table in ("one", "two")] == [1, 2]


def test_validation_runs_after_deduplication_and_writes_nothing_on_failure(
    spark, export, root
):
    rules = [Unique("one_row_per_id", ["id"]), Require("named", "fullname <> ''")]
    duplicate_source = export(shoppers=[client(1, "Ann", 1)] * 2)
    assert (
        silver.table_to_silver(spark, duplicate_source, rules=rules, root=root).count()
        == 1
    )
    mtimes_before = get_file_mtimes(f"{root}/silver")
    invalid_source = export(
        shoppers=[client(1, "Ann", 1), client(1, None, 1), client(2, "Bo", 1)]
    )
    with pytest.raises(
        ValidationError, match="2 of 3 rows break one_row_per_id.*1 of 3.*named"
    ):
        silver.table_to_silver(spark, invalid_source, rules=rules, root=root)
    assert get_file_mtimes(f"{root}/silver") == mtimes_before


def test_quarantined_rows_are_excluded_from_other_rules_and_gold(spark, export, root):
    rules = {
        "clients": [
            Unique("once", ["id"]),
            QuarantineUnless("nameless", "fullname <> ''"),
        ]
    }
    source = export(
        shoppers=[client(1, "Ann", 1), client(1, None, 1)],
        lookups=[(1, "location_areas", "North")],
    )
    load = DailyLoad.at(spark, source, root, rules=rules)
    load.run(SATURDAY, ["dim_clients"])
    assert load.warehouse.read(spark, "dim_clients").collect() == [(1, "Ann", "North")]
    quarantined_df = load.lake.quarantine.read("clients", SATURDAY)
    assert quarantined_df.collect() == [(*client(1, None, 1), "nameless")]


def test_feed_key_uniqueness_is_checked_per_date(spark, export, root):
    body = '{"product_id": 7}'
    source = export(
        stock_feed=[make_response(1, FRIDAY, body), make_response(2, SUNDAY, body)]
    )
    with pytest.raises(ValidationError):
        silver.feed_to_silver(
            spark, source, [Require("dated", "date IS NOT NULL")], root
        )
    assert not get_file_mtimes(root)
    assert (
        silver.feed_to_silver(
            spark, source, [Unique("once", ["product_id"])], root
        ).count()
        == 2
    )


def test_validation_gate_publishes_valid_tables_and_preserves_other_snapshots(
    spark, export, root
):
    lake = Lake(spark, root)
    lake.silver.write("clients", SATURDAY, spark.range(5))
    source = export(shoppers=[client(None, "Ann", 1)], stores=[(1, 1, 1)] * 2)
    report_df = validation_gate(spark, source, run_date=SATURDAY, root=root)
    assert {row.table_name for row in report_df.where("NOT published").collect()} == {
        "clients"
    }
    assert lake.silver.read("clients", SATURDAY).count() == 5
    assert lake.silver.read("stores", SATURDAY).count() == 1


def test_every_order_line_is_either_quarantined_or_in_silver(spark, odd, root):
    quarantined_df = orders_quarantine(spark, odd, run_date=SATURDAY, root=root)
    valid_df = Lake(spark, root).silver.read("orders", SATURDAY)
    assert as_multiset(quarantined_df.drop("reasons")) + as_multiset(
        valid_df
    ) == as_multiset(read_order_facts(spark, odd))


def test_empty_extract_does_not_overwrite_existing_output(spark, export, root):
    empty_extract_guard(
        spark,
        export(stock_feed=[make_response(1, FRIDAY, '{"reason": "x"}')]),
        root=root,
    )
    mtimes_before = get_file_mtimes(
        Lake(spark, root).bronze.path("out_of_stock", FRIDAY)
    )
    source = export(
        stock_feed=[
            make_response(2, FRIDAY, "[]"),
            make_response(3, FRIDAY, None, status=None),
        ]
    )
    gaps_df = empty_extract_guard(spark, source, FRIDAY, SATURDAY, root)
    assert as_multiset(gaps_df) == as_multiset(
        [(1, FRIDAY, "failed", 2), (1, SATURDAY, "not_requested", 0)]
    )
    assert mtimes_before and mtimes_before.items() <= get_file_mtimes(root).items()


def test_backfill_requests_only_dates_missing_from_silver(spark, export, root):
    body = '[{"product_id": 7}, {"product_id": 7}]'
    source = export(
        stock_feed=[make_response(1, FRIDAY, body), make_response(2, SUNDAY, body)]
    )
    requested_dates = []

    class SpyFeed(ReplyArchive):
        def replies(self, spark, dates):
            requested_dates.append(list(dates))
            return super().replies(spark, dates)

    lake = Lake(spark, root)
    backfill_feed(lake, SpyFeed(source), FRIDAY, FRIDAY)
    friday_mtimes = get_file_mtimes(lake.silver.path("out_of_stock", FRIDAY))
    report_df = backfill_feed(lake, SpyFeed(source), FRIDAY, SUNDAY)
    expected = [(FRIDAY, "kept", 1), (SATURDAY, "no_data", 0), (SUNDAY, "loaded", 1)]
    assert as_multiset(report_df) == as_multiset(expected)
    backfill_feed(lake, SpyFeed(source), FRIDAY, SUNDAY)
    assert requested_dates == [[FRIDAY], [SATURDAY, SUNDAY], [SATURDAY]]
    assert get_file_mtimes(lake.silver.path("out_of_stock", FRIDAY)) == friday_mtimes


def test_reports_on_silver_match_source_and_skip_deduplication(spark, odd, root):
    DailyLoad.at(spark, odd, root).run(SATURDAY, ["facts_orders"])
    report_df = late_orders_by_day(spark, Lake(spark, root).silver.on(SATURDAY))
    assert as_multiset(report_df) == as_multiset(late_orders_by_day(spark, odd))
    plan = executed_plan(report_df)
    assert plan.count("Exchange") == 1 and "unit_price" not in plan


def test_reconciliation_detects_changed_values_when_row_counts_match(
    spark, export, root
):
    def reconcile(store_row, product_id):
        feed = [make_response(1, SATURDAY, f'{{"product_id": {product_id}}}')]
        source = export(stores=[store_row, (2, 1, 1), (2, 1, 1)], stock_feed=feed)
        return {
            row[0]: row[1:]
            for row in load_reconciliation(spark, source, root=root).collect()
        }

    zero_counts = dict.fromkeys(RETAIL_TABLES, (0, 0, 0, 0, 0))
    initial_counts = {"stores": (3, 3, 2, 0, 0), "out_of_stock": (1, 1, 1, 0, 0)}
    assert reconcile((1, 5, None), 7) == zero_counts | initial_counts
    changed_counts = {"stores": (3, 3, 2, 0, 2), "out_of_stock": (1, 1, 1, 0, 2)}
    assert reconcile((1, None, 5), 8) == zero_counts | changed_counts


def test_gold_is_published_from_existing_silver_snapshots(spark, export, root):
    ts = datetime(2021, 5, 8)
    valid_row = (1, 1, 1, 1, 2, Decimal(3), ts, ts)
    invalid_row = (2, 1, 1, 1, 0, None, ts, ts)
    source = export(
        order_lines=[valid_row, invalid_row],
        shoppers=[
            client(1, "Ann", 1),
            client(2, "Ann", 1),
            client(3, None, 1),
            client(4, "Bo", 9),
        ],
        lookups=[(1, "location_areas", "North")],
        stock_feed=[make_response(1, SATURDAY, '{"product_id": 7}')],
    )
    load = DailyLoad.at(spark, source, root)
    with pytest.raises(MissingSnapshotError):
        gold_tables.silver_to_gold(load.lake, SATURDAY)
    assert not get_file_mtimes(root)

    load.run(SATURDAY)
    orders_quarantine(spark, source, run_date=SATURDAY, root=root)
    mtimes_before = get_file_mtimes(f"{root}/silver")
    report = {
        row[:2]: row[2:]
        for row in gold_tables.silver_to_gold(load.lake, SATURDAY).collect()
    }
    assert get_file_mtimes(f"{root}/silver") == mtimes_before
    assert load.warehouse.read(spark, "facts_orders").collect() == [valid_row]
    assert len(report) == 23
    assert report["dim_clients", "client_name"] == (3, 1, 1)
    assert report["dim_stores", "type"] == (0, 0, 0)
    assert report["facts_out_of_stock", "oos_date"] == (1, 1, 0)


def test_adding_or_removing_rules_takes_effect_on_rerun(spark, export, root):
    source = export(
        order_lines=[(1, 1, 1, 1, quantity, None, None, None) for quantity in (2, -5)]
    )
    published_counts = []
    for rules in (
        {},
        {"orders": [QuarantineUnless("positive", "quantity > 0")]},
        {},
        {"orders": []},
    ):
        load = DailyLoad.at(spark, source, root, rules=rules)
        load.run(SATURDAY, ["facts_orders"])
        published_counts.append(load.warehouse.read(spark, "facts_orders").count())
    assert published_counts == [2, 1, 1, 2]
    assert load.lake.quarantine.read("orders", SATURDAY).isEmpty()


def test_empty_extract_guard_ignores_dates_outside_audit_range(spark, export, root):
    source = export(stock_feed=[make_response(1, SATURDAY, '{"product_id": 7}')])
    gaps_df = empty_extract_guard(spark, source, FRIDAY, FRIDAY, root)
    assert gaps_df.collect() == [(1, FRIDAY, "not_requested", 0)]
    assert not get_file_mtimes(root)


def test_declared_feed_fields_and_record_store_id_propagate_to_gold(
    spark, export, root
):
    body = '{"store_id": 4, "date": "2021-05-08", "product_id": 7, "shelf": {"row": 2}}'
    source = export(stock_feed=[(1, None, SATURDAY, datetime(2021, 5, 9), 200, body)])
    fields = {**RECORD_FIELDS, "shelf": "struct<row: int>"}
    load = replace(DailyLoad.at(spark, source, root), feed_fields=fields)
    load.run(SATURDAY, ["facts_out_of_stock"])
    facts_df = load.warehouse.read(spark, "facts_out_of_stock")
    assert facts_df.select("store_id", "oos_date", "shelf.row").collect() == [
        (4, "2021-05-08", 2)
    ]


def test_rebuilt_order_snapshots_contain_rows_recorded_as_of_each_date(
    spark, export, root
):
    timestamps = [None, datetime(2021, 5, 7, 23, 59, 59, 999999), datetime(2021, 5, 8)]
    source = export(
        order_lines=[(1, 1, 1, 1, 2, None, None, ts) for ts in timestamps * 2]
    )
    layer = Lake(spark, root).silver
    rebuild_order_snapshots(
        layer, read_table(spark, source, "orders"), [FRIDAY, SATURDAY]
    )
    summary_df = order_snapshot_summary(layer, [FRIDAY, SATURDAY])
    assert as_multiset(summary_df) == as_multiset(
        [(FRIDAY, 2, 4, timestamps[1], 8), (SATURDAY, 3, 6, timestamps[2], 8)]
    )
