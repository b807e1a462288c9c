"""Streaming jobs match their batch results despite out-of-order rows and a replayed micro-batch."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    as_multiset,
    max_rows_by_key,
    sql_rows,
    write_table,
)
from tillhouse.films.categories import CATEGORY_PAYMENTS_SQL
from tillhouse.periods import RUN_DATE
from tillhouse.plans import star
from tillhouse.plans.gold_tables import FACTS_OUT_OF_STOCK_SQL
from tillhouse.plans.refresh import DailyLoad
from tillhouse.plans.silver import FEED_TO_SILVER_SQL
from tillhouse.sources.feed import FEED_RECORDS_SQL
from tillhouse.streaming.alerts import OrdersDuringOutage
from tillhouse.streaming.products import ProductsUpsert
from tillhouse.streaming.revenue import CategoryRevenue, StoreHourlyRevenue
from tillhouse.streaming.silver import FeedToSilver, OrdersToSilver, StreamedOrders

TABLES = make_edge_case_tables(seed=1)
LINES = set(TABLES["order_lines"])


@pytest.fixture
def run(spark, tmp_path: Path, root):
    """Run a job on two micro-batches, failing the second once between its write and its commit."""

    def write_input_files(tables, part: int) -> None:
        for table in tables:
            rows = random.Random(3).sample(TABLES[table], len(TABLES[table]))
            path = tmp_path / "inbox" / table / f"part{part}.parquet"
            write_table(path, table, rows[part::2])
            # Backdate the second file by a month, since a copied file may keep an old mtime.
            os.utime(path, (path.stat().st_mtime - part * 30 * 86400,) * 2)

    def run_job(job_class, *tables, **job_kwargs):
        class FailingJob(job_class):
            def apply(self, batch, batch_id):
                super().apply(batch, batch_id)
                if batch_id == 1:
                    raise OSError("staged failure")

        job_args = (spark, str(tmp_path / "inbox"), root)
        write_input_files(tables, 0)
        FailingJob(*job_args, **job_kwargs).catch_up()
        write_input_files(tables, 1)
        with pytest.raises(StreamingQueryException, match="staged failure"):
            FailingJob(*job_args, **job_kwargs).catch_up()
        job = job_class(*job_args, **job_kwargs)
        job.catch_up()
        return job

    return run_job


def test_feed_to_silver(spark, run, odd):
    job = run(FeedToSilver, "stock_feed")
    assert_matches_sql(job.read(), odd, FEED_TO_SILVER_SQL)
    rejected_sql = f"""
        WITH {FEED_RECORDS_SQL}
        SELECT reply_id, body FROM stock_feed ANTI JOIN answered USING (reply_id)"""
    assert_matches_sql(
        job.rejected.read().select("reply_id", "body"), odd, rejected_sql
    )
    facts = star.build(spark, job.silver.on(RUN_DATE), "facts_out_of_stock")
    assert_matches_sql(facts, odd, FACTS_OUT_OF_STOCK_SQL)


def test_streamed_orders_load_into_silver_and_gold(spark, run, root):
    expected = [(*line, line[7] and line[7].date()) for line in LINES]
    assert as_multiset(run(OrdersToSilver, "order_lines").read()) == as_multiset(
        expected
    )
    streamed = {"orders": StreamedOrders(root, until=RUN_DATE)}
    load = replace(DailyLoad.at(spark, "/no/such/folder", root), streamed=streamed)
    load.run(RUN_DATE, ["facts_orders"])
    expected_facts = [line for *line, day in expected if day is None or day <= RUN_DATE]
    assert as_multiset(load.warehouse.read(spark, "facts_orders")) == as_multiset(
        expected_facts
    )


def test_store_hourly_revenue(run):
    measures_by_key = defaultdict(list)
    for _, _, _, store, quantity, price, ordered_at, _ in LINES:
        if store is not None and ordered_at is not None:
            hour = ordered_at.replace(minute=0, second=0, microsecond=0)
            measures_by_key[store, hour].append(
                (1, quantity or 0, (quantity or 0) * (price or 0))
            )
    expected = [
        (*key, *map(sum, zip(*measures))) for key, measures in measures_by_key.items()
    ]
    assert as_multiset(run(StoreHourlyRevenue, "order_lines").read()) == as_multiset(
        expected
    )


def test_orders_during_outage(run, odd):
    outages = set(sql_rows(odd, f"WITH {FEED_RECORDS_SQL} FROM outages"))
    expected = {
        (order, product, store, ts.date())
        for order, product, _, store, quantity, _, ts, _ in LINES
        if order
        and ts
        and (quantity or 0) > 0
        and (store, product, ts.date()) in outages
    }
    assert expected
    assert as_multiset(
        run(OrdersDuringOutage, "order_lines", "stock_feed").read()
    ) == as_multiset(expected)


def test_products_upsert(run):
    changes = [(*row[:5], row[6]) for row in TABLES["products"] if row[0] is not None]
    expected = max_rows_by_key(changes, key=[0], order=[5, 1, 2, 3, 4])
    assert as_multiset(run(ProductsUpsert, "products").read()) == as_multiset(expected)


def test_category_revenue(run, odd):
    totals = sql_rows(odd, CATEGORY_PAYMENTS_SQL)
    expected = [(name, count, revenue or 0) for name, count, revenue in totals]
    assert as_multiset(
        run(CategoryRevenue, "payment", catalog=odd).read()
    ) == as_multiset(expected)


def test_category_revenue_joins_catalog_only_once(spark, tmp_path, root, odd):
    for part, catalog in enumerate([odd, "/no/such/folder"]):
        write_table(
            tmp_path / "payment" / f"{part}.parquet",
            "payment",
            TABLES["payment"][part::2],
        )
        job = CategoryRevenue(spark, str(tmp_path), root, catalog=catalog)
        job.catch_up()
    expected = [row[:2] for row in sql_rows(odd, CATEGORY_PAYMENTS_SQL)]
    assert as_multiset(job.read().drop("revenue")) == as_multiset(expected)
