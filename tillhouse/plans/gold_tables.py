"""Refresh selected warehouse tables, loading only the sources they need, and read them back."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.profiling import column_counts
from tillhouse.periods import RUN_DATE
from tillhouse.plans import star
from tillhouse.plans.bronze import EmptyExtractError
from tillhouse.plans.refresh import DailyLoad
from tillhouse.runtime.frames import union_all
from tillhouse.sources.feed import FEED_RECORDS_SQL
from tillhouse.sources.tables import Source
from tillhouse.storage.lake import Lake
from tillhouse.storage.warehouse import ParquetWarehouse, Warehouse

log = logging.getLogger(__name__)


def refresh_table(load: DailyLoad, table: str, run_date: date) -> DataFrame:
    """Run the bronze, silver and gold stages for one gold table and return the published table."""
    load.run(run_date, [table])
    published_df = load.warehouse.read(load.lake.spark, table)
    return (
        published_df.orderBy(star.DIMENSIONS[table].key)
        if table in star.DIMENSIONS
        else published_df
    )


def dim_clients(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Publish the client dimension, including each client's area name."""
    return refresh_table(DailyLoad.at(spark, source, root), "dim_clients", run_date)


def dim_stores(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Publish the store dimension, including each store's area and type."""
    return refresh_table(DailyLoad.at(spark, source, root), "dim_stores", run_date)


def dim_products(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Publish the product dimension, including each product's department and aisle."""
    return refresh_table(DailyLoad.at(spark, source, root), "dim_products", run_date)


def facts_orders(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Publish the order lines with all source columns, dropping exact duplicates."""
    return refresh_table(DailyLoad.at(spark, source, root), "facts_orders", run_date)


def facts_out_of_stock(
    spark: SparkSession,
    source: Source,
    run_dates: Sequence[date] = (RUN_DATE - timedelta(days=1), RUN_DATE),
    root: str | None = None,
) -> DataFrame:
    """Publish each date's out-of-stock records in turn, overwriting the gold table each time.

    Earlier dates remain in silver. A date without records leaves the table unchanged.
    """
    load = DailyLoad.at(spark, source, root)
    for run_date in run_dates:
        try:
            load.run(run_date, ["facts_out_of_stock"])
        except EmptyExtractError as exc:
            log.warning("facts_out_of_stock is unchanged: %s", exc)
    return load.warehouse.read(spark, "facts_out_of_stock")


def silver_to_gold(
    lake: Lake, run_date: date, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all five gold tables and return row, null and distinct counts for each column.

    Only the run date's silver snapshots are read, regardless of which job wrote them. If one is
    missing, `MissingSnapshotError` is raised before anything is written.
    """
    warehouse = warehouse or ParquetWarehouse(lake.spark, f"{lake.root}/gold")
    star.publish(lake.spark, lake.silver.on(run_date), warehouse, run_date)
    return union_all(
        column_counts(table, warehouse.read(lake.spark, table))
        for table in star.GOLD_TABLES
    )


FACTS_OUT_OF_STOCK_SQL = f"""
WITH {FEED_RECORDS_SQL}
SELECT DISTINCT store_id, date AS oos_date, product_id, reason, substitute_id
FROM records WHERE request_date = DATE '{RUN_DATE}'
"""
