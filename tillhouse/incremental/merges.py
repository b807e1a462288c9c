"""Merge a batch of changes into an incremental table and return the updated table.

`changes` holds the new and updated rows, along with the full lookup tables they reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.clients import CurrentClients
from tillhouse.incremental.orders import OrderFacts
from tillhouse.incremental.products import ProductHistory
from tillhouse.incremental.stock import OutOfStockHistory
from tillhouse.sources.feed import read_archived_responses
from tillhouse.sources.tables import Source, read_table, read_table_all_columns


def merge_clients(spark: SparkSession, changes: Source, root: str) -> DataFrame:
    """Upsert clients, keeping the latest record for each."""
    clients = CurrentClients(spark, root)
    areas = read_table(spark, changes, "location_areas")
    clients.merge(read_table(spark, changes, "clients"), areas)
    return clients.read()


def merge_products(spark: SparkSession, changes: Source, root: str) -> DataFrame:
    """Merge product changes into the SCD Type 2 history, with one row per validity period."""
    history = ProductHistory(spark, root)
    history.merge(read_table(spark, changes, "products"))
    return history.read()


def merge_orders(spark: SparkSession, changes: Source, root: str) -> DataFrame:
    """Upsert order lines, keeping the latest record for each."""
    facts = OrderFacts(spark, root)
    facts.merge(read_table_all_columns(spark, changes, "orders"))
    return facts.read()


def merge_outages(spark: SparkSession, changes: Source, root: str) -> DataFrame:
    """Merge out-of-stock reports, keeping the latest for each store and day."""
    history = OutOfStockHistory(spark, root)
    history.merge(read_archived_responses(spark, changes))
    return history.read()


MERGES = {
    "clients": merge_clients,
    "products": merge_products,
    "orders": merge_orders,
    "out_of_stock": merge_outages,
}
