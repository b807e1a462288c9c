"""Revenue reports updated incrementally as order lines and payments arrive, however late.

Each batch's aggregates are added to the stored totals in the same commit that records its batch ID.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from tillhouse.films.catalog import film_categories
from tillhouse.functions.amounts import line_amount, sum_money, sum_or_zero
from tillhouse.functions.dates import hour_start
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import staged
from tillhouse.sources.tables import Source, read_tables
from tillhouse.storage.keyed_table import KeyedTable
from tillhouse.storage.ledger import DatePartitionedTable
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.silver import open_order_lines_table


class StoreHourlyRevenue(StreamJob):
    """Aggregate deduplicated order lines into line count, units and revenue per store and hour."""

    name = "store_hourly_revenue"

    @cached_property
    def seen(self) -> DatePartitionedTable:
        return open_order_lines_table(self.spark, f"{self.root}/state/{self.name}")

    @cached_property
    def totals(self) -> KeyedTable:
        keys = ["hour_start", "store_id"]
        return KeyedTable(self.spark, f"{self.root}/current/{self.name}", keys)

    def stream(self) -> DataFrame:
        lines = self.arrivals("order_lines").where(
            all_not_null("store_id", "ordered_at")
        )
        # Even late sales have a recent `recorded_at`, so a batch touches few state partitions.
        return lines.withColumn("run_date", to_date("recorded_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            self.seen.unseen(batch_df, self.seen.extent_of(batch_df))
        ) as new_lines:
            increments = new_lines.select(
                "store_id",
                hour_start("ordered_at").alias("hour_start"),
                lit(1).alias("line_count"),
                col("quantity").alias("units"),
                line_amount().alias("revenue"),
            )
            # Commit the totals first. On replay, either nothing was written, or the totals are
            # committed under this batch ID and only the deduplication state is left to update.
            self.totals.merge(increments, _aggregate_hourly_totals, batch=str(batch_id))
            self.seen.append(new_lines)

    def read(self) -> DataFrame:
        return self.totals.read()


@dataclass
class CategoryRevenue(StreamJob):
    """Aggregate payment count and revenue per film category.

    `catalog` provides the static rental, inventory and category tables. They are joined once and
    stored by `rental_id`, so a batch reads only the files that contain its rentals.
    """

    name = "category_revenue"
    catalog: Source = field(kw_only=True)

    @cached_property
    def totals(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/current/{self.name}", ["category_name"]
        )

    @cached_property
    def rental_categories(self) -> KeyedTable:
        table = KeyedTable(self.spark, f"{self.root}/state/{self.name}", ["rental_id"])
        if not table.exists():
            rental, inventory = read_tables(
                self.spark, self.catalog, "rental", "inventory"
            )
            films = lookup_join(
                rental, inventory.select("inventory_id", "film_id"), "inventory_id"
            )
            enriched = lookup_join(
                films, film_categories(self.spark, self.catalog), "film_id"
            )
            table.merge(enriched.select("rental_id", "category_name"))
        return table

    def stream(self) -> DataFrame:
        return self.arrivals("payment").select("rental_id", "amount")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rental_totals = batch_df.groupBy("rental_id").agg(
            count("amount").alias("payment_count"), F.sum("amount").alias("revenue")
        )
        increments = lookup_join(
            self.rental_categories.read(near=batch_df), rental_totals, "rental_id"
        )
        self.totals.merge(increments, _aggregate_category_totals, batch=str(batch_id))

    def read(self) -> DataFrame:
        return self.totals.read()


def _aggregate_hourly_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("store_id", "hour_start").agg(
        F.sum("line_count").alias("line_count"),
        sum_or_zero("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )


def _aggregate_category_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("category_name").agg(
        F.sum("payment_count").alias("payment_count"),
        sum_money("revenue").alias("revenue"),
    )
