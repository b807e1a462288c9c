"""Flag sales of products that their store reported as out of stock on that day."""

from __future__ import annotations

from functools import cached_property, partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import staged
from tillhouse.sources.feed import RECORD_FIELDS, parse_dated_records
from tillhouse.storage.ledger import DatePartitionedTable
from tillhouse.streaming.job import StreamJob

OUTAGE_KEYS = ["product_id", "store_id", "oos_date"]
OUTAGE_SCHEMA = "product_id bigint, store_id bigint, oos_date date"
SALE_SCHEMA = f"order_id bigint, {OUTAGE_SCHEMA}"
OUTAGE_FIELDS = {name: RECORD_FIELDS[name] for name in ("date", "product_id")}


class OrdersDuringOutage(StreamJob):
    """Emit one alert per order, product, store and day, whether the sale or outage arrives first.

    A stream-stream join without a watermark would keep every sale in executor state indefinitely.
    Instead, each side is stored in a date-partitioned table, and new rows on one side are joined
    only to the matching dates, stores and products on the other.
    """

    name = "orders_during_outage"

    @cached_property
    def sales(self) -> DatePartitionedTable:
        return self._ledger(f"state/{self.name}/sales", SALE_SCHEMA)

    @cached_property
    def outages(self) -> DatePartitionedTable:
        return self._ledger(f"state/{self.name}/outages", OUTAGE_SCHEMA)

    @cached_property
    def alerts(self) -> DatePartitionedTable:
        return self._ledger(f"alerts/{self.name}", SALE_SCHEMA)

    def stream(self) -> DataFrame:
        """Union sales and outages into one stream, where outage rows have a null `order_id`."""
        sales = (
            self.arrivals("order_lines")
            .where(col("quantity") > 0)
            .withColumn("oos_date", to_date("ordered_at"))
            .select("order_id", *OUTAGE_KEYS)
            .where(all_not_null("order_id", *OUTAGE_KEYS))
        )
        outages = parse_dated_records(
            self.arrivals("stock_feed"), OUTAGE_FIELDS
        ).select(OUTAGE_KEYS)
        return sales.unionByName(outages, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            new_sales = staged_df.where(col("order_id").isNotNull())
            new_outages = staged_df.where(col("order_id").isNull())
            sides = [new_sales, new_outages]
            sale_bounds, outage_bounds = run_concurrently(
                self.spark, self.outages.extent_of, sides
            )
            # Duplicates in the two state tables are harmless because the alerts are deduplicated.
            self.outages.append(new_outages)
            matches = _filter_sales_during_outages(
                new_sales, self.outages.within(sale_bounds)
            ).unionByName(
                _filter_sales_during_outages(
                    self.sales.within(outage_bounds), new_outages
                )
            )
            with staged(matches) as alerts:
                # Append new sales only after the join, so they match the new outages just once.
                writes = [
                    partial(self.sales.append, new_sales),
                    partial(self.alerts.add, alerts),
                ]
                run_concurrently(self.spark, call, writes)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _ledger(self, folder: str, schema: str) -> DatePartitionedTable:
        sort_by = ["store_id", "product_id"]
        return DatePartitionedTable(
            self.spark, f"{self.root}/{folder}", schema, "oos_date", sort_by
        )


def _filter_sales_during_outages(sales: DataFrame, outages: DataFrame) -> DataFrame:
    """Return the sales that match an outage. Matches are rare, so use a hash join to skip sorting."""
    return null_safe_semi_join(sales, outages.hint("shuffle_hash"), OUTAGE_KEYS)
