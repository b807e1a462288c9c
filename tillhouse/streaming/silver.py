"""Load the stock feed and order lines into silver as they arrive, instead of in a daily batch."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, to_date, when

from tillhouse.runtime.files import FileSystem
from tillhouse.runtime.frames import repartition_small_scan
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import staged
from tillhouse.sources.feed import (
    ERROR_OUTCOMES,
    FEED_TABLE,
    RECORD_FIELDS,
    Fields,
    classify_responses,
)
from tillhouse.sources.tables import SCHEMAS
from tillhouse.storage.keyed_table import KeyedTable
from tillhouse.storage.lake import Lake, Layer, MissingSnapshotError
from tillhouse.storage.ledger import DatePartitionedTable
from tillhouse.streaming.job import StreamJob

STREAMED_ORDERS = "silver/order_lines"


@dataclass
class FeedToSilver(StreamJob):
    """Write deduplicated out-of-stock records by run date to the silver snapshots that feed gold.

    Failed and malformed responses are quarantined in `rejected` with their full body.
    """

    name = "feed_to_silver"
    fields: Fields = field(default_factory=RECORD_FIELDS.copy, kw_only=True)

    @cached_property
    def silver(self) -> Layer:
        return Lake(self.spark, self.root).silver

    @cached_property
    def records(self) -> DatePartitionedTable:
        columns = {"run_date": "date", "store_id": "bigint", **self.fields}
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in columns.items()
        )
        return DatePartitionedTable(
            self.spark, self.silver.path(FEED_TABLE), schema, "run_date", ["store_id"]
        )

    @cached_property
    def rejected(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/quarantine/stock_replies", ["reply_id"]
        )

    def stream(self) -> DataFrame:
        return self.arrivals("stock_feed")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        classified = classify_responses(
            repartition_small_scan(batch_df, "reply_id"), self.fields
        )
        error_body = when(col("outcome").isin(*ERROR_OUTCOMES), col("body"))
        with staged(classified.withColumn("body", error_body)) as responses:
            run_concurrently(
                self.spark, lambda step: step(responses), [self._keep, self._reject]
            )

    def read(self) -> DataFrame:
        return self.records.read()

    def _keep(self, responses: DataFrame) -> None:
        records = responses.select(
            col("request_date").alias("run_date"), inline("records")
        )
        run_dates = self.records.add(records)
        uncommitted_dates = [
            day for day in run_dates if not self.silver.has(FEED_TABLE, day)
        ]
        self.silver.finish(
            FEED_TABLE, uncommitted_dates, records.drop("run_date").schema
        )

    def _reject(self, responses: DataFrame) -> None:
        error_responses = responses.where(col("outcome").isin(*ERROR_OUTCOMES)).drop(
            "records"
        )
        self.rejected.merge(error_responses, lambda df: df.distinct())


class OrdersToSilver(StreamJob):
    """Write deduplicated order lines to silver, partitioned by the date they were recorded.

    Reports and the daily load read them through `StreamedOrders`.
    """

    name = "orders_to_silver"

    @cached_property
    def lines(self) -> DatePartitionedTable:
        return open_order_lines_table(self.spark, f"{self.root}/{STREAMED_ORDERS}")

    def stream(self) -> DataFrame:
        return self.arrivals("order_lines").withColumn(
            "run_date", to_date("recorded_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.add(batch_df)

    def read(self) -> DataFrame:
        return self.lines.read()


@dataclass(frozen=True)
class StreamedOrders:
    """A source that exposes the `OrdersToSilver` output under `root` as its only table, `orders`.

    If `until` is set, lines recorded after that date are excluded.
    """

    root: str
    until: date | None = None
    deduplicated: ClassVar[bool] = True

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        path = f"{self.root}/{STREAMED_ORDERS}"
        if table != "orders" or not FileSystem(spark, path).exists(path):
            raise MissingSnapshotError(f"no stream has stored {table} at {path}")
        lines = open_order_lines_table(spark, path).read()
        if self.until:
            lines = lines.where(
                col("run_date").isNull() | (col("run_date") <= self.until)
            )
        return lines.drop("run_date")


def open_order_lines_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the order lines table, partitioned by `run_date` and sorted by `recorded_at`.

    The secondary sort key, `order_id`, distinguishes lines with a null `recorded_at`.
    """
    schema = f"{SCHEMAS['order_lines']}, run_date date"
    return DatePartitionedTable(
        spark, path, schema, "run_date", ["recorded_at", "order_id"]
    )
