"""Fetch the out-of-stock feed from the stock service, distributing requests across executors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, xxhash64

from tillhouse.functions.nulls import all_not_null
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feed import Feed
from tillhouse.sources.stock_client import StockClient
from tillhouse.sources.tables import SCHEMAS
from tillhouse.storage.ledger import DatePartitionedTable


@dataclass(frozen=True)
class StockService:
    """A feed that fetches responses from the live stock service.

    If `stores`, a DataFrame with a `store_id` column, is given, each store gets its own request,
    so even a single date is parallelized across all `connections`. Otherwise there is one
    chain-wide request per date. `date_format` is the Spark datetime pattern for request dates.
    """

    client: StockClient
    stores: DataFrame | None = None
    connections: int = 8
    date_format: str = "yyyy-MM-dd"

    def replies(self, spark: SparkSession, dates: Sequence[date]) -> DataFrame:
        """Log in eagerly and fetch lazily. Every action refetches, so materialize the result."""
        token = self.client.log_in()
        if self.stores is None:
            stores = spark.range(1).select(lit(None).cast("bigint").alias("store_id"))
        else:
            valid_stores = self.stores.where(all_not_null("store_id"))
            stores = valid_stores.select(col("store_id").cast("bigint")).distinct()
        request_dates = array(*map(lit, dates)).cast("array<date>")
        requests = stores.withColumn("request_date", explode(request_dates))
        date_text = F.date_format("request_date", self.date_format)
        responses = self.ask(requests.withColumn("date_text", date_text), token)
        fallback_id = xxhash64("store_id", "request_date", "fetched_at")
        return responses.withColumn("reply_id", coalesce("reply_id", fallback_id))

    def ask(self, requests: DataFrame, token: str) -> DataFrame:
        """Repartition the requests into one task per connection and fetch their responses."""
        return (
            requests.repartition(self.connections, "request_date", "store_id")
            .sortWithinPartitions("request_date", "store_id")
            .mapInArrow(partial(self.client.fetch, token), SCHEMAS["stock_feed"])
        )


@dataclass(frozen=True)
class RawResponseStore:
    """A source exposing the raw responses in `<root>/replies` as its only table, `stock_feed`."""

    root: str

    def ledger(self, spark: SparkSession) -> DatePartitionedTable:
        return DatePartitionedTable(
            spark, f"{self.root}/replies", SCHEMAS["stock_feed"], "request_date"
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table != "stock_feed":
            raise LookupError(
                f"only stock_feed is kept under {self.root}/replies, not {table}"
            )
        return self.ledger(spark).read()


@dataclass(frozen=True)
class ArchivingFeed:
    """A feed wrapper that archives every raw response, including failures, for feed reports."""

    feed: Feed
    archive: RawResponseStore

    def replies(self, spark: SparkSession, dates: Sequence[date]) -> DataFrame:
        responses = materialize(self.feed.replies(spark, dates))
        self.archive.ledger(spark).append(responses)
        return responses
