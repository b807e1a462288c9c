"""Keep the current product table up to date from a stream of product changes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.incremental.products import TRACKED_COLUMNS, CurrentProducts
from tillhouse.streaming.job import StreamJob


class ProductsUpsert(StreamJob):
    """Upsert the latest record for each product. Stale and replayed changes have no effect."""

    name = "products_upsert"

    @cached_property
    def products(self) -> CurrentProducts:
        return CurrentProducts(self.spark, self.root)

    def stream(self) -> DataFrame:
        return self.arrivals("products").select(
            "product_id", *TRACKED_COLUMNS, "updated_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.products.merge(batch_df)

    def read(self) -> DataFrame:
        return self.products.read()
