"""Product dimensions: current state (SCD Type 1) and attribute history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.ranking import greatest_per_key
from tillhouse.operators.sequences import OrderedRows
from tillhouse.storage.keyed_table import KeyedTable

TRACKED_COLUMNS = ["product_name", "aisle_id", "department_id", "list_price"]


class CurrentProducts:
    """Product dimension holding the latest record for each product."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root}/current/products", ["product_id"])

    def merge(self, products: DataFrame) -> None:
        """Upsert products. Entire rows are replaced, so a newer null overwrites a stored value."""
        changes = products.where(all_not_null("product_id")).select(
            "product_id", *TRACKED_COLUMNS, "updated_at"
        )
        self.table.merge(
            changes,
            lambda df: greatest_per_key(
                df, ["product_id"], ["updated_at", *TRACKED_COLUMNS]
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ProductHistory:
    """Type 2 slowly changing dimension with one row per product and validity period.

    All updates, including no-ops, are retained in `saves`. A late-arriving row can fall between
    two identical updates and turn the second into a real change, so the history table alone is
    not enough to handle out-of-order batches correctly.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root}/history/dim_products", ["product_id"])
        self.saves = KeyedTable(
            spark, f"{root}/history/product_saves", ["product_id", "valid_from"]
        )

    def merge(self, products: DataFrame) -> None:
        """Rebuild the versions of the products in this batch, leaving other products unchanged."""
        batch = products.where(all_not_null("product_id", "updated_at")).select(
            "product_id", col("updated_at").alias("valid_from"), *TRACKED_COLUMNS
        )
        self.saves.merge(
            batch, lambda df: greatest_per_key(df, self.saves.keys, TRACKED_COLUMNS)
        )
        self.table.merge(
            product_versions(
                null_safe_semi_join(self.saves.read(), batch, ["product_id"])
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


def product_versions(updates: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions from updates unique on `product_id` and `valid_from`."""
    attributes = struct(*TRACKED_COLUMNS)
    versions = (
        OrderedRows.of(updates, ["product_id"], ["valid_from"])
        .scan(previous={"before": attributes})
        .where(~attributes.eqNullSafe(col("before")))
        .scan(sums={"version": lit(1)}, following={"valid_to": col("valid_from")})
    )
    return versions.rows.select(
        "product_id",
        col("version").cast("int"),
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
    )
