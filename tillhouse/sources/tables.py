"""Read source tables by their database table names.

Every report takes a `Source`: a directory of Parquet exports, or any object with a `read` method,
such as a `Database` or a daily snapshot of the silver layer.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.repeats import deduplicate_colocated

# Retail database tables ingested by the daily load.
RETAIL_TABLES = (
    "orders",
    "clients",
    "products",
    "stores",
    "aisles",
    "departments",
    "store_types",
    "location_areas",
)

# Export names of the retail tables that grow with business volume.
LARGE_EXPORTS = ("order_lines", "shoppers", "products", "stores")

EXPORT_NAMES = {"orders": "order_lines", "clients": "shoppers"}

# Lookup tables share the `lookups` export; this maps each to its ID and label column names.
LOOKUP_COLUMNS = {
    "aisles": ("aisle_id", "aisle"),
    "departments": ("department_id", "department"),
    "store_types": ("store_type_id", "type"),
    "location_areas": ("area_id", "area"),
    "category": ("category_id", "name"),
}

SCHEMAS = {
    "order_lines": (
        "order_id bigint, product_id bigint, client_id bigint, store_id bigint, quantity int, "
        "unit_price decimal(12,2), ordered_at timestamp_ntz, recorded_at timestamp_ntz"
    ),
    "stock_feed": (
        "reply_id bigint, store_id bigint, request_date date, fetched_at timestamp_ntz, "
        "status int, body string"
    ),
    "shoppers": (
        "id bigint, fullname string, location_area_id bigint, email string, "
        "loyalty_code string, updated_at timestamp_ntz"
    ),
    "products": (
        "product_id bigint, product_name string, aisle_id bigint, department_id bigint, "
        "list_price decimal(12,2), description string, updated_at timestamp_ntz"
    ),
    "stores": "store_id bigint, store_type_id bigint, location_area_id bigint",
    "lookups": "lookup_id bigint, kind string, label string",
    "actor": "actor_id bigint, first_name string, last_name string",
    "film_actor": "actor_id bigint, film_id bigint",
    "film_category": "film_id bigint, category_id bigint",
    "inventory": "inventory_id bigint, film_id bigint",
    "rental": (
        "rental_id bigint, inventory_id bigint, customer_id bigint, rented_at timestamp_ntz, "
        "returned_at timestamp_ntz"
    ),
    "payment": "payment_id bigint, rental_id bigint, amount decimal(12,2), paid_at timestamp_ntz",
}


class TableSource(Protocol):
    def read(self, spark: SparkSession, table: str) -> DataFrame: ...


Source = str | os.PathLike | TableSource


@dataclass(frozen=True)
class ParquetExport:
    """A source backed by a directory with one `<name>.parquet` per table.

    Schemas are inferred from the files by default. With `known_columns`, they are taken from
    `SCHEMAS`, which avoids one Spark job per table to read the file footers.
    """

    folder: str | os.PathLike
    known_columns: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table in LOOKUP_COLUMNS:
            lookups = spark.read.schema(SCHEMAS["lookups"]).parquet(
                self._path("lookups")
            )
            lookup_df = lookups.where(col("kind") == table).select("lookup_id", "label")
            return lookup_df.toDF(*LOOKUP_COLUMNS[table])
        export_name = EXPORT_NAMES.get(table, table)
        reader = (
            spark.read.schema(SCHEMAS[export_name])
            if self.known_columns
            else spark.read
        )
        return reader.parquet(self._path(export_name))

    def _path(self, export_name: str) -> str:
        return f"{os.fspath(self.folder)}/{export_name}.parquet"


@dataclass(frozen=True)
class CompositeSource:
    """A source that reads from `main`, with per-table overrides in `others`."""

    main: Source
    others: Mapping[str, Source]

    @property
    def deduplicated(self) -> bool:
        return getattr(self.others.get("orders", self.main), "deduplicated", False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_table_all_columns(spark, self.others.get(table, self.main), table)


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table from a source by its table name or export name."""
    if isinstance(source, str | os.PathLike):
        source = ParquetExport(source, known_columns=True)
    export_to_table = {export: name for name, export in EXPORT_NAMES.items()}
    return source.read(spark, export_to_table.get(table, table))


def read_table_all_columns(
    spark: SparkSession, source: Source, table: str
) -> DataFrame:
    """Like `read_table`, but include columns that are not declared in `SCHEMAS`."""
    is_path = isinstance(source, str | os.PathLike)
    return read_table(spark, ParquetExport(source) if is_path else source, table)


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def read_order_facts(
    spark: SparkSession, source: Source, *required_columns: str, by_order: bool = False
) -> DataFrame:
    """Read order lines, dropping exact duplicates and rows with a null in `required_columns`.

    A source marked `deduplicated`, such as silver, skips the full-row shuffle and allows column
    pruning. With `by_order`, the deduplication shuffle colocates the lines of each order, which
    helps when full rows are shuffled again downstream.
    """
    order_lines = read_table(spark, source, "orders").where(
        all_not_null(*required_columns)
    )
    if getattr(source, "deduplicated", False):
        return order_lines
    return deduplicate_colocated(order_lines) if by_order else order_lines.distinct()
