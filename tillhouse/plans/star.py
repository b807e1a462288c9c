"""The star schema: three dimensions and two facts, defined over deduplicated source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.feed import FEED_TABLE
from tillhouse.sources.tables import LOOKUP_COLUMNS, Source, read_table
from tillhouse.storage.warehouse import Warehouse

# Maps each lookup table to the foreign key column that references it.
FOREIGN_KEYS = {
    "aisles": "aisle_id",
    "departments": "department_id",
    "store_types": "store_type_id",
    "location_areas": "location_area_id",
}

# Maps each fact table to its source table and column renames.
FACTS = {
    "facts_orders": ("orders", {}),
    "facts_out_of_stock": (FEED_TABLE, {"date": "oos_date"}),
}


@dataclass(frozen=True)
class Dimension:
    """A source table denormalized with its lookups. `columns` maps output names to source names."""

    table: str
    key: str
    lookups: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def source_key(self) -> str:
        return self.columns[self.key]

    def build(self, spark: SparkSession, source: Source) -> DataFrame:
        """Inner join the lookups. Unmatched rows are dropped, and duplicate IDs cause fan-out."""
        df = read_table(spark, source, self.table)
        base_columns = [
            name for name in self.columns.values() if name not in self.label_columns()
        ]
        df = df.select(
            *base_columns, *(FOREIGN_KEYS[lookup] for lookup in self.lookups)
        )
        for lookup in self.lookups:
            df = lookup_join(df, labels(spark, source, lookup), FOREIGN_KEYS[lookup])
        return df.select(*self.columns.values()).toDF(*self.columns)

    def label_columns(self) -> list[str]:
        return [LOOKUP_COLUMNS[lookup][1] for lookup in self.lookups]


DIMENSIONS = {
    "dim_clients": Dimension(
        table="clients",
        key="client_id",
        lookups=("location_areas",),
        columns={"client_id": "id", "client_name": "fullname", "area": "area"},
    ),
    "dim_stores": Dimension(
        table="stores",
        key="store_id",
        lookups=("store_types", "location_areas"),
        columns={"store_id": "store_id", "area": "area", "type": "type"},
    ),
    "dim_products": Dimension(
        table="products",
        key="product_id",
        lookups=("aisles", "departments"),
        columns={
            name: name for name in ("product_id", "product_name", "department", "aisle")
        },
    ),
}

GOLD_TABLES = (*DIMENSIONS, *FACTS)


def get_source_tables(gold_tables: Sequence[str]) -> list[str]:
    """Return the source tables that the given gold tables depend on."""
    source_tables = set()
    for name in gold_tables:
        if name in FACTS:
            source_tables.add(FACTS[name][0])
        else:
            source_tables.update([DIMENSIONS[name].table, *DIMENSIONS[name].lookups])
    return sorted(source_tables)


def build(spark: SparkSession, silver: Source, gold_table: str) -> DataFrame:
    """Build a gold table. Dimensions are sorted by key; facts retain all silver columns."""
    if gold_table in FACTS:
        table, column_renames = FACTS[gold_table]
        return read_table(spark, silver, table).withColumnsRenamed(column_renames)
    dimension = DIMENSIONS[gold_table]
    return dimension.build(spark, silver).orderBy(*dimension.columns)


def publish(
    spark: SparkSession,
    silver: Source,
    warehouse: Warehouse,
    run_date: date,
    gold_tables: Sequence[str] = GOLD_TABLES,
) -> None:
    """Overwrite the gold tables together. All query plans are resolved before the first write."""
    warehouse.publish(
        {table: build(spark, silver, table) for table in gold_tables}, run_date
    )


def labels(spark: SparkSession, source: Source, lookup: str) -> DataFrame:
    """Return a lookup table's ID and label, with the ID aliased to its foreign key name."""
    id_column, label_column = LOOKUP_COLUMNS[lookup]
    lookup_df = read_table(spark, source, lookup)
    return lookup_df.select(col(id_column).alias(FOREIGN_KEYS[lookup]), label_column)


def get_min_label_per_key(
    spark: SparkSession, source: Source, table: str, key: str, lookup: str
) -> DataFrame:
    """Return the minimum label for each key, so the result can be joined without fan-out."""
    df = read_table(spark, source, table).select(key, FOREIGN_KEYS[lookup])
    label_column = LOOKUP_COLUMNS[lookup][1]
    labelled_df = lookup_join(df, labels(spark, source, lookup), FOREIGN_KEYS[lookup])
    return labelled_df.groupBy(key).agg(F.min(label_column).alias(label_column))


DIM_CLIENTS_SQL = """
SELECT c.id AS client_id, c.fullname AS client_name, a.label AS area
FROM (SELECT DISTINCT * FROM shoppers) c
JOIN (SELECT DISTINCT * FROM lookups) a
  ON a.kind = 'location_areas' AND a.lookup_id = c.location_area_id
"""

DIM_STORES_SQL = """
SELECT s.store_id, a.label AS area, t.label AS type
FROM (SELECT DISTINCT * FROM stores) s
JOIN (SELECT DISTINCT * FROM lookups) t ON t.kind = 'store_types' AND t.lookup_id = s.store_type_id
JOIN (SELECT DISTINCT * FROM lookups) a
  ON a.kind = 'location_areas' AND a.lookup_id = s.location_area_id
"""

DIM_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, d.label AS department, a.label AS aisle
FROM (SELECT DISTINCT * FROM products) p
JOIN (SELECT DISTINCT * FROM lookups) a ON a.kind = 'aisles' AND a.lookup_id = p.aisle_id
JOIN (SELECT DISTINCT * FROM lookups) d ON d.kind = 'departments' AND d.lookup_id = p.department_id
"""

FACTS_ORDERS_SQL = "SELECT DISTINCT * FROM order_lines"
