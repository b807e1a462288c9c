"""The star schema denormalized into one wide table of order lines, for analysts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.periods import RUN_DATE
from tillhouse.plans import star
from tillhouse.runtime.scratch import resolve_storage_root
from tillhouse.sources.tables import Source, read_order_facts
from tillhouse.storage.warehouse import ParquetWarehouse

# Dimension columns whose names would be ambiguous in one table.
DIMENSION_COLUMN_RENAMES = {
    "dim_clients": {"area": "client_area"},
    "dim_stores": {"area": "store_area", "type": "store_type"},
    "dim_products": {},
}


def denormalize_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Left join the client, store and product attributes onto each order line.

    Dimensions are deduplicated to the first row per key in ascending order, to avoid join fan-out.
    """
    # Lines of the same order share a client and store, so they stay colocated until the last
    # join, and their repeated values compress well in the shuffles.
    order_lines = read_order_facts(spark, source, by_order=True)
    for name, dimension in star.DIMENSIONS.items():
        dim_df = dimension.build(spark, source).withColumnsRenamed(
            DIMENSION_COLUMN_RENAMES[name]
        )
        order_by = [
            asc_nulls_last(column)
            for column in dim_df.columns
            if column != dimension.key
        ]
        deduplicated_df = top_per_group(dim_df, [dimension.key], order_by, 1).drop(
            "place"
        )
        order_lines = lookup_join(order_lines, deduplicated_df, dimension.key, "left")
    return order_lines


def orders_wide(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Publish the wide table to the gold layer alongside the star schema, and return it."""
    warehouse = ParquetWarehouse(spark, f"{resolve_storage_root(spark, root)}/gold")
    warehouse.publish({"orders_wide": denormalize_orders(spark, source)}, run_date)
    return warehouse.read(spark, "orders_wide")


ORDERS_WIDE_SQL = f"""
SELECT f.*, client_name, c.area AS client_area, s.area AS store_area, type AS store_type,
       product_name, department, aisle
FROM ({star.FACTS_ORDERS_SQL}) f
LEFT JOIN (SELECT DISTINCT ON (client_id) * FROM ({star.DIM_CLIENTS_SQL})
           ORDER BY ALL NULLS LAST) c USING (client_id)
LEFT JOIN (SELECT DISTINCT ON (store_id) * FROM ({star.DIM_STORES_SQL})
           ORDER BY ALL NULLS LAST) s USING (store_id)
LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM ({star.DIM_PRODUCTS_SQL})
           ORDER BY ALL NULLS LAST) p USING (product_id)
"""
