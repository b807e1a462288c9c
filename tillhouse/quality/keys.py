"""Audit the star schema's join keys for dropped rows, orphaned foreign keys and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import star
from tillhouse.runtime.frames import union_all
from tillhouse.sources.tables import EXPORT_NAMES, Source, read_order_facts, read_table


def dimension_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Count the source rows that each dimension silently drops, by ID and unmatched lookup."""

    def find_unmatched_rows(
        name: str, dimension: star.Dimension, lookup: str
    ) -> DataFrame:
        source_df = read_table(spark, source, dimension.table)
        foreign_key = star.FOREIGN_KEYS[lookup]
        # Few rows are unmatched, so it is cheaper to deduplicate after the anti join.
        unmatched_df = lookup_join(
            source_df, star.labels(spark, source, lookup), foreign_key, "left_anti"
        )
        return unmatched_df.distinct().select(
            lit(name).alias("dimension"),
            col(dimension.source_key).alias("source_id"),
            lit(lookup).alias("lookup_kind"),
            col(foreign_key).alias("lookup_id"),
        )

    rejected_df = union_all(
        find_unmatched_rows(name, dimension, lookup)
        for name, dimension in star.DIMENSIONS.items()
        for lookup in dimension.lookups
    )
    return rejected_df.groupBy(*rejected_df.columns).agg(
        count("*").alias("source_rows")
    )


def dangling_fact_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orphaned client, store and product keys in the order facts, with their cause."""
    group_columns = ["dimension", "key_value"]
    foreign_keys = [
        struct(lit(name).alias("dimension"), col(dimension.key).alias("key_value"))
        for name, dimension in star.DIMENSIONS.items()
    ]
    key_dfs = [
        read_order_facts(spark, source).select(
            inline(array(*foreign_keys)), lit("facts")
        )
    ]
    for name, dimension in star.DIMENSIONS.items():
        source_df = read_table(spark, source, dimension.table)
        dimension_df = dimension.build(spark, source)
        key_dfs.append(source_df.select(lit(name), dimension.source_key, lit("source")))
        key_dfs.append(dimension_df.select(lit(name), dimension.key, lit("dimension")))
    # A single aggregation over all key occurrences avoids six joins against the fact table.
    key_stats_df = (
        union_all(df.toDF(*group_columns, "seen_in") for df in key_dfs)
        .groupBy(*group_columns)
        .agg(
            count_if(col("seen_in") == "facts").alias("fact_rows"),
            bool_or(col("seen_in") == "source").alias("in_source"),
            bool_or(col("seen_in") == "dimension").alias("in_dimension"),
        )
    )
    cause = (
        when(col("key_value").isNull(), "null_key")
        .when(~col("in_source"), "not_in_source")
        .when(~col("in_dimension"), "dropped_by_join")
    )
    fact_keys_df = key_stats_df.where(col("fact_rows") > 0)
    return fact_keys_df.select(*group_columns, cause.alias("cause"), "fact_rows").where(
        all_not_null("cause")
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return `versions` and `differing_columns` for each `key_value` with several distinct rows."""
    version_count = count("*")
    differing_columns = [
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, version_count - 1),
            name,
        )
        for name in sorted(set(df.columns) - {key})
    ]
    return (
        df.where(all_not_null(key))
        .distinct()
        .groupBy(col(key).alias("key_value"))
        .agg(
            version_count.alias("versions"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .where(col("versions") > 1)
    )


def conflicting_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the IDs that still have multiple rows after deduplication, causing join fan-out."""
    return union_all(
        find_key_conflicts(
            read_table(spark, source, dimension.table), dimension.source_key
        ).select(
            lit(EXPORT_NAMES.get(dimension.table, dimension.table)).alias("table_name"),
            "*",
        )
        for dimension in star.DIMENSIONS.values()
    )


DIMENSION_REJECTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM shoppers), s AS (SELECT DISTINCT * FROM stores),
p AS (SELECT DISTINCT * FROM products),
needs (dimension, source_id, lookup_kind, lookup_id) AS (
    SELECT 'dim_clients', id, 'location_areas', location_area_id FROM c
    UNION ALL SELECT 'dim_stores', store_id, 'store_types', store_type_id FROM s
    UNION ALL SELECT 'dim_stores', store_id, 'location_areas', location_area_id FROM s
    UNION ALL SELECT 'dim_products', product_id, 'aisles', aisle_id FROM p
    UNION ALL SELECT 'dim_products', product_id, 'departments', department_id FROM p
)
SELECT *, count(*) AS source_rows FROM needs n
WHERE NOT EXISTS (FROM lookups l WHERE l.kind = n.lookup_kind AND l.lookup_id = n.lookup_id)
GROUP BY ALL
"""

DANGLING_FACT_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {key} AS key_value,
           CASE WHEN {key} IS NULL THEN 'null_key'
                WHEN {key} IN ({source_ids_sql}) THEN 'dropped_by_join'
                ELSE 'not_in_source' END AS cause,
           count(*) AS fact_rows
    FROM ({star.FACTS_ORDERS_SQL}) f
    WHERE NOT EXISTS (FROM ({dimension_sql}) d WHERE d.{key} = f.{key})
    GROUP BY {key}
    """
    for name, key, source_ids_sql, dimension_sql in (
        ("dim_clients", "client_id", "SELECT id FROM shoppers", star.DIM_CLIENTS_SQL),
        ("dim_stores", "store_id", "SELECT store_id FROM stores", star.DIM_STORES_SQL),
        (
            "dim_products",
            "product_id",
            "SELECT product_id FROM products",
            star.DIM_PRODUCTS_SQL,
        ),
    )
)

CONFLICTING_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, key_value, max(versions) AS versions,
           string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
    FROM (
        SELECT {key}::BIGINT AS key_value, column_name, count(*) AS versions
        FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM {table} WHERE {key} IS NOT NULL)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ({key}))))
        GROUP BY ALL HAVING count(DISTINCT [value]) > 1
    )
    GROUP BY key_value
    """
    for table, key in (
        ("shoppers", "id"),
        ("products", "product_id"),
        ("stores", "store_id"),
    )
)
