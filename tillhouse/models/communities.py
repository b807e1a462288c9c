"""Detect communities of co-purchased products and compare them with aisle assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.nulls import all_not_null
from tillhouse.models.evaluation import MetricsStore
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.modularity import find_communities, modularity
from tillhouse.retail.baskets import basket_contents
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.tables import Source, read_tables


def product_communities(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Assign each product to a community, identified by the community's minimum product id.

    The number of communities is inferred from the baskets. Product pairs are never generated, and
    a product never bought with another forms a singleton community.

    `aisle_share` is the fraction of the product's aisle that is in the same community: a low value
    indicates a product shelved away from the products it is bought with.
    """
    order_lines, products = read_tables(spark, source, "orders", "products")
    basket_items = materialize(basket_contents(spark, source).toDF("group", "item"))
    assignments = find_communities(basket_items)
    members = assignments.select(col("item").alias("product_id"), "community")
    communities = members.groupBy("community").agg(
        F.min("product_id").alias("community_id"), count("*").alias("community_size")
    )
    MetricsStore(spark, root, "product_communities").report(
        communities=communities.count(),
        modularity=modularity(basket_items, assignments),
    )
    enriched_members = lookup_join(members, communities, "community")
    product_aisles = (
        products.select("product_id", "aisle_id")
        .unionByName(order_lines.select("product_id"), allowMissingColumns=True)
        .where(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.min("aisle_id").alias("aisle_id"))
    )
    assigned_products = product_aisles.join(
        enriched_members, "product_id", "left"
    ).select(
        "product_id",
        coalesce("community_id", "product_id").alias("community_id"),
        coalesce("community_size", lit(1)).alias("community_size"),
        "aisle_id",
    )
    return _add_aisle_share(materialize(assigned_products))


def _add_aisle_share(products: DataFrame) -> DataFrame:
    aisle_counts = products.groupBy("aisle_id").agg(count("*").alias("in_aisle"))
    aisle_community_counts = products.groupBy("aisle_id", "community_id").agg(
        count("*").alias("alike")
    )
    shares = lookup_join(aisle_community_counts, aisle_counts, "aisle_id").select(
        "aisle_id",
        "community_id",
        (col("alike") / col("in_aisle")).alias("aisle_share"),
    )
    return lookup_join(products, shares, ["aisle_id", "community_id"], "left")
