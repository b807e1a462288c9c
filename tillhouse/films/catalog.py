"""Per-film aggregates shared by the rental reports.

Rentals and payments are pre-aggregated to one row per film before joining to actors or
categories, so bridge table joins fan out film rows rather than individual events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.tables import Source, read_table, read_tables


def actor_name() -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return concat("first_name", lit(" "), "last_name").alias("actor_name")


def rentals_per_film(spark: SparkSession, source: Source) -> DataFrame:
    """Return `num_rentals` for each rented `film_id`."""
    rental, inventory = read_tables(spark, source, "rental", "inventory")
    rentals_per_copy = rental.groupBy("inventory_id").agg(
        count("rental_id").alias("num_rentals")
    )
    joined = rentals_per_copy.join(inventory, "inventory_id")
    return joined.groupBy("film_id").agg(F.sum("num_rentals").alias("num_rentals"))


def payments_per_film(
    source: Source,
    payments: DataFrame,
    group_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Aggregate non-null amounts into `payment_count` and `revenue` by `film_id` and `group_cols`.

    With `how="left"`, payments with no matching film are kept under a null `film_id`.
    """
    rental, inventory = read_tables(
        payments.sparkSession, source, "rental", "inventory"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("payment_count", "revenue")]
    return (
        payments.groupBy("rental_id", *group_cols)
        .agg(count("amount").alias("payment_count"), F.sum("amount").alias("revenue"))
        .join(rental.select("rental_id", "inventory_id"), "rental_id", how)
        .groupBy("inventory_id", *group_cols)
        .agg(*sum_exprs)
        .join(inventory.select("inventory_id", "film_id"), "inventory_id", how)
        .groupBy("film_id", *group_cols)
        .agg(*sum_exprs)
    )


def film_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return `film_id` and `category_name` for each bridge table row, including duplicates."""
    film_category, category = read_tables(spark, source, "film_category", "category")
    names = category.select("category_id", col("name").alias("category_name"))
    return lookup_join(film_category, names, "category_id").select(
        "film_id", "category_name"
    )


def distinct_film_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct pairs of non-null `film_id` and `category_name`."""
    return (
        film_categories(spark, source)
        .where(all_not_null("film_id", "category_name"))
        .distinct()
    )


def distinct_film_actors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct pairs of non-null `film_id` and `actor_id`."""
    film_actor = read_table(spark, source, "film_actor").select("film_id", "actor_id")
    return film_actor.where(all_not_null("film_id", "actor_id")).distinct()
