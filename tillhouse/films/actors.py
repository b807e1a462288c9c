"""Actor rankings by rental count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillhouse.films.catalog import (
    actor_name,
    distinct_film_categories,
    rentals_per_film,
    distinct_film_actors,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import sort_by_measure_desc, top_per_group
from tillhouse.operators.sequences import OrderedRows
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.tables import Source, read_table


def top_actors_by_rentals(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top actor names by rental count.

    A rental counts once per `film_actor` row for its film. Results are grouped by name, so actors
    with the same name are combined; `actor_rental_ranking` reports them separately.
    """
    film_actor = read_table(spark, source, "film_actor")
    total_rentals = F.sum("num_rentals").alias("num_rentals")
    rentals_by_name = (
        lookup_join(film_actor, rentals_per_film(spark, source), "film_id")
        .groupBy("actor_id")
        .agg(total_rentals)
        .join(_read_actor_names(spark, source), "actor_id")
        .groupBy("actor_name")
        .agg(total_rentals)
    )
    return sort_by_measure_desc(rentals_by_name, "num_rentals", "actor_name").limit(
        count
    )


def actor_rental_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return each actor's film count, rental count and `place` (ties ranked as in SQL RANK)."""
    actor_totals = (
        lookup_join(
            distinct_film_actors(spark, source),
            rentals_per_film(spark, source),
            "film_id",
            "left",
        )
        .groupBy("actor_id")
        .agg(F.count("*").alias("num_films"), F.sum("num_rentals").alias("num_rentals"))
    )
    joined = _read_actor_names(spark, source).join(actor_totals, "actor_id", "left")
    actors = materialize(joined.fillna({"num_films": 0, "num_rentals": 0}))
    # Sort only the distinct rental counts, since there are far fewer of them than actors.
    histogram = (
        actors.groupBy("num_rentals").count().withColumn("order", -col("num_rentals"))
    )
    cumulative = (
        OrderedRows.of(histogram, [], ["order"])
        .scan(sums={"so_far": col("count")})
        .rows
    )
    ranks = cumulative.select(
        "num_rentals", (col("so_far") - col("count") + 1).alias("place")
    )
    return lookup_join(actors, ranks, "num_rentals")


def top_actors_per_category(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top actors by rental count per category, ignoring duplicate bridge rows."""
    categories = distinct_film_categories(spark, source)
    film_rentals = categories.join(rentals_per_film(spark, source), "film_id")
    totals = (
        lookup_join(distinct_film_actors(spark, source), film_rentals, "film_id")
        .groupBy("category_name", "actor_id")
        .agg(F.sum("num_rentals").alias("num_rentals"))
        .join(_read_actor_names(spark, source), "actor_id")
    )
    ranked = top_per_group(
        totals, ["category_name"], [desc("num_rentals"), "actor_id"], count
    )
    return ranked.select(
        "category_name", "place", "actor_id", "actor_name", "num_rentals"
    )


def _read_actor_names(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "actor").select("actor_id", actor_name())


TOP_ACTORS_BY_RENTALS_SQL = """
SELECT first_name || ' ' || last_name AS actor_name, count(*) AS num_rentals
FROM rental JOIN inventory USING (inventory_id) JOIN film_actor USING (film_id)
JOIN actor USING (actor_id)
GROUP BY actor_name
ORDER BY num_rentals DESC, actor_name NULLS LAST LIMIT 10
"""

ACTOR_RENTAL_RANKING_SQL = """
SELECT actor_id, first_name || ' ' || last_name AS actor_name,
       count(DISTINCT film_id) AS num_films, count(DISTINCT rental_id) AS num_rentals,
       rank() OVER (ORDER BY count(DISTINCT rental_id) DESC) AS place
FROM actor LEFT JOIN film_actor USING (actor_id) LEFT JOIN inventory USING (film_id)
LEFT JOIN rental USING (inventory_id)
GROUP BY actor_id, actor_name
"""

TOP_ACTORS_PER_CATEGORY_SQL = """
SELECT label AS category_name,
       row_number() OVER (PARTITION BY label ORDER BY count(DISTINCT rental_id) DESC, actor_id)::INT
           AS place,
       actor_id, first_name || ' ' || last_name AS actor_name,
       count(DISTINCT rental_id) AS num_rentals
FROM rental JOIN inventory USING (inventory_id) JOIN film_actor USING (film_id)
JOIN actor USING (actor_id) JOIN film_category USING (film_id)
JOIN lookups ON kind = 'category' AND lookup_id = category_id AND label IS NOT NULL
GROUP BY label, actor_id, actor_name
QUALIFY place <= 10
"""
