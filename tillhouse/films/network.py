"""Co-star graph analysis and film similarity by audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.films.catalog import distinct_film_actors
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.networks import compute_shortest_distances, page_rank
from tillhouse.operators.pairs import partner_counts
from tillhouse.operators.ranking import sort_by_measure_desc
from tillhouse.operators.similarity import similar_sets
from tillhouse.runtime.frames import create_literal_df
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.tables import Source, read_tables


def actor_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each actor's distance in the co-star graph from the actor with the most films.

    The distance is null for unreachable actors.
    """
    film_actors = _film_actor_memberships(spark, source)
    seed_rows = (
        sort_by_measure_desc(film_actors.groupBy("item").count(), "count", "item")
        .select("item")
        .take(1)
    )
    distances = compute_shortest_distances(
        film_actors, create_literal_df(spark, seed_rows, "item bigint")
    )
    actors = film_actors.select("item").distinct().join(distances, "item", "left")
    centre_id = lit(seed_rows[0].item if seed_rows else None).cast("bigint")
    return actors.select(
        col("item").alias("actor_id"), centre_id.alias("centre_id"), "distance"
    )


def actor_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each actor's co-star count and PageRank, with edges weighted by shared films."""
    film_actors = _film_actor_memberships(spark, source)
    costar_counts, scores = run_concurrently(
        spark, lambda job: job(film_actors), [partner_counts, page_rank]
    )
    return costar_counts.join(scores, "item").toDF("actor_id", "costar_count", "score")


def approx_similar_films(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.5,
    min_audience: int = 5,
) -> DataFrame:
    """Find pairs of films with similar customer sets, by Jaccard similarity.

    The result is exact: the filters that prune join candidates never drop a qualifying pair.
    """
    rental, inventory = read_tables(spark, source, "rental", "inventory")
    film_rentals = lookup_join(
        rental, inventory.select("inventory_id", "film_id"), "inventory_id"
    )
    audiences = film_rentals.where(all_not_null("film_id", "customer_id")).select(
        "film_id", "customer_id"
    )
    pairs = similar_sets(
        materialize(audiences.distinct().toDF("set_id", "element")),
        min_similarity,
        min_audience,
    )
    return pairs.toDF("film_a", "film_b", "shared_customers", "similarity")


def _film_actor_memberships(spark: SparkSession, source: Source) -> DataFrame:
    return materialize(distinct_film_actors(spark, source).toDF("group", "item"))


ACTOR_SEPARATION_SQL = """
WITH RECURSIVE roles AS MATERIALIZED (
    SELECT DISTINCT * FROM film_actor WHERE actor_id IS NOT NULL AND film_id IS NOT NULL
), centre AS MATERIALIZED (
    SELECT actor_id FROM roles GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1
), reached (actor_id, distance) USING KEY (actor_id) AS (
    SELECT actor_id, 0 FROM centre
    UNION ALL
    SELECT DISTINCT b.actor_id, distance + 1
    FROM reached JOIN roles a USING (actor_id) JOIN roles b USING (film_id)
    WHERE b.actor_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT actor_id, (FROM centre) AS centre_id, distance
FROM (SELECT DISTINCT actor_id FROM roles) LEFT JOIN reached USING (actor_id)
"""

SIMILAR_FILMS_SQL = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS size
    FROM (SELECT DISTINCT film_id, customer_id FROM rental JOIN inventory USING (inventory_id)
          WHERE film_id IS NOT NULL AND customer_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS shared_customers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.customer_id = b.customer_id AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.size, b.size
HAVING similarity >= 0.5
"""
