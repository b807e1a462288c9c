"""Recommend products that a client has not bought, based on the purchases of similar clients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from tillhouse.functions.dates import day_start
from tillhouse.functions.nulls import all_not_null
from tillhouse.models.embedding import compute_embeddings
from tillhouse.models.evaluation import MetricsStore
from tillhouse.models.fitting import assign_kmeans_clusters
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.sequences import OrderedRows
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.tables import Source, read_table

NUM_CLUSTERS = 12

# Smooth each cluster's purchase rates toward the global rate, weighted as this many clients.
PRIOR_CLIENTS = 20

RANKS_PER_TASK_ROW = 1_000

PURCHASE_KEYS = ["client_id", "product_id"]


def product_recommendations(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2021, 4, 12),
    count: int = 10,
    root: str | None = None,
) -> DataFrame:
    """Return the top `count` products that each client had not bought before `as_of`.

    Clients are clustered by purchase history, and a product's `score` is the smoothed share of
    the cluster that bought it. Purchases on or after `as_of` are held out to count hits, which
    are reported alongside those of a best-seller baseline.
    """
    order_lines = read_table(spark, source, "orders").where(
        all_not_null(*PURCHASE_KEYS, "ordered_at")
    )
    is_before_cutoff = col("ordered_at") < day_start(as_of)
    purchases = materialize(
        order_lines.where(is_before_cutoff).select(PURCHASE_KEYS).distinct()
    )
    holdout = order_lines.where(~is_before_cutoff).select(PURCHASE_KEYS).distinct()

    def recommend_and_evaluate(tastes: int) -> tuple[DataFrame, int]:
        recommendations = materialize(recommend_products(purchases, count, tastes))
        return (
            recommendations,
            recommendations.join(holdout, PURCHASE_KEYS, "left_semi").count(),
        )

    (recommendations, hits), (_, baseline_hits) = run_concurrently(
        spark, recommend_and_evaluate, [NUM_CLUSTERS, 1]
    )
    MetricsStore(spark, root, "product_recommendations").report(
        hits=hits, baseline_hits=baseline_hits
    )
    return recommendations


def recommend_products(purchases: DataFrame, count: int, tastes: int) -> DataFrame:
    """Build per-client recommendations from a materialized table of distinct purchases.

    `tastes` is the number of client clusters. A single cluster ranks by overall popularity.
    """
    clients = purchases.groupBy("client_id").agg(F.count("*").alias("bought"))
    if tastes == 1:
        clients = clients.withColumn("cluster", lit(0))
    else:
        embeddings = compute_embeddings(purchases, "client_id", "product_id", steps=2)
        clusters = assign_kmeans_clusters(
            embeddings, "client_id", tastes, iterations=10
        )
        clients = clients.join(_prevent_broadcast(clusters), "client_id")
    clients = materialize(clients)
    ranked_products = _rank_products(purchases, clients, tastes)
    # At least `count` of a cluster's top `bought + count` products are new to the client. Stopping
    # at that rank is therefore exact, and yields about as many candidates as there are purchases.
    max_rank = col("bought") + count
    chunk_start = explode(sequence(lit(1), max_rank, lit(RANKS_PER_TASK_ROW)))
    chunk_end = least(col("first") + RANKS_PER_TASK_ROW - 1, max_rank)
    candidate_ranks = (
        clients.withColumn("first", chunk_start)
        .repartition("client_id", "first")
        .select(
            "client_id", "cluster", explode(sequence("first", chunk_end)).alias("rank")
        )
    )
    candidates = lookup_join(
        candidate_ranks, _prevent_broadcast(ranked_products), ["cluster", "rank"]
    )
    unpurchased = candidates.join(
        _prevent_broadcast(purchases), PURCHASE_KEYS, "left_anti"
    )
    top_products = top_per_group(unpurchased, ["client_id"], ["rank"], count)
    return top_products.select("client_id", "place", "product_id", "score")


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates an input's size from its underlying files. Clients compress to a few bytes
    each, so they look small enough to broadcast even after being exploded to one row per rank.
    """
    return df.hint("merge")


def _rank_products(purchases: DataFrame, clients: DataFrame, tastes: int) -> DataFrame:
    """Compute the `score` and `rank` of every product within each cluster."""
    cluster_sizes = dict(clients.groupBy("cluster").count().collect())
    prior_buyers = F.count("*") * (PRIOR_CLIENTS / max(sum(cluster_sizes.values()), 1))
    smoothed_shares = [
        (count_if(col("cluster") == cluster_id) + prior_buyers)
        / (cluster_sizes.get(cluster_id, 0) + PRIOR_CLIENTS)
        for cluster_id in range(tastes)
    ]
    scores = (
        lookup_join(purchases, _prevent_broadcast(clients), "client_id")
        .groupBy("product_id")
        .agg(array(*smoothed_shares).alias("shares"))
        .select("product_id", posexplode("shares").alias("cluster", "score"))
        .withColumn("order", -col("score"))
    )
    ordered = OrderedRows.of(scores, ["cluster"], ["order", "product_id"])
    return ordered.scan(sums={"rank": lit(1)}).rows.drop("order")
