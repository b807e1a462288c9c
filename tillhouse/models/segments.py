"""Segment clients by the departments they buy from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)

from tillhouse.functions.nulls import all_not_null
from tillhouse.models.evaluation import MetricsStore
from tillhouse.models.fitting import assign_kmeans_clusters, sparse_vector
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import OrderedRows
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.tables import Source, read_order_facts, read_table

KMEANS_RESTARTS = 6


def client_segments(
    spark: SparkSession, source: Source, segments: int = 6, root: str | None = None
) -> DataFrame:
    """Return each client's k-means `segment` and their profile's `distance` from its centroid.

    A profile is the share of the client's order lines in each department. The centroids are
    written to `<root>/models/client_segments/profiles`.
    """
    profiles = materialize(_build_client_profiles(spark, source))
    clusters = assign_kmeans_clusters(
        materialize(_vectorize_profiles(profiles)),
        "client_id",
        segments,
        KMEANS_RESTARTS,
    )
    assignments = materialize(clusters.withColumnRenamed("cluster", "segment"))
    shares = lookup_join(profiles, assignments, "client_id")

    metrics_store = MetricsStore(spark, root, "client_segments")
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("clients"))
    share_totals = shares.groupBy("segment", "department_id").agg(
        F.sum("share").alias("share")
    )
    centroids = lookup_join(share_totals, segment_sizes, "segment").select(
        "segment",
        "clients",
        "department_id",
        (col("share") / col("clients")).alias("mean"),
    )
    centroids.write.mode("overwrite").parquet(f"{metrics_store.folder}/profiles")
    centroids = spark.read.schema(centroids.schema).parquet(
        f"{metrics_store.folder}/profiles"
    )

    # Profiles are sparse, and each missing department adds its squared mean to the squared
    # distance. Their sum is the centroid's squared norm minus the terms of the departments present.
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.pow("mean", 2)).alias("whole")
    )
    partial_distances = (
        lookup_join(shares, centroids, ["segment", "department_id"])
        .groupBy("client_id", "line_count", "segment")
        .agg(
            F.sum(F.pow(col("share") - col("mean"), 2)).alias("squared_gap"),
            F.sum(F.pow("mean", 2)).alias("listed"),
        )
    )
    missing_terms = greatest(F.round(col("whole") - col("listed"), 15), lit(0.0))
    distance = sqrt(col("squared_gap") + missing_terms).alias("distance")
    clients = materialize(
        lookup_join(partial_distances, squared_norms, "segment").select(
            "client_id", "line_count", "segment", distance
        )
    )
    num_clients, mean_squared_distance = clients.agg(
        count("*"), avg(F.pow("distance", 2))
    ).first()
    metrics_store.report(
        clients=num_clients, mean_squared_distance=mean_squared_distance
    )
    return clients


def _build_client_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each client's `line_count` and the `share` of those lines per `department_id`."""
    products = read_table(spark, source, "products").where(
        all_not_null("department_id")
    )
    departments = products.groupBy("product_id").agg(
        F.min("department_id").alias("department_id")
    )
    order_lines = lookup_join(
        read_order_facts(spark, source, "client_id"), departments, "product_id"
    )
    department_counts = order_lines.groupBy("client_id", "department_id").count()
    client_totals = department_counts.groupBy("client_id").agg(
        F.sum("count").alias("line_count")
    )
    share = col("count") / col("line_count")
    return (
        lookup_join(department_counts, client_totals, "client_id")
        .withColumn("share", share)
        .drop("count")
    )


def _vectorize_profiles(profiles: DataFrame) -> DataFrame:
    """Convert profiles to sparse vectors with one dimension per department."""
    departments = OrderedRows.of(
        profiles.select("department_id").distinct(), [], ["department_id"]
    )
    department_indices = departments.scan(sums={"number": lit(1)}).rows
    entries = collect_list(struct((col("number") - 1).alias("axis"), "share"))
    client_entries = (
        lookup_join(profiles, department_indices, "department_id")
        .groupBy("client_id")
        .agg(sort_array(entries).alias("entries"))
    )
    feature_vector = sparse_vector(
        departments.rows.count(), "entries.axis", "entries.share"
    )
    return client_entries.select("client_id", feature_vector.alias("position"))
