"""The MLlib steps that the models share, made safe for inputs with nothing to learn from."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tillhouse.runtime.parallel import run_concurrently

# Chances are rounded so that the order in which partitions were summed does not show.
PROBABILITY_DECIMALS = 6

MIN_TASKS = 8
POINTS_PER_TASK = 500_000


def predict_probability(
    examples: DataFrame,
    label: str,
    cases: DataFrame,
    features: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add to `cases` the chance that the boolean `label` is true, by logistic regression.

    If the examples don't show both outcomes, all cases get their smoothed base rate.
    """
    count, positives = examples.agg(F.count("*"), count_if(label)).first()
    if positives in (0, count):
        return cases.withColumn(name, lit((positives + 1) / (count + 2)))
    vector = array_to_vector(array(*features).cast("array<double>")).alias("features")
    model = LogisticRegression(maxIter=25, regParam=0.01, tol=1e-4).fit(
        examples.select(vector, col(label).cast("double").alias("label"))
    )
    # As a plain expression, the model is applied inside generated code.
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(map(mul, features, weights))
    return cases.withColumn(
        name, F.round(1 / (1 + exp(-log_odds)), PROBABILITY_DECIMALS)
    )


def sparse_vector(size: int, indices: str, values: str) -> Column:
    """An MLlib vector from two array columns, made inside the JVM from the vector's JSON form."""
    parts = {"type": 0, "size": size, "indices": col(indices), "values": col(values)}
    vector = struct(*(lit(part).alias(name) for name, part in parts.items()))
    as_json = to_json(struct(vector.alias("vector")))
    return from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]


def assign_kmeans_clusters(
    points: DataFrame, key: str, count: int, restarts: int = 1, iterations: int = 20
) -> DataFrame:
    """A k-means `cluster` number for each `key` of a stored table with a vector `position`.

    K-means can settle on a poor solution, so of several `restarts` the tightest is used.
    """
    rows = points.count()
    if not rows:
        return points.select(key, lit(0).alias("cluster"))
    vectors = points.select(key, col("position").alias("features"))
    # The first centres are picked by position in a partition. Laying the rows out by key makes
    # the result depend on the data alone, not on its order or on the size of the cluster.
    tasks = max(MIN_TASKS, ceil(rows / POINTS_PER_TASK))
    laid_out = vectors.repartition(tasks, key).sortWithinPartitions(key)

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        learner = KMeans(k=count, maxIter=iterations, seed=seed, solver="row")
        return learner.setPredictionCol("cluster").fit(laid_out)

    models = run_concurrently(points.sparkSession, fit, range(restarts))
    best = min(models, key=lambda model: round(model.summary.trainingCost / rows, 9))
    return best.transform(vectors).select(key, "cluster")
