"""Suggest a department from a product's name, to fix incorrect or missing assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    explode,
    min_by,
    struct,
)

from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.text import distinct_words
from tillhouse.models.evaluation import MetricsStore
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import greatest_per_key
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.tables import Source, read_tables


def department_suggestions(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Return each named product's current `department_id` (null if unknown) and `suggested_id`.

    Each word in the name votes for departments in proportion to how many of their other products
    contain it. The product's own label is subtracted from all counts, so there is no label leakage
    and the reported accuracy is that of exact leave-one-out cross-validation.
    """
    products = materialize(_read_labelled_products(spark, source))
    # Append an empty word to every name. It acts as a weak prior favouring larger departments,
    # and is the fallback for names that share no word with any other.
    product_words = products.select(
        "product_id",
        "department_id",
        explode(array_append(distinct_words("product_name"), "")).alias("word"),
    )
    word_counts = (
        product_words.where(all_not_null("department_id"))
        .groupBy("word", col("department_id").alias("candidate"))
        .agg(count("*").alias("there"))
        .withColumn("anywhere", F.sum("there").over(Window.partitionBy("word")))
    )
    label = col("department_id")
    leave_one_out_count = col("there") - label.eqNullSafe(col("candidate")).cast("int")
    leave_one_out_total = col("anywhere") - label.isNotNull().cast("int")
    top_candidates = (
        lookup_join(product_words, word_counts, "word")
        .where(leave_one_out_count > 0)
        .groupBy("product_id", "candidate")
        .agg(
            F.round(F.sum(leave_one_out_count / (leave_one_out_total + 1)), 9).alias(
                "votes"
            )
        )
        .groupBy("product_id")
        .agg(
            min_by("candidate", struct(-col("votes"), "candidate")).alias(
                "suggested_id"
            )
        )
    )
    suggestions = materialize(
        products.drop("product_name").join(top_candidates, "product_id", "left")
    )
    is_correct = label == col("suggested_id")
    n_labelled, n_correct = suggestions.agg(count(label), count_if(is_correct)).first()
    MetricsStore(spark, root, "department_suggestions").report(
        labelled=n_labelled, accuracy=n_correct / n_labelled if n_labelled else None
    )
    return suggestions


def _read_labelled_products(spark: SparkSession, source: Source) -> DataFrame:
    """Read each product's latest name and department, setting unknown departments to null."""
    products, departments = read_tables(spark, source, "products", "departments")
    order_cols = ["updated_at", "product_name", "department_id"]
    latest_products = greatest_per_key(
        products.select("product_id", *order_cols), ["product_id"], order_cols
    )
    known_departments = departments.select(
        "department_id", col("department_id").alias("known_id")
    ).distinct()
    valid_products = latest_products.where(all_not_null("product_id", "product_name"))
    return lookup_join(
        valid_products, known_departments, "department_id", "left"
    ).select("product_id", "product_name", col("known_id").alias("department_id"))
