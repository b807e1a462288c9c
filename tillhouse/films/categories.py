"""Film counts and revenue by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.films.catalog import (
    film_categories,
    distinct_film_categories,
    payments_per_film,
)
from tillhouse.functions.dates import month_start
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import sort_by_measure_desc
from tillhouse.sources.tables import Source, read_table, read_tables


def films_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count the films in each category, sorted by count descending.

    Films with an unmatched category are grouped under a null name, and unused categories are
    omitted. Bridge rows are not deduplicated.
    """
    film_category, category = read_tables(spark, source, "film_category", "category")
    counts = (
        film_category.groupBy("category_id")
        .agg(count("film_id").alias("num_films"))
        .join(category, "category_id", "left")
        .groupBy(col("name").alias("category_name"))
        .agg(F.sum("num_films").alias("num_films"))
    )
    return sort_by_measure_desc(counts, "num_films", "category_name")


def category_payments(source: Source, payments: DataFrame) -> DataFrame:
    """Aggregate `payment_count` and `revenue` by `category_name`.

    A payment counts in full for each category row of its film.
    """
    categories = film_categories(payments.sparkSession, source)
    film_payments = lookup_join(
        categories, payments_per_film(source, payments), "film_id"
    )
    return film_payments.groupBy("category_name").agg(
        F.sum("payment_count").alias("payment_count"), F.sum("revenue").alias("revenue")
    )


def top_category_by_payment_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the category with the most payments, regardless of amount."""
    return _top_category(spark, source, "payment_count", "bigint")


def top_category_by_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the category with the highest revenue, net of refunds."""
    return _top_category(spark, source, "revenue", "double")


def _top_category(
    spark: SparkSession, source: Source, measure: str, data_type: str
) -> DataFrame:
    totals = category_payments(source, read_table(spark, source, "payment"))
    top_category = sort_by_measure_desc(totals, measure, "category_name").limit(1)
    measure_col = col(measure).cast(data_type).alias("money_spent_on_category")
    return top_category.select("category_name", measure_col)


def category_monthly_revenue_split(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate monthly revenue to categories so that it sums to total payments.

    Each payment is split equally across its film's categories. Payments with no film or category
    are allocated in full to the null category.
    """
    payments = read_table(spark, source, "payment").where(all_not_null("amount"))
    monthly_payments = payments_per_film(
        source,
        payments.withColumn("paid_month", month_start("paid_at")),
        ["paid_month"],
        "left",
    )
    categories = distinct_film_categories(spark, source)
    allocations = categories.withColumn(
        "ways", count("*").over(Window.partitionBy("film_id"))
    )
    group_cols = ["paid_month", "category_name"]
    # Sum amounts with the same divisor exactly, then divide once to limit rounding error.
    totals_by_divisor = (
        lookup_join(monthly_payments, allocations, "film_id", "left")
        .groupBy(*group_cols, coalesce("ways", lit(1)).alias("ways"))
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return totals_by_divisor.groupBy(*group_cols).agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum(col("revenue").cast("double") / col("ways")).alias("revenue"),
    )


FILMS_PER_CATEGORY_SQL = """
SELECT label AS category_name, count(film_id) AS num_films
FROM film_category LEFT JOIN lookups ON kind = 'category' AND lookup_id = category_id
GROUP BY label
ORDER BY num_films DESC, category_name NULLS LAST
"""

CATEGORY_PAYMENTS_SQL = """
SELECT label AS category_name, count(amount) AS payment_count, sum(amount) AS revenue
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
JOIN film_category USING (film_id) JOIN lookups ON kind = 'category' AND lookup_id = category_id
GROUP BY label
"""

TOP_CATEGORY_BY_PAYMENT_COUNT_SQL = f"""
SELECT category_name, payment_count AS money_spent_on_category FROM ({CATEGORY_PAYMENTS_SQL})
ORDER BY payment_count DESC, category_name NULLS LAST LIMIT 1
"""

TOP_CATEGORY_BY_REVENUE_SQL = f"""
SELECT category_name, revenue::DOUBLE AS money_spent_on_category FROM ({CATEGORY_PAYMENTS_SQL})
ORDER BY revenue DESC NULLS LAST, category_name NULLS LAST LIMIT 1
"""

CATEGORY_MONTHLY_REVENUE_SPLIT_SQL = """
WITH categories AS (
    SELECT DISTINCT film_id, label FROM film_category
    JOIN lookups ON kind = 'category' AND lookup_id = category_id WHERE label IS NOT NULL
), shares AS (
    SELECT date_trunc('month', paid_at)::DATE AS paid_month, label AS category_name,
           amount::DOUBLE / count(*) OVER (PARTITION BY payment_id) AS share
    FROM payment LEFT JOIN rental USING (rental_id) LEFT JOIN inventory USING (inventory_id)
    LEFT JOIN categories USING (film_id)
    WHERE amount IS NOT NULL
)
SELECT paid_month, category_name, count(*) AS payment_count, fsum(share) AS revenue
FROM shares GROUP BY ALL
"""
