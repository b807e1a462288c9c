"""Repeat purchase reports: cohort retention and per-client order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, struct, to_date

from tillhouse.functions.dates import week_start
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import OrderedRows
from tillhouse.sources.tables import Source, read_table


def client_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention for client cohorts defined by the week of first purchase."""
    lines = read_table(spark, source, "orders").where(
        all_not_null("client_id", "ordered_at")
    )
    # Deduplicate to one row per client and week, which removes the skew from the walk-in account.
    client_weeks = lines.select(
        "client_id", week_start("ordered_at").alias("week")
    ).distinct()
    cohort_week = F.min("week").over(Window.partitionBy("client_id"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_week"))
    return (
        client_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_clients"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_clients") / col("cohort_size"))
    )


def client_order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Number each client's orders, with days since the prior order and reordered product counts.

    The walk-in account is a heavily skewed key, so no step puts all of a client's rows in one
    partition: orders are numbered in range partitions, and first purchases found by aggregation.
    """
    order_key = ["client_id", "order_id"]
    lines = read_table(spark, source, "orders").where(
        all_not_null(*order_key, "ordered_at")
    )
    items = lines.groupBy(*order_key, "product_id").agg(
        F.min("ordered_at").alias("ordered_at")
    )
    orders = OrderedRows.of(
        items.groupBy(*order_key).agg(
            F.min("ordered_at").alias("ordered_at"),
            count("product_id").alias("product_count"),
        ),
        keys=["client_id"],
        order=["ordered_at", "order_id"],
    )
    day = to_date("ordered_at")
    numbered_orders = orders.scan(
        sums={"order_number": lit(1)}, previous={"prior_day": day}
    ).rows
    purchases = lines.select(*order_key, "product_id").where(all_not_null("product_id"))
    first_order_id = F.min(struct("ordered_at", "order_id"))["order_id"]
    first_purchases = (
        lookup_join(purchases, orders.rows.select(*order_key, "ordered_at"), order_key)
        .groupBy("client_id", "product_id")
        .agg(first_order_id.alias("order_id"))
        .groupBy(*order_key)
        .agg(count("*").alias("new_products"))
    )
    return numbered_orders.join(first_purchases, order_key, "left").select(
        *order_key,
        "ordered_at",
        "order_number",
        datediff(day, "prior_day").alias("days_since_prior"),
        "product_count",
        (col("product_count") - coalesce("new_products", lit(0))).alias(
            "reordered_count"
        ),
    )


CLIENT_COHORTS_SQL = """
WITH visits AS (
    SELECT client_id, date_trunc('week', ordered_at)::DATE AS week,
           min(date_trunc('week', ordered_at)::DATE) OVER (PARTITION BY client_id) AS cohort_week
    FROM order_lines WHERE client_id IS NOT NULL AND ordered_at IS NOT NULL
), sizes AS (
    SELECT cohort_week, count(DISTINCT client_id) AS cohort_size FROM visits GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT client_id) AS active_clients, cohort_size,
       active_clients / cohort_size AS retention
FROM visits JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
"""

CLIENT_ORDER_HISTORY_SQL = """
WITH lines AS (
    SELECT * FROM order_lines
    WHERE client_id IS NOT NULL AND order_id IS NOT NULL AND ordered_at IS NOT NULL
), numbered AS (
    SELECT client_id, order_id, min(ordered_at) AS ordered_at,
           row_number() OVER history AS order_number,
           (min(ordered_at)::DATE - lag(min(ordered_at)::DATE) OVER history)::INT
               AS days_since_prior
    FROM lines GROUP BY client_id, order_id
    WINDOW history AS (PARTITION BY client_id ORDER BY min(ordered_at), order_id)
), items AS (
    SELECT numbered.*, product_id,
           order_number > min(order_number) OVER (PARTITION BY client_id, product_id) AS again
    FROM numbered JOIN lines USING (client_id, order_id)
)
SELECT * EXCLUDE (product_id, again), count(DISTINCT product_id) AS product_count,
       count(DISTINCT product_id) FILTER (again) AS reordered_count
FROM items GROUP BY ALL
"""
