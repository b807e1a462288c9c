"""Duration, extent and sales impact of stock-outs.

An outage is keyed by store, product and date, using the record's date rather than the request date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    greatest,
    lit,
    to_date,
    unix_date,
    when,
)

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.dates import day_start, week_start
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.periods import FIRST_DAY, LAST_DAY
from tillhouse.plans.star import get_min_label_per_key
from tillhouse.sources.feed import (
    FEED_RECORDS_SQL,
    read_archived_responses,
    parse_dated_records,
    outages,
)
from tillhouse.sources.tables import Source, read_order_facts

STORE_PRODUCT_KEYS = ["store_id", "product_id"]


def outage_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods of consecutive out-of-stock days for each store and product."""
    daily_outages = outages(read_archived_responses(spark, source))
    # Gaps and islands: each store and product has at most one row per day, so date minus row
    # number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy("oos_date")
    )
    return (
        daily_outages.withColumn("spell", date_sub("oos_date", row_number))
        .groupBy(*STORE_PRODUCT_KEYS, "spell")
        .agg(
            F.min("oos_date").alias("first_date"),
            F.max("oos_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
        )
        .drop("spell")
    )


def department_weekly_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Count outages, stores and products per department and week, with week-over-week change."""
    daily_outages = outages(read_archived_responses(spark, source))
    departments = get_min_label_per_key(
        spark, source, "products", "product_id", "departments"
    )
    weekly_counts = (
        lookup_join(daily_outages, departments, "product_id", "left")
        .groupBy("department", week_start("oos_date").alias("week_start"))
        .agg(
            count("*").alias("outage_count"),
            count_distinct("store_id").alias("store_count"),
            count_distinct("product_id").alias("product_count"),
        )
    )
    window = Window.partitionBy("department").orderBy(unix_date("week_start"))
    prior_week_count = coalesce(
        F.sum("outage_count").over(window.rangeBetween(-7, -7)), lit(0)
    )
    return weekly_counts.withColumn(
        "weekly_change", col("outage_count") - prior_week_count
    )


def outage_lost_units(
    spark: SparkSession, source: Source, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Estimate units lost to outages per store and product from average sales on in-stock days."""
    daily_outages = outages(read_archived_responses(spark, source)).select(
        *STORE_PRODUCT_KEYS, col("oos_date").alias("day"), lit(True).alias("out")
    )
    in_period = (col("ordered_at") >= day_start(first)) & (
        col("ordered_at") < day_start(last + timedelta(days=1))
    )
    sales = _read_sales(spark, source).where(in_period).drop("ordered_at")
    store_product_totals = (
        daily_outages.where(col("day").between(first, last))
        .unionByName(sales, allowMissingColumns=True)
        .groupBy(*STORE_PRODUCT_KEYS, "day")
        .agg(bool_or("out").isNotNull().alias("out"), F.sum("quantity").alias("units"))
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(
            count_if("out").cast("int").alias("outage_days"),
            sum_or_zero(when(col("out"), col("units"))).alias("units_out"),
            sum_or_zero(when(~col("out"), col("units"))).alias("units_in"),
        )
        .where(col("outage_days") > 0)
    )
    in_stock_days = (last - first).days + 1 - col("outage_days")
    shortfall = col("units_in") / in_stock_days * col("outage_days") - col("units_out")
    lost_units = when(in_stock_days > 0, greatest(shortfall, lit(0.0)))
    return store_product_totals.withColumn("lost_units", lost_units)


def outage_substitute_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count offers per product and substitute, and those with a same-store, same-day sale."""
    join_keys = ["store_id", "substitute_id", "oos_date"]
    records = parse_dated_records(read_archived_responses(spark, source))
    offers = (
        records.select("product_id", *join_keys)
        .where(all_not_null("substitute_id"))
        .distinct()
    )
    daily_sales = (
        _read_sales(spark, source)
        .groupBy(*STORE_PRODUCT_KEYS, "day")
        .agg(F.sum("quantity"))
    )
    return (
        lookup_join(offers, daily_sales.toDF(*join_keys, "units"), join_keys, "left")
        .groupBy("product_id", "substitute_id")
        .agg(
            count("*").alias("offer_count"),
            count("units").alias("offers_taken"),
            sum_or_zero("units").alias("units"),
        )
    )


def _read_sales(spark: SparkSession, source: Source) -> DataFrame:
    lines = read_order_facts(spark, source, *STORE_PRODUCT_KEYS, "ordered_at").where(
        col("quantity") > 0
    )
    return lines.select(
        *STORE_PRODUCT_KEYS,
        "quantity",
        "ordered_at",
        to_date("ordered_at").alias("day"),
    )


OUTAGE_SPELLS_SQL = f"""
WITH {FEED_RECORDS_SQL},
marked AS (
    SELECT *, oos_date - 1 IS DISTINCT FROM lag(oos_date) OVER shelf AS opens FROM outages
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY oos_date)
), spells AS (
    SELECT *, max(oos_date) FILTER (opens) OVER shelf AS first_date FROM marked
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY oos_date)
)
SELECT store_id, product_id, first_date, max(oos_date) AS last_date, count(*)::INT AS day_count
FROM spells GROUP BY ALL
"""

DEPARTMENT_WEEKLY_OUTAGES_SQL = f"""
WITH {FEED_RECORDS_SQL},
departments AS (
    SELECT product_id, min(label) AS department FROM products
    JOIN lookups ON kind = 'departments' AND lookup_id = department_id GROUP BY product_id
), weekly AS (
    SELECT department, date_trunc('week', oos_date)::DATE AS week_start, count(*) AS outage_count,
           count(DISTINCT store_id) AS store_count, count(DISTINCT product_id) AS product_count
    FROM outages LEFT JOIN departments USING (product_id) GROUP BY ALL
)
SELECT w.*, w.outage_count - coalesce(b.outage_count, 0) AS weekly_change
FROM weekly w LEFT JOIN weekly b
  ON b.department IS NOT DISTINCT FROM w.department AND b.week_start = w.week_start - 7
"""

OUTAGE_LOST_UNITS_SQL = f"""
WITH {FEED_RECORDS_SQL},
shelves AS (
    SELECT store_id, product_id, list(oos_date) AS dates FROM outages
    WHERE oos_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}' GROUP BY ALL
), sales AS (
    SELECT DISTINCT * FROM order_lines
    WHERE quantity > 0 AND ordered_at::DATE BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'
)
SELECT store_id, product_id, len(dates)::INT AS outage_days,
       coalesce(sum(quantity) FILTER (ordered_at::DATE IN dates), 0)::BIGINT AS units_out,
       coalesce(sum(quantity), 0)::BIGINT - units_out AS units_in,
       CASE WHEN outage_days < 126
            THEN greatest(units_in / (126 - outage_days) * outage_days - units_out, 0)
       END AS lost_units
FROM shelves LEFT JOIN sales USING (store_id, product_id)
GROUP BY store_id, product_id, dates
"""

OUTAGE_SUBSTITUTE_ORDERS_SQL = f"""
WITH {FEED_RECORDS_SQL},
offers AS (
    SELECT DISTINCT store_id, oos_date, product_id, substitute_id FROM dated_records
    WHERE substitute_id IS NOT NULL
), taken AS (
    SELECT o.*, sum(quantity) AS units FROM offers o
    LEFT JOIN (SELECT DISTINCT * FROM order_lines WHERE quantity > 0) s
      ON s.store_id = o.store_id AND s.product_id = substitute_id AND ordered_at::DATE = oos_date
    GROUP BY ALL
)
SELECT product_id, substitute_id, count(*) AS offer_count, count(units) AS offers_taken,
       coalesce(sum(units), 0)::BIGINT AS units
FROM taken GROUP BY ALL
"""
