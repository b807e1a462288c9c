"""Revenue and unit sales reports by date, location and product.

All reports deduplicate order lines on all columns. A correction differs from the line it
corrects, so it counts as a separate line. Returns and coupons count as negative amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping_id,
    to_date,
    unix_date,
)

from tillhouse.functions.amounts import MONEY_TYPE, line_amount, sum_money, sum_or_zero
from tillhouse.functions.dates import month_start
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans.star import labels, get_min_label_per_key
from tillhouse.sources.tables import Source, read_order_facts, read_table


def late_orders_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count on-time and late-arriving order lines per order date, bucketed by lag in days."""
    lag_days = datediff(to_date("recorded_at"), to_date("ordered_at"))
    order_lines = read_order_facts(spark, source, "ordered_at")
    return order_lines.groupBy(to_date("ordered_at").alias("order_date")).agg(
        F.count("*").alias("line_count"),
        count_if(lag_days <= 0).alias("on_time"),
        count_if(lag_days == 1).alias("one_day_late"),
        count_if(lag_days.between(2, 7)).alias("within_week"),
        count_if(lag_days > 7).alias("over_week"),
        count_if(lag_days.isNull()).alias("unknown_lag"),
        F.max(lag_days).alias("max_lag_days"),
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate line count, units and revenue by month, store type and department, with subtotals.

    `rolled_up` is the grouping ID: a bitmask with 4, 2 and 1 set when the respective column is
    rolled up. It distinguishes a subtotal from a group whose value is null.
    """
    store_types = get_min_label_per_key(
        spark, source, "stores", "store_id", "store_types"
    )
    departments = get_min_label_per_key(
        spark, source, "products", "product_id", "departments"
    )
    order_lines = lookup_join(
        read_order_facts(spark, source), store_types, "store_id", "left"
    )
    # Pre-aggregate to the finest grain, because the cube expands each input row eight times.
    base_totals = (
        lookup_join(order_lines, departments, "product_id", "left")
        .groupBy(
            month_start("ordered_at").alias("order_month"),
            col("type").alias("store_type"),
            "department",
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
        )
    )
    cube_columns = ["order_month", "store_type", "department"]
    cube = base_totals.cube(*cube_columns).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("line_count").alias("line_count"),
        sum_or_zero("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )
    return cube.select("rolled_up", *cube_columns, "line_count", "units", "revenue")


def top_products_per_area(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top products by units sold in each area. A store in two areas counts in both."""
    stores = read_table(spark, source, "stores")
    labeled_stores = lookup_join(
        stores, labels(spark, source, "location_areas"), "location_area_id"
    )
    store_areas = (
        labeled_stores.select("store_id", "area").where(all_not_null("area")).distinct()
    )
    order_lines = read_order_facts(spark, source, "store_id", "product_id", "quantity")
    units_sold = (
        lookup_join(order_lines, store_areas, "store_id")
        .groupBy("area", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    top_products = top_per_group(
        units_sold, ["area"], [desc("units"), "product_id"], count
    )
    return top_products.select("area", "place", "product_id", "units")


def store_daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily order count and revenue per store, with rolling 7-day and cumulative revenue."""
    daily_totals = (
        read_order_facts(spark, source, "store_id", "ordered_at")
        .groupBy("store_id", to_date("ordered_at").alias("order_date"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            sum_money(line_amount()).alias("revenue"),
        )
    )
    # Skew is not a concern here: after aggregation, each store has at most one row per day.
    store_window = Window.partitionBy("store_id").orderBy(unix_date("order_date"))
    rolling_7d_window = store_window.rangeBetween(-6, 0)
    return daily_totals.select(
        "*",
        F.sum("revenue").over(rolling_7d_window).cast(MONEY_TYPE).alias("revenue_7d"),
        F.sum("revenue").over(store_window).cast(MONEY_TYPE).alias("revenue_to_date"),
    )


LATE_ORDERS_BY_DAY_SQL = """
SELECT ordered_at::DATE AS order_date, count(*) AS line_count,
       count(*) FILTER (lag <= 0) AS on_time, count(*) FILTER (lag = 1) AS one_day_late,
       count(*) FILTER (lag BETWEEN 2 AND 7) AS within_week, count(*) FILTER (lag > 7) AS over_week,
       count(*) FILTER (lag IS NULL) AS unknown_lag, max(lag)::INT AS max_lag_days
FROM (SELECT DISTINCT *, recorded_at::DATE - ordered_at::DATE AS lag FROM order_lines)
WHERE ordered_at IS NOT NULL
GROUP BY order_date
"""

REVENUE_CUBE_SQL = """
WITH types AS (
    SELECT store_id, min(label) AS store_type FROM stores
    JOIN lookups ON kind = 'store_types' AND lookup_id = store_type_id GROUP BY store_id
), departments AS (
    SELECT product_id, min(label) AS department FROM products
    JOIN lookups ON kind = 'departments' AND lookup_id = department_id GROUP BY product_id
)
SELECT grouping(order_month, store_type, department)::INT AS rolled_up,
       order_month, store_type, department, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price), 0) AS revenue
FROM (SELECT DISTINCT *, date_trunc('month', ordered_at)::DATE AS order_month FROM order_lines)
LEFT JOIN types USING (store_id) LEFT JOIN departments USING (product_id)
GROUP BY CUBE (order_month, store_type, department)
HAVING line_count > 0
"""

TOP_PRODUCTS_PER_AREA_SQL = """
SELECT area,
       row_number() OVER (PARTITION BY area ORDER BY sum(quantity) DESC, product_id)::INT AS place,
       product_id, sum(quantity)::BIGINT AS units
FROM (SELECT DISTINCT * FROM order_lines)
JOIN (SELECT DISTINCT store_id, label AS area FROM stores
      JOIN lookups ON kind = 'location_areas' AND lookup_id = location_area_id) USING (store_id)
WHERE area IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY area, product_id
QUALIFY place <= 10
"""

STORE_DAILY_REVENUE_SQL = """
WITH daily AS (
    SELECT store_id, ordered_at::DATE AS order_date, count(DISTINCT order_id) AS order_count,
           coalesce(sum(quantity * unit_price), 0) AS revenue
    FROM (SELECT DISTINCT * FROM order_lines)
    WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (store RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER store AS revenue_to_date
FROM daily
WINDOW store AS (PARTITION BY store_id ORDER BY order_date)
"""
