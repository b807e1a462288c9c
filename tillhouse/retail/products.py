"""Product revenue and discounts against list price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.functions.amounts import MONEY_TYPE, line_amount, sum_money
from tillhouse.operators.asof import asof_join
from tillhouse.operators.sequences import OrderedRows
from tillhouse.sources.tables import Source, read_order_facts, read_table

# ABC thresholds: a product gets the first class whose threshold exceeds the cumulative revenue
# share of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def orders_at_list_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compute list revenue, paid revenue and discount per product, with prices as of each sale.

    Lines sold before a product's first known price are counted as unpriced and excluded from the
    sums.
    """
    required_columns = ["product_id", "ordered_at", "quantity", "unit_price"]
    lines = asof_join(
        read_order_facts(spark, source, *required_columns).select(required_columns),
        read_table(spark, source, "products"),
        key="product_id",
        at="ordered_at",
        since="updated_at",
        value="list_price",
    )
    has_list_price = col("list_price").isNotNull()
    totals = lines.groupBy("product_id").agg(
        count_if(has_list_price).alias("priced_lines"),
        count_if(~has_list_price).alias("unpriced_lines"),
        sum_money(col("quantity") * col("list_price")).alias("list_revenue"),
        sum_money(when(has_list_price, line_amount())).alias("paid_revenue"),
    )
    discount = col("list_revenue") - col("paid_revenue")
    return totals.withColumn("discount", discount.cast(MONEY_TYPE))


def product_revenue_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = (
        read_order_facts(spark, source, "product_id", "quantity", "unit_price")
        .groupBy("product_id")
        .agg(sum_money(line_amount()).alias("revenue"))
        .where(col("revenue") > 0)
        .withColumn("order", -col("revenue"))
    )
    ordered = OrderedRows.of(product_revenue, [], ["order", "product_id"])
    total_revenue = lit(ordered.rows.agg(sum_money("revenue")).first()[0])
    ranked = ordered.scan(sums={"place": lit(1), "so_far": col("revenue")}).rows
    prior_revenue_x100 = (col("so_far") - col("revenue")) * 100
    return ranked.select(
        "product_id",
        "revenue",
        "place",
        (col("so_far").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        when(prior_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(prior_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


ORDERS_AT_LIST_PRICE_SQL = """
WITH prices AS (
    SELECT product_id, updated_at, max(list_price) AS list_price FROM products
    WHERE updated_at IS NOT NULL AND list_price IS NOT NULL GROUP BY ALL
)
SELECT l.product_id, count(list_price) AS priced_lines,
       count(*) - count(list_price) AS unpriced_lines,
       coalesce(sum(quantity * list_price), 0) AS list_revenue,
       coalesce(sum(quantity * unit_price) FILTER (list_price IS NOT NULL), 0) AS paid_revenue,
       list_revenue - paid_revenue AS discount
FROM (SELECT DISTINCT * FROM order_lines WHERE product_id IS NOT NULL AND ordered_at IS NOT NULL
      AND quantity IS NOT NULL AND unit_price IS NOT NULL) l
ASOF LEFT JOIN prices p ON l.product_id = p.product_id AND l.ordered_at >= p.updated_at
GROUP BY l.product_id
"""

PRODUCT_REVENUE_CLASSES_SQL = """
WITH ranked AS (
    SELECT product_id, sum(quantity * unit_price) AS revenue,
           row_number() OVER best AS place, sum(sum(quantity * unit_price)) OVER best AS so_far,
           sum(sum(quantity * unit_price)) OVER () AS overall
    FROM (SELECT DISTINCT * FROM order_lines WHERE product_id IS NOT NULL)
    GROUP BY product_id HAVING revenue > 0
    WINDOW best AS (ORDER BY sum(quantity * unit_price) DESC, product_id)
)
SELECT product_id, revenue, place, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
"""
