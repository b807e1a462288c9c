"""Market basket analysis. A basket is the set of products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.tables import Source, read_table


def basket_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct non-null (`order_id`, `product_id`) pairs, ignoring quantities."""
    lines = read_table(spark, source, "orders").select("order_id", "product_id")
    return lines.where(all_not_null("order_id", "product_id")).distinct()


def basket_pairs(
    spark: SparkSession, source: Source, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their `lift`."""
    basket_items, basket_count = _materialize_baskets(spark, source)
    pairs = frequent_pairs(basket_items, min_baskets).toDF(
        "product_a", "product_b", "together"
    )
    product_counts = basket_items.groupBy("item").count()
    for side in "ab":
        side_counts = product_counts.toDF(f"product_{side}", f"baskets_{side}")
        pairs = lookup_join(pairs, side_counts, f"product_{side}")
    observed = col("together").cast("double") * basket_count
    expected = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.withColumn("lift", observed / expected)


def frequent_baskets(
    spark: SparkSession, source: Source, one_in: int = 2_000, min_baskets: int = 5
) -> DataFrame:
    """Return itemsets with a support of at least 1/`one_in` and at least `min_baskets` baskets."""
    basket_items, basket_count = _materialize_baskets(spark, source)
    min_support = max(min_baskets, (basket_count + one_in - 1) // one_in)
    return frequent_itemsets(basket_items, min_support).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("product_ids"),
        size("itemset").alias("set_size"),
        col("support").alias("basket_count"),
    )


def _materialize_baskets(spark: SparkSession, source: Source) -> tuple[DataFrame, int]:
    """Return the materialized (`group`, `item`) rows of all baskets, and the basket count."""
    basket_items = materialize(basket_contents(spark, source).toDF("group", "item"))
    return basket_items, basket_items.select("group").distinct().count()


BASKET_CONTENTS_SQL = """
contents AS MATERIALIZED (
    SELECT DISTINCT order_id, product_id FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)"""

BASKET_PAIRS_SQL = f"""
WITH {BASKET_CONTENTS_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents)
           / (a.baskets::DOUBLE * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5
"""

FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE {BASKET_CONTENTS_SQL},
threshold AS MATERIALIZED (SELECT greatest(5, ceil(count(DISTINCT order_id) / 2000)) FROM contents),
occurrences (order_id, product_ids, set_size, last_id) AS (
    SELECT order_id, product_id::VARCHAR, 1, product_id FROM contents
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM threshold)
    UNION ALL
    SELECT order_id, product_ids || ',' || product_id, set_size + 1, product_id
    FROM occurrences JOIN contents USING (order_id)
    WHERE product_id > last_id
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (FROM threshold)
)
SELECT product_ids, set_size, count(*) AS basket_count FROM occurrences GROUP BY ALL
"""
