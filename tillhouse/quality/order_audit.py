"""Order line audits: double-counted corrections and faulty uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.amounts import line_amount, sum_money, sum_or_zero
from tillhouse.functions.nulls import all_not_null
from tillhouse.functions.statistics import binomial_deviance
from tillhouse.incremental.orders import LINE_KEY, RECENCY_COLUMNS
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.tables import Source, read_order_facts, read_table

# Each day's baseline is the same weekday over this many weeks before and after it.
BASELINE_WEEKS = 4


def order_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much superseded rows overstate the order facts, per order date.

    Deduplication keeps both an order line and its correction. Every version except the latest
    recorded one is superseded, and its overstatement is attributed to its own order date.
    """
    # Aggregate to one row per order line and date, regardless of the number of corrections.
    daily_lines = (
        read_order_facts(spark, source, *LINE_KEY)
        .groupBy(*LINE_KEY, to_date("ordered_at").alias("order_date"))
        .agg(
            count("*").alias("versions"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero(line_amount()).alias("revenue"),
            F.max(struct(*RECENCY_COLUMNS)).alias("latest"),
        )
        .withColumn(
            "counts",
            col("latest") == F.max("latest").over(Window.partitionBy(LINE_KEY)),
        )
        .select("order_date", "versions", "units", "revenue", "counts", "latest.*")
    )

    def exclude_latest(total_column: str, latest_value: Column) -> Column:
        return col(total_column) - zeroifnull(when(col("counts"), latest_value))

    return (
        daily_lines.where(exclude_latest("versions", lit(1)) > 0)
        .groupBy("order_date")
        .agg(
            count("*").alias("corrected_lines"),
            F.sum(exclude_latest("versions", lit(1))).alias("superseded_rows"),
            sum_or_zero(exclude_latest("units", col("quantity"))).alias(
                "overstated_units"
            ),
            sum_money(exclude_latest("revenue", line_amount())).alias(
                "overstated_revenue"
            ),
        )
    )


def store_volume_anomalies(
    spark: SparkSession,
    source: Source,
    deviations: float = 4.0,
    factor: float = 2.0,
    chance_repeats: float = 0.03,
) -> DataFrame:
    """Flag store-days that suggest a duplicate, partial or missing point-of-sale upload.

    The `finding` is "doubled" if at least half of the day's lines have duplicates, ignoring
    `recorded_at`. It is "missing", "low" or "high" if the day has no orders, or `factor` times
    fewer or more than the same weekday in the surrounding weeks. Every day from a store's first
    sale to the last date in the data is checked. A finding must be `deviations` standard deviations
    from chance in a likelihood-ratio test, which works for both low- and high-volume stores.
    """
    lines = read_table(spark, source, "orders").where(
        all_not_null("store_id", "ordered_at")
    )
    metrics = ["raw_lines", "line_count", "repeated_lines", "order_count"]
    daily_counts = materialize(
        lines.groupBy(*lines.drop("recorded_at").columns)
        .count()
        .groupBy("store_id", to_date("ordered_at"))
        .agg(
            F.sum("count"),
            count("*"),
            count_if(col("count") > 1),
            count_distinct(struct("order_id")),
        )
        .toDF("store_id", "day", *metrics)
    )
    last_day = lit(daily_counts.agg(F.max("day").cast("string")).first()[0]).cast(
        "date"
    )

    def count_weeks(start: Column, end: Column) -> Column:
        return least(floor(datediff(end, start) / 7), lit(BASELINE_WEEKS))

    # Explode each day to the dates whose baseline includes it, so days without sales get a row too.
    day = col("order_date")
    is_same_day = col("shift") == 0
    day_offsets = sequence(lit(-7 * BASELINE_WEEKS), lit(7 * BASELINE_WEEKS), lit(7))
    with_baseline = (
        daily_counts.withColumn(
            "opened", F.min("day").over(Window.partitionBy("store_id"))
        )
        .withColumn("shift", explode(day_offsets))
        .groupBy(
            "store_id", "opened", date_add("day", col("shift")).alias("order_date")
        )
        .agg(
            *(
                sum_or_zero(when(is_same_day, col(name))).alias(name)
                for name in metrics
            ),
            sum_or_zero(when(~is_same_day, col("order_count"))).alias("others"),
        )
        .where(day.between(col("opened"), last_day))
        .withColumn(
            "weeks", count_weeks(col("opened"), day) + count_weeks(day, last_day)
        )
        .withColumn("usual_orders", try_divide("others", "weeks"))
    )

    _, distinct_lines, duplicated_lines, orders = map(col, metrics)
    baseline_orders = col("usual_orders")
    total_orders = orders + col("others")
    expected_share = 1 / (col("weeks") + 1)
    is_duplicate_outlier = (
        binomial_deviance(duplicated_lines, distinct_lines, lit(chance_repeats))
        >= deviations**2
    )
    is_volume_outlier = (
        binomial_deviance(orders, total_orders, expected_share) >= deviations**2
    )
    finding = (
        when(is_duplicate_outlier & (2 * duplicated_lines >= distinct_lines), "doubled")
        .when(is_volume_outlier & (orders == 0), "missing")
        .when(is_volume_outlier & (orders * factor <= baseline_orders), "low")
        .when(is_volume_outlier & (orders >= baseline_orders * factor), "high")
    )
    classified = with_baseline.select(
        "store_id", day, finding.alias("finding"), *metrics, baseline_orders
    )
    return classified.where(all_not_null("finding"))


ORDER_CORRECTIONS_SQL = f"""
WITH versions AS (
    SELECT *, row_number() OVER line AS age
    FROM (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
    WINDOW line AS (PARTITION BY order_id, product_id
                    ORDER BY {", ".join(name + " DESC NULLS LAST" for name in RECENCY_COLUMNS)})
)
SELECT ordered_at::DATE AS order_date, count(DISTINCT (order_id, product_id)) AS corrected_lines,
       count(*) AS superseded_rows, coalesce(sum(quantity), 0)::BIGINT AS overstated_units,
       coalesce(sum(quantity * unit_price), 0) AS overstated_revenue
FROM versions WHERE age > 1 GROUP BY order_date
"""

STORE_VOLUME_ANOMALIES_SQL = """
WITH lines AS (
    SELECT * EXCLUDE (recorded_at), count(*) AS copies FROM order_lines
    WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT store_id, ordered_at::DATE AS order_date, sum(copies)::BIGINT AS raw, count(*) AS n,
           count(*) FILTER (copies > 1) AS r, count(DISTINCT [order_id]) AS k
    FROM lines GROUP BY ALL
), calendar AS (
    SELECT store_id, unnest(generate_series(
        min(order_date), (SELECT max(order_date) FROM counted), INTERVAL 1 DAY))::DATE AS order_date
    FROM counted GROUP BY store_id
), days AS (
    SELECT store_id, order_date, coalesce(COLUMNS(['raw', 'n', 'r', 'k']), 0),
           coalesce(sum(k) OVER around, 0) AS others, count(*) OVER around AS weeks
    FROM calendar LEFT JOIN counted USING (store_id, order_date)
    WINDOW around AS (PARTITION BY store_id, weekday(order_date) ORDER BY order_date
                      ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING EXCLUDE CURRENT ROW)
), tested AS (
    SELECT *, others / nullif(weeks, 0) AS usual, (k + others) / (weeks + 1) AS mean,
           if(k > 0, k * ln(k / mean), 0) + if(others > 0, others * ln(usual / mean), 0) AS volume,
           if(r > 0, r * ln(r / n / 0.03), 0) + if(r < n, (n - r) * ln((n - r) / n / 0.97), 0)
               AS repeats
    FROM days
)
SELECT store_id, order_date,
       CASE WHEN repeats >= 8 AND 2 * r >= n THEN 'doubled' WHEN volume < 8 THEN NULL
            WHEN k = 0 THEN 'missing' WHEN 2 * k <= usual THEN 'low'
            WHEN k >= 2 * usual THEN 'high' END AS finding,
       raw AS raw_lines, n AS line_count, r AS repeated_lines, k AS order_count,
       usual AS usual_orders
FROM tested WHERE finding IS NOT NULL
"""
