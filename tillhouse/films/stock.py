"""Film inventory utilization: compare the copies in stock with rental demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import OrderedRows
from tillhouse.sources.tables import Source, read_table, read_tables


def idle_films(spark: SparkSession, source: Source) -> DataFrame:
    """Return films that have no inventory or have copies that were never rented."""
    rental, inventory, film_category, film_actor = read_tables(
        spark, source, "rental", "inventory", "film_category", "film_actor"
    )
    rented_copies = (
        rental.select("inventory_id").distinct().withColumn("rented", lit(True))
    )
    catalog_films = film_category.select("film_id").unionByName(
        film_actor.select("film_id")
    )
    films = (
        inventory.select("inventory_id", "film_id")
        .join(rented_copies, "inventory_id", "left")
        .unionByName(catalog_films, allowMissingColumns=True)
        .where(all_not_null("film_id"))
        .groupBy("film_id")
        .agg(
            count("inventory_id").alias("copies"),
            (count("inventory_id") - count("rented")).alias("idle_copies"),
        )
    )
    idle_state = (
        when(col("copies") == 0, "not_stocked")
        .when(col("idle_copies") == col("copies"), "never_rented")
        .when(col("idle_copies") > 0, "some_idle")
    )
    return films.withColumn("idle_state", idle_state).where(all_not_null("idle_state"))


def film_peak_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each film's peak concurrent loans, when that peak first occurred, and its copy count.

    Loans are half-open intervals, so back-to-back loans do not overlap. Unreturned loans stay open.
    """
    rental, inventory = read_tables(spark, source, "rental", "inventory")
    film_copies = inventory.select("inventory_id", "film_id").where(
        all_not_null("film_id")
    )
    timeline = _count_active_loans(
        lookup_join(rental, film_copies, "inventory_id"), "film_id"
    )
    peaks = timeline.groupBy("film_id").agg(
        F.sum("started").alias("loan_count"),
        F.max("out").alias("peak_loans"),
        min_by("at", struct(-col("out"), "at")).alias("peak_at"),
    )
    copy_counts = film_copies.groupBy("film_id").agg(count("*").alias("copies"))
    return peaks.join(copy_counts, "film_id").select(
        "film_id", "loan_count", "copies", "peak_loans", "peak_at"
    )


def overlapping_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Return copies rented while already on loan, which suggests unrecorded returns."""
    rental = read_table(spark, source, "rental").where(all_not_null("inventory_id"))
    # Of the loans with the same start timestamp, at most one can be non-overlapping.
    overlap_count = least("started", greatest(col("out") - 1, lit(0)))
    return (
        _count_active_loans(rental, "inventory_id")
        .groupBy("inventory_id")
        .agg(
            F.sum("started").alias("loan_count"),
            F.sum(overlap_count).alias("overlapping_loans"),
            F.min(when(overlap_count > 0, col("at"))).alias("first_overlap_at"),
        )
        .where(col("overlapping_loans") > 0)
    )


def _count_active_loans(rental: DataFrame, key: str) -> DataFrame:
    """Count new (`started`) and active (`out`) loans per key at each start or end time (`at`)."""
    rented_at = col("rented_at")
    returned_at = col("returned_at")
    events = array(
        struct(rented_at.alias("at"), lit(1).alias("change")),
        struct(returned_at.alias("at"), lit(-1).alias("change")),
    )
    net_changes = (
        rental.where(
            rented_at.isNotNull() & (returned_at.isNull() | (returned_at > rented_at))
        )
        .select(key, inline(events))
        .where(all_not_null("at"))
        .groupBy(key, "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
    )
    return (
        OrderedRows.of(net_changes, [key], ["at"])
        .scan(sums={"out": col("change")})
        .rows
    )


IDLE_FILMS_SQL = """
SELECT film_id, count(inventory_id) AS copies,
       count(inventory_id) FILTER (NOT EXISTS (FROM rental r WHERE r.inventory_id = i.inventory_id))
           AS idle_copies,
       CASE WHEN copies = 0 THEN 'not_stocked' WHEN idle_copies = copies THEN 'never_rented'
            ELSE 'some_idle' END AS idle_state
FROM (SELECT film_id FROM film_category UNION SELECT film_id FROM film_actor
      UNION SELECT film_id FROM inventory)
LEFT JOIN inventory i USING (film_id)
WHERE film_id IS NOT NULL
GROUP BY film_id
HAVING copies = 0 OR idle_copies > 0
"""

FILM_PEAK_DEMAND_SQL = """
WITH loans AS (
    SELECT film_id, rented_at, coalesce(returned_at, 'infinity') AS returned_at
    FROM rental JOIN inventory USING (inventory_id)
    WHERE film_id IS NOT NULL AND rented_at < coalesce(returned_at, 'infinity')
), running AS (
    SELECT s.film_id, s.rented_at AS peak_at, count(*) AS peak_loans
    FROM (SELECT DISTINCT film_id, rented_at FROM loans) s
    JOIN loans l
      ON l.film_id = s.film_id AND l.rented_at <= s.rented_at AND s.rented_at < l.returned_at
    GROUP BY ALL
)
SELECT film_id, loan_count, copies, peak_loans, peak_at
FROM running
JOIN (SELECT film_id, count(*) AS loan_count FROM loans GROUP BY film_id) USING (film_id)
JOIN (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id) USING (film_id)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY peak_loans DESC, peak_at) = 1
"""

OVERLAPPING_LOANS_SQL = """
WITH loans AS (
    SELECT *, rented_at < max(coalesce(returned_at, 'infinity')) OVER (
                  PARTITION BY inventory_id ORDER BY rented_at, rental_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clashes
    FROM rental WHERE inventory_id IS NOT NULL AND rented_at < coalesce(returned_at, 'infinity')
)
SELECT inventory_id, count(*) AS loan_count, count(*) FILTER (clashes) AS overlapping_loans,
       min(rented_at) FILTER (clashes) AS first_overlap_at
FROM loans GROUP BY inventory_id HAVING overlapping_loans > 0
"""
