"""Reconcile film rentals with payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, when

from tillhouse.functions.amounts import sum_money, sum_or_zero
from tillhouse.functions.nulls import all_not_null
from tillhouse.sources.tables import Source, read_tables


def rental_payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find unpaid or incorrectly charged rentals, and payments with no matching rental.

    A double charge is two payments for a rental with the same positive amount and timestamp.
    """
    rental, payment = read_tables(spark, source, "rental", "payment")
    charges = payment.groupBy("rental_id", "amount", "paid_at").agg(
        count("*").alias("times")
    )
    is_double_charge = (
        (col("times") > 1) & (col("amount") > 0) & col("paid_at").isNotNull()
    )
    rentals = rental.where(all_not_null("rental_id")).select(
        "rental_id", lit(True).alias("is_rental")
    )
    rental_totals = (
        charges.unionByName(rentals, allowMissingColumns=True)
        .groupBy("rental_id")
        .agg(
            bool_or("is_rental").alias("is_rental"),
            sum_or_zero("times").alias("payment_count"),
            sum_money(col("amount") * col("times")).alias("paid"),
            bool_or(col("times").isNotNull() & col("amount").isNull()).alias("blank"),
            bool_or(is_double_charge).alias("repeated"),
        )
    )
    issue = (
        when(col("is_rental").isNull(), "no_rental")
        .when(col("payment_count") == 0, "unpaid")
        .when(col("blank"), "missing_amount")
        .when(col("repeated"), "double_charge")
        .when(col("paid") <= 0, "nothing_kept")
    )
    classified = rental_totals.select(
        "rental_id", issue.alias("issue"), "payment_count", "paid"
    )
    return classified.where(all_not_null("issue"))


RENTAL_PAYMENT_RECONCILIATION_SQL = """
WITH twice AS (
    SELECT rental_id FROM payment WHERE amount > 0 AND paid_at IS NOT NULL
    GROUP BY rental_id, amount, paid_at HAVING count(*) > 1
), accounts AS (
    SELECT rental_id, count(r.rental_id) > 0 AS known, count(payment_id) AS payment_count,
           count(amount) AS amounts, coalesce(sum(amount), 0) AS paid
    FROM rental r FULL JOIN payment USING (rental_id)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT rental_id,
           CASE WHEN NOT known THEN 'no_rental' WHEN payment_count = 0 THEN 'unpaid'
                WHEN amounts < payment_count THEN 'missing_amount'
                WHEN rental_id IN (FROM twice) THEN 'double_charge'
                WHEN paid <= 0 THEN 'nothing_kept' END AS issue,
           payment_count, paid
    FROM accounts
) WHERE issue IS NOT NULL
"""
