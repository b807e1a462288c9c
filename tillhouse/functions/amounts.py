"""Exact sums of monetary amounts and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

MONEY_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return the order line amount, or null if the quantity or unit price is null."""
    return col("quantity") * col("unit_price")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_money(value: Column | str) -> Column:
    """Sum decimal amounts with `sum_or_zero` and cast to two decimal places."""
    return sum_or_zero(value).cast(MONEY_TYPE)
