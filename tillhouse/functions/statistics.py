"""Statistical tests as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import log, try_divide, when


def binomial_deviance(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the G statistic of a binomial count, which approximates its squared z-score."""

    def deviance_term(count: Column, rate: Column) -> Column:
        return when(count > 0, count * log(try_divide(count, trials * rate))).otherwise(
            0
        )

    return 2 * (
        deviance_term(successes, probability)
        + deviance_term(trials - successes, 1 - probability)
    )
