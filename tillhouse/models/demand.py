"""Forecast each store's daily units from its recent level and chain-wide weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    to_date,
    when,
)

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.dates import explode_date_range
from tillhouse.models.evaluation import MetricsStore
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.tables import Source, read_order_facts

# The weight of a week's sales relative to the week after it.
WEEKLY_DECAY = 0.8

# Cap daily units at this multiple of the store's p90, so one huge order cannot skew the level.
OUTLIER_FACTOR = 3


def store_demand_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2021, 4, 26),
    days: int = 14,
    root: str | None = None,
) -> DataFrame:
    """Return each store's forecast and actual units for `days` days starting at `as_of`.

    Only days before `as_of` are used for training. RMSE is reported for both the forecast and a
    seasonal naive baseline that repeats the store's last week.
    """
    daily_sales = materialize(
        read_order_facts(spark, source, "store_id", "ordered_at")
        .groupBy("store_id", to_date("ordered_at").alias("day"))
        .agg(sum_or_zero("quantity").alias("units"))
    )
    actuals = daily_sales.toDF("store_id", "forecast_date", "actual_units")
    backtest_df = (
        forecast_demand(daily_sales.where(col("day") < as_of), as_of, days)
        .join(actuals, ["store_id", "forecast_date"], "left")
        .fillna({"actual_units": 0})
    )
    rmse, baseline_rmse = backtest_df.agg(
        *(
            sqrt(avg(F.pow(col(prediction_col) - col("actual_units"), 2)))
            for prediction_col in ("forecast_units", "last_week_units")
        )
    ).first()
    MetricsStore(spark, root, "store_demand_forecast").report(
        rmse=rmse, baseline_rmse=baseline_rmse
    )
    return backtest_df.drop("last_week_units")


def forecast_demand(history: DataFrame, as_of: date, days: int) -> DataFrame:
    """Distribute each store's exponentially weighted weekly units across the days of the week.

    Weekday shares are pooled across all stores, because per-store estimates would be too noisy.
    """
    p90_units = percentile_approx("units", 0.9).over(Window.partitionBy("store_id"))
    history = history.withColumn(
        "usual_units", least("units", p90_units * OUTLIER_FACTOR)
    )
    weeks_back = floor((datediff(lit(as_of), "day") - 1) / 7)
    weighted_sum = F.sum(col("usual_units") * F.pow(WEEKLY_DECAY, weeks_back))
    # Weeks without sales count as zero, but only from the store's first week on.
    total_weight = (1 - F.pow(WEEKLY_DECAY, F.max(weeks_back) + 1)) / (1 - WEEKLY_DECAY)
    last_week_units = [
        sum_or_zero(
            when((weeks_back == 0) & (F.weekday("day") == weekday), col("units"))
        )
        for weekday in range(7)
    ]
    store_levels = history.groupBy("store_id").agg(
        greatest(weighted_sum / total_weight, lit(0.0)).alias("weekly_units"),
        array(*last_week_units).alias("last_week"),
    )
    horizon = explode_date_range(as_of, as_of + timedelta(days=days - 1))
    weekday = F.weekday("forecast_date")
    weekday_share = lit(_compute_weekday_shares(history))[weekday]
    return store_levels.withColumn("forecast_date", horizon).select(
        "store_id",
        "forecast_date",
        F.round(col("weekly_units") * weekday_share, 6).alias("forecast_units"),
        col("last_week")[weekday].alias("last_week_units"),
    )


def _compute_weekday_shares(history: DataFrame) -> list[float]:
    units_by_weekday = dict(
        history.groupBy(F.weekday("day")).agg(F.sum("usual_units")).collect()
    )
    smoothed_units = [
        max(units_by_weekday.get(weekday, 0), 0) + 1 for weekday in range(7)
    ]
    return [units / sum(smoothed_units) for units in smoothed_units]
