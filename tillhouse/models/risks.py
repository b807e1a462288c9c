"""Predict client churn and repeat stockouts.

Both models are trained the same way: features are computed one horizon before `as_of`, and labels
come from the horizon that follows. To avoid leakage, data on or after `as_of` is never used for
training; it only supplies the outcomes that the predictions are evaluated against.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    to_date,
    when,
)

from tillhouse.functions.nulls import all_not_null
from tillhouse.models.evaluation import MetricsStore, compute_risk_metrics
from tillhouse.models.fitting import predict_probability
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feed import read_archived_responses, parse_dated_records
from tillhouse.sources.tables import Source, read_table


def client_lapse_risk(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2021, 4, 12),
    days: int = 28,
    root: str | None = None,
) -> DataFrame:
    """Predict each existing client's `risk` of buying nothing for `days` days from `as_of`.

    The `lapsed` column holds the observed outcome.
    """
    order_lines = read_table(spark, source, "orders").where(
        all_not_null("client_id", "ordered_at")
    )
    visits = materialize(
        order_lines.select("client_id", to_date("ordered_at").alias("day")).distinct()
    )

    def build_snapshot(cutoff_date: date) -> DataFrame:
        history = _summarize_event_history(
            visits, ["client_id"], col("day") < cutoff_date, cutoff_date, days
        )
        return history.withColumn("lapsed", ~col("again"))

    visit_rate = col("times") / (col("since_first") - col("since_last") + 7)
    features = [*_recency_features(), visit_rate, log1p(visit_rate * col("since_last"))]
    train_df = materialize(build_snapshot(as_of - timedelta(days=days)))
    predictions = predict_probability(
        train_df, "lapsed", build_snapshot(as_of), features, "risk"
    )
    last_order_date = date_sub(lit(as_of), "since_last").alias("last_order_date")
    risks = materialize(
        predictions.select("client_id", last_order_date, "risk", "lapsed")
    )
    MetricsStore(spark, root, "client_lapse_risk").report(
        **compute_risk_metrics(risks, "risk", "lapsed")
    )
    return risks


def outage_risk(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2021, 5, 3),
    days: int = 7,
    root: str | None = None,
) -> DataFrame:
    """Predict the `risk` of a repeat stockout within `days` days, per store and product.

    Only pairs with a known stockout are scored. A stockout is known at a cutoff date if it both
    occurred and was reported before that date.
    """
    key_cols = ["store_id", "product_id"]
    stockouts = materialize(
        parse_dated_records(read_archived_responses(spark, source))
        .groupBy(*key_cols, col("oos_date").alias("day"))
        .agg(F.min("request_date").alias("reported"))
    )

    def is_known_at(cutoff_date: date) -> Column:
        return greatest("day", "reported") < cutoff_date

    def build_snapshot(cutoff_date: date, events: DataFrame) -> DataFrame:
        snapshot = _summarize_event_history(
            events, key_cols, is_known_at(cutoff_date), cutoff_date, days
        )
        for key in key_cols:
            stockout_counts = (
                events.where(is_known_at(cutoff_date)).groupBy(key).count()
            )
            snapshot = lookup_join(
                snapshot, stockout_counts.toDF(key, f"{key}_outages"), key
            )
        return snapshot

    features = [*_recency_features(), *(log(f"{key}_outages") for key in key_cols)]
    train_df = materialize(
        build_snapshot(
            as_of - timedelta(days=days), stockouts.where(is_known_at(as_of))
        )
    )
    predictions = predict_probability(
        train_df, "again", build_snapshot(as_of, stockouts), features, "risk"
    )
    risks = materialize(
        predictions.select(*key_cols, "risk", col("again").alias("went_out"))
    )
    MetricsStore(spark, root, "outage_risk").report(
        **compute_risk_metrics(risks, "risk", "went_out")
    )
    return risks


def _summarize_event_history(
    events: DataFrame, keys: list[str], is_known: Column, cutoff_date: date, days: int
) -> DataFrame:
    """Aggregate recency and frequency as of `cutoff_date` for each key with a known event.

    The `again` label marks keys with an event in the `days` days starting at `cutoff_date`.
    """
    age_days = when(is_known, datediff(lit(cutoff_date), "day"))
    is_in_horizon = col("day").between(
        cutoff_date, cutoff_date + timedelta(days=days - 1)
    )
    summary = events.groupBy(*keys).agg(
        count(age_days).alias("times"),
        count_if(age_days <= 7).alias("times_last_week"),
        count_if(age_days <= 28).alias("times_last_month"),
        F.min(age_days).alias("since_last"),
        F.max(age_days).alias("since_first"),
        bool_or(is_in_horizon).alias("again"),
    )
    return summary.where(col("times") > 0)


def _recency_features() -> list[Column]:
    return [
        log("times"),
        log1p("times_last_week"),
        log1p("times_last_month"),
        log("since_last"),
        1 / col("since_last"),
        log1p(col("since_first") - col("since_last")),
    ]
