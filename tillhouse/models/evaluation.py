"""Evaluate models on held-out data and persist the metrics of every run."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillhouse.runtime.scratch import resolve_storage_root
from tillhouse.storage.commits import CommitLog

log = logging.getLogger(__name__)

Metrics = dict[str, float | None]


class MetricsStore:
    """Logs a model's metrics and persists them as JSON under `<root>/models/<model>/scores`."""

    def __init__(self, spark: SparkSession, root: str | None, model: str):
        self.model = model
        self.folder = f"{resolve_storage_root(spark, root)}/models/{model}"
        self._runs = CommitLog(spark, f"{self.folder}/scores")

    def report(self, **figures: float | None) -> None:
        log.info("%s: %s", self.model, figures)
        self._runs.commit(self._runs.latest(), figures=figures)

    def latest(self) -> Metrics:
        return self._runs.latest()["figures"]


def compute_risk_metrics(
    scored_df: DataFrame, score_col: str, label_col: str
) -> Metrics:
    """Return the case count, positive count and exact ROC AUC (None unless both classes occur)."""
    n_cases, n_positives = scored_df.agg(count("*"), count_if(label_col)).first()
    auc = None
    if 0 < n_positives < n_cases:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol=label_col, numBins=0
        )
        auc = evaluator.evaluate(
            scored_df.select(score_col, col(label_col).cast("double"))
        )
    return {"cases": n_cases, "positives": n_positives, "area_under_roc": auc}
