"""Scratch storage in the shared directory configured by `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. This truncates the lineage, survives executor
loss, and gives the optimizer accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.runtime.files import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless the session is local."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse"


def resolve_storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Return `root` if given, or a unique path in the checkpoint directory for a one-off run."""
    return str(root) if root else f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to temporary Parquet files that are deleted on application exit."""
    return _write_and_reload(
        rows, TemporaryFolder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession))
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block."""
    temp_dir = TemporaryFolder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession))
    try:
        yield _write_and_reload(rows, temp_dir)
    finally:
        temp_dir.discard()


@contextmanager
def staged_with(
    rows: DataFrame, **summary: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like `staged`, but also yield small aggregate metrics observed during the same job."""
    observation = Observation()
    aggregates = [expr.alias(name) for name, expr in summary.items()]
    with staged(rows.observe(observation, *aggregates)) as staged_df:
        yield staged_df, observation.get


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the previous checkpoint, which only `rows` may use."""
        temp_dir = TemporaryFolder(
            rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
        )
        checkpointed_df = _write_and_reload(rows, temp_dir)
        if self._latest:
            self._latest.discard()
        self._latest = temp_dir
        return checkpointed_df


def _write_and_reload(rows: DataFrame, temp_dir: TemporaryFolder) -> DataFrame:
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.mode("append").parquet(temp_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_dir.path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, rather than on garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
