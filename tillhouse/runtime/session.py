"""Build Spark sessions with the configuration that the jobs are designed for."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE chooses broadcast joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting facts: use a shuffled hash join when all dimension partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat their plans, and can reuse the code generated for them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Tuned for small data in local mode, where per-task overhead dominates.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    shuffle_conf = {"spark.sql.shuffle.partitions": str(cores)}
    return build_session(
        f"local[{cores}]", {**LOCAL_SETTINGS, **shuffle_conf, **(settings or {})}
    )


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the PYTHONPATH of Python workers.

    This is sufficient in local mode. On a cluster, install the package or use `--py-files`.
    """
    worker_env = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[2])
    paths = [
        *filter(None, worker_env.get("PYTHONPATH", "").split(os.pathsep)),
        import_root,
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))
