"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the output of the previous stage, and the corpus directory.
All but the last preserve the input columns. Every stage accepts nulls in any column, duplicate
rows, extra columns and empty input; the underlying operator documents how each case is handled.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality, fit_line_model
from tillhouse.llm.queries import packing_layout
from tillhouse.llm.secrets import redact_secrets
from tillhouse.llm.tables import read_corpus_table
from tillhouse.runtime.scratch import resolve_storage_root
from tillhouse.runtime.session import build_session
from tillhouse.storage.commits import CommitLog


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or mostly boilerplate."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, fit_line_model(training_docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest document ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No rows are dropped."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows (null text as empty); return token IDs and sequence position per chunk."""
    return packing_layout(docs, ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each output as Parquet.

    Outputs are written under `root`, which defaults to a new directory in `spark.checkpoint.dir`.
    Given the same corpus and `root`, an interrupted run resumes after its last completed stage.
    """
    root = resolve_storage_root(spark, root)
    commit_log = CommitLog(spark, f"{root}/_commits")
    input_path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        stage_key = f"{name} of {input_path}"
        if stage_key not in commit_log.latest():
            output_path = f"{root}/{name}-{uuid.uuid4().hex}"
            stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                output_path
            )
            commit_log.commit(commit_log.latest(), **{stage_key: output_path})
        input_path = commit_log.latest()[stage_key]
    return spark.read.parquet(input_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("root", help="where the result of each stage is kept")
    options = parser.parse_args()
    run(build_session(), options.corpus, options.root).drop("ids").show()
