"""Read tables from a corpus folder, where each is stored as `<name>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.tokens import DocumentEncoder

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, folder: str | os.PathLike, name: str
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `conversations` table."""
    return spark.read.parquet(f"{os.fspath(folder)}/{name}.parquet")


def load_corpus_encoder(
    spark: SparkSession, end_id: int, tokenizer: str | None = None
) -> DocumentEncoder:
    """Load an encoder from the `tokenizer` file, or from the default file in `$TOKENIZER_DIR`."""
    tokenizer_path = tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return DocumentEncoder.from_file(spark, tokenizer_path, end_id)
