"""Run vectorized Python functions on text inside Spark tasks, a few megabytes at a time.

Spark's Arrow batches can hold tens of megabytes, and intermediate arrays can be many times larger.
Splitting batches into chunks by byte size bounds worker memory usage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tillhouse.llm.arrays import sizes_to_bounds, changes
from tillhouse.runtime.session import add_package_to_worker_path

CHUNK_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on workers and cap the Arrow batch size unless already set."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(2 * CHUNK_BYTES))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices, each totaling less than `limit` excluding its last row."""
    starts = np.flatnonzero(changes(sizes_to_bounds(sizes)[:-1] // limit)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, Batches]]:
    """Group batches by a sorted integer column, yielding each key and its batch iterator."""

    def split_by_key() -> Batches:
        for batch in batches:
            starts = np.flatnonzero(changes(batch[column].to_numpy())).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    return groupby(split_by_key(), lambda chunk: chunk[column][0].as_py())


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` on batches chunked by the byte size of `text`, which must not be null."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(
            batch[rows]
            for batch in batches
            for rows in chunk_slices(byte_lengths(batch["text"]))
        )

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_slices(byte_lengths(texts)):
                yield func(texts[rows])

    prepare_workers(SparkSession.active())
    return process_texts(coalesce(text, lit("")))
