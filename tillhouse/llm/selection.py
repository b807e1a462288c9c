"""Join ids, labels or results to documents, shuffling the text only when necessary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

# Maximum number of 64-bit values to broadcast.
BROADCAST_VALUES = 2_000_000


def broadcast_if_small(side: DataFrame, values_per_row: Column | int = 1) -> DataFrame:
    """Count the values in a materialized numeric table and broadcast it if within the limit.

    Above `BROADCAST_VALUES` it gets a sort-merge join hint instead. Both strategies keep the order
    of the joined rows deterministic across task retries.
    """
    n_values = side.agg(F.sum(lit(values_per_row))).first()[0] or 0
    return broadcast(side) if n_values <= BROADCAST_VALUES else side.hint("merge")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in the materialized `ids` table."""
    return _join_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is null or not in the materialized `ids` table."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(ids.select(col("doc_id").alias("listed")))
    return docs.join(join_keys, docs["doc_id"] == join_keys["listed"], how)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled ids by hash and return their distinct `text` and `label`.

    Labels other than 0 and 1 are ignored. The sample is deterministic for the same input tables.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .distinct()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return sample.select(coalesce("text", lit("")).alias("text"), "label").distinct()
