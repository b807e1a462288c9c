"""Deduplication that keeps related rows colocated."""

from __future__ import annotations

import uuid
from math import ceil
from typing import TypedDict

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    rand,
    when,
    xxhash64,
)

from tillhouse.operators.profiling import column

# These settings only tune partitioning; they do not affect results.
ROWS_PER_TASK = 500_000
SAMPLES_PER_TASK = 1_000
HOT_KEY_SAMPLE_THRESHOLD = 100

# A sketch of this size captures every value making up at least 4 / SKETCHED_VALUES of a sample.
SKETCHED_VALUES = 100_000


class KeySample(TypedDict):
    """Sample size and hot key hashes for a table's first column."""

    size: int
    hot: list[int]


def observe_keys(rows: DataFrame, observation: Observation) -> DataFrame:
    """Return the rows unchanged, recording a `KeySample` in `observation` when they are written."""
    key_col = f"key_{uuid.uuid4().hex}"
    is_sampled = rand(seed=0) < SAMPLES_PER_TASK / ROWS_PER_TASK
    hashed_df = rows.withColumn(
        key_col, when(is_sampled, xxhash64(column(rows.columns[0])))
    )
    top_keys = expr(f"approx_top_k({key_col}, {SKETCHED_VALUES}, {SKETCHED_VALUES})")
    hot_keys = array_compact(
        F.filter(top_keys, lambda entry: entry["count"] > HOT_KEY_SAMPLE_THRESHOLD)[
            "item"
        ]
    )
    return hashed_df.observe(
        observation, count(key_col).alias("size"), hot_keys.alias("hot")
    ).drop(key_col)


def deduplicate_colocated(
    rows: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Drop exact duplicates like `distinct`, partitioning large tables by their first column.

    Hashing whole rows spreads the lines of one order across partitions, which hurts compression
    in later shuffles and files. Here only hot keys are salted with a whole-row hash. A sample of
    the first column determines the hot keys and the partition count. Sampling costs an extra scan
    unless a `sample` was observed at write time, so the rows should come from a stored table.
    """
    cols = [column(name) for name in rows.columns]
    key_hash = xxhash64(cols[0])
    if not sample or sample["size"] * 4 / SKETCHED_VALUES > HOT_KEY_SAMPLE_THRESHOLD:
        sample = _sample_keys(rows.select(key_hash.alias("first")))
    num_partitions = ceil(sample["size"] / SAMPLES_PER_TASK)
    hot_keys = sample["hot"]
    if num_partitions <= 1:
        return rows.distinct()
    salt = when(key_hash.isin(hot_keys), pmod(xxhash64(*cols), lit(num_partitions)))
    # Without hot keys the salt would be a constant, which makes Spark shuffle a second time.
    salt_cols = {f"part_{uuid.uuid4().hex}": salt} if hot_keys else {}
    partitioned_df = rows.withColumns(salt_cols).repartition(
        num_partitions, cols[0], *salt_cols
    )
    return partitioned_df.distinct().drop(*salt_cols).sortWithinPartitions(cols[0])


def _sample_keys(keys: DataFrame) -> KeySample:
    sample_df = keys.sample(SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0)
    hot_keys_agg = collect_list(
        when(col("count") > HOT_KEY_SAMPLE_THRESHOLD, col("first"))
    )
    size, hot_keys = (
        sample_df.groupBy("first").count().agg(F.sum("count"), hot_keys_agg).first()
    )
    return KeySample(size=size or 0, hot=hot_keys)
