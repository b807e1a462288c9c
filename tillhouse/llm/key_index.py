"""A distributed index for finding hash keys shared by multiple documents.

Each document has hundreds of keys, nearly all unique, and the overhead of one Spark row per key
would far exceed the key itself. Keys are therefore shuffled as packed arrays, one per batch and
bucket, and only shared keys become rows. The bucket count scales with the data to bound bucket
size. Above `FAN_OUT` buckets the arrays would be too short, so keys are routed through multiple
shuffles, each resolving one digit of the bucket id.

To handle skew, all but the first few documents of a key are emitted as matches before each shuffle
and whenever a bucket fills up. Even a hot key found in a third of all documents stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod

from tillhouse.llm.arrays import RaggedArray, changes, duplicate_key_indices, mix64
from tillhouse.llm.batches import Batches, map_chunks, group_sorted_batches

BUCKET_KEYS = 1 << 20
FAN_OUT = 1 << 13
MAX_DOCS_PER_KEY = 32

# Key width in the shuffle. Short keys take half the bytes; one in 4,000 gets a false match.
FULL_KEYS, SHORT_KEYS = np.uint64, np.uint32

_BATCH_KEYS = BUCKET_KEYS * 5 // 4


class IndexEntries(NamedTuple):
    """Uniformly distributed 64-bit keys, with their document ids and caller-defined integer tags."""

    key: np.ndarray
    doc_id: np.ndarray
    tag: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[IndexEntries]) -> IndexEntries:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, places: np.ndarray) -> IndexEntries:
        return IndexEntries(*(column[places] for column in self))


class KeyMatches(NamedTuple):
    """Entries with a shared key, each paired with a matching entry that has a lower document id.

    The document with the lowest id is paired with itself. All documents that share a key get the
    same `key` value. Keys shared by the same small set of documents also map to one value, so the
    overlap between two duplicates is reported once.
    """

    key: np.ndarray
    doc_id: np.ndarray
    tag: np.ndarray
    earlier_id: np.ndarray
    earlier_tag: np.ndarray


_PACKED_SCHEMA = "bucket bigint, " + ", ".join(
    f"{name} binary" for name in KeyMatches._fields
)


def find_shared_keys(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], IndexEntries],
    columns: Iterable[str],
    expected_keys: int,
    key_type: type = FULL_KEYS,
) -> DataFrame:
    """Return all `KeyMatches` grouped by `columns`, with each group's row count in `entries`.

    `extract_entries` returns the keys for a chunk of `texts`. The texts must be read in the same
    order on a task retry, as they are from a stored table. `expected_keys` only sizes the buckets.
    """
    columns = list(columns)
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plan = _ShufflePlan.plan(expected_keys, partitions, key_type)

    def scatter(batches: Batches) -> Batches:
        for chunk in batches:
            key, doc_id, tag = extract_entries(chunk)
            source_bucket = int(key.sum()) % plan.buckets
            yield from plan.send(
                IndexEntries(plan.normal(key), doc_id, tag), source_bucket, 1
            )

    def rebucket(hop: int, batches: Batches) -> Batches:
        for bucket, parts in group_sorted_batches(batches, "bucket"):
            if bucket < 0:
                yield from parts
                continue
            for entries in _batch_entries(
                plan.received(part, bucket, hop - 1) for part in parts
            ):
                yield from plan.send(entries, bucket, hop)

    def gather(batches: Batches) -> Batches:
        for bucket, parts in group_sorted_batches(batches, "bucket"):
            if bucket < 0:
                match_batches = (
                    KeyMatches(*map(_unpack, part.columns[1:])) for part in parts
                )
            else:
                match_batches = find_bucket_matches(
                    plan.received(part, bucket, plan.hops) for part in parts
                )
            for matches in match_batches:
                yield pa.record_batch(matches._asdict()).select(columns)

    packed = map_chunks(texts, scatter, _PACKED_SCHEMA)
    for hop in range(2, plan.hops + 1):
        packed = plan.shuffled(packed).mapInArrow(
            partial(rebucket, hop), _PACKED_SCHEMA
        )
    schema = ", ".join(f"{name} bigint" for name in columns)
    all_matches = plan.shuffled(packed).mapInArrow(gather, schema)
    return all_matches.groupBy(columns).agg(count("*").alias("entries"))


def estimate_word_count(texts: DataFrame) -> int:
    """Estimate the word count on the high side; an overestimate only gives more, smaller buckets."""
    return (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // 4


def find_bucket_matches(
    parts: Iterable[IndexEntries], limit: int = _BATCH_KEYS
) -> Iterator[KeyMatches]:
    """Yield matches from a stream of entries, buffering a few per key plus about `limit` more."""
    buffer = None
    for batch in _batch_entries(parts, limit):
        if buffer:
            buffer, overflow = _split_earliest_entries(buffer)
            yield overflow
        buffer = IndexEntries.joined([buffer, batch]) if buffer else batch

    indices, starts, rank = _rank_entries(buffer, 1)
    key, doc_id, tag = buffer.take(indices)
    max_rank = np.zeros_like(rank)
    doc_set_hash = np.zeros_like(key)
    np.maximum.at(max_rank, starts, rank)
    np.add.at(doc_set_hash, starts, mix64(mix64(doc_id) + tag.view(np.uint64)))
    match_key = np.where(
        max_rank[starts] < MAX_DOCS_PER_KEY, doc_set_hash[starts], key
    ).view(np.int64)
    match_columns = (match_key, doc_id, tag, doc_id[starts], tag[starts])
    yield KeyMatches(*(column[max_rank[starts] > 0] for column in match_columns))


@dataclass(frozen=True)
class _ShufflePlan:
    """Radix partitioning plan: bucket ids have `hops` base-`fan` digits, one resolved per shuffle."""

    fan: int
    hops: int
    partitions: int
    key_type: type

    @classmethod
    def plan(cls, expected_keys: int, partitions: int, key_type: type) -> _ShufflePlan:
        n_buckets = partitions * ceil(
            max(expected_keys, 1) / (partitions * BUCKET_KEYS)
        )
        hops = max(ceil(log(n_buckets, FAN_OUT)), 1)
        return cls(ceil(n_buckets ** (1 / hops)), hops, partitions, key_type)

    @property
    def buckets(self) -> int:
        return self.fan**self.hops

    def normal(self, keys: np.ndarray) -> np.ndarray:
        """Normalize short keys by replacing the upper 32 bits with the bucket id."""
        if self.key_type is FULL_KEYS:
            return keys
        return (keys >> 32) % self.buckets << 32 | keys.astype(SHORT_KEYS)

    def send(self, entries: IndexEntries, source_bucket: int, hop: int) -> Batches:
        (key, doc_id, tag), overflow = _split_earliest_entries(entries)
        modulus = self.fan**hop
        target_buckets = (key >> 32).view(
            np.int64
        ) % modulus + source_bucket // modulus * modulus
        yield _pack(
            target_buckets, IndexEntries(key.astype(self._type_at(hop)), doc_id, tag)
        )
        # Already resolved matches pass through in negative buckets, hash-partitioned by document.
        yield _pack(
            -1 - (mix64(overflow.doc_id) % self.partitions).view(np.int64), overflow
        )

    def shuffled(self, packed: DataFrame) -> DataFrame:
        partition_id = pmod("bucket", lit(self.partitions)).cast("int")
        # Sort by every column so that row order is deterministic across task retries.
        repartitioned = packed.repartitionById(self.partitions, partition_id)
        return repartitioned.sortWithinPartitions(packed.columns)

    def received(self, batch: pa.RecordBatch, bucket: int, hop: int) -> IndexEntries:
        key = _unpack(batch["key"], self._type_at(hop))
        if key.dtype == SHORT_KEYS:
            key = key | np.uint64(bucket << 32)
        return IndexEntries(key, _unpack(batch["doc_id"]), _unpack(batch["tag"]))

    def _type_at(self, hop: int) -> type:
        return self.key_type if hop == self.hops else FULL_KEYS


def _batch_entries(
    parts: Iterable[IndexEntries], limit: int = _BATCH_KEYS
) -> Iterator[IndexEntries]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part.key)
        if size > limit:
            yield IndexEntries.joined(buffer)
            buffer, size = [], 0
    if buffer:
        yield IndexEntries.joined(buffer)


def _split_earliest_entries(entries: IndexEntries) -> tuple[IndexEntries, KeyMatches]:
    """Return entries for each key's first `MAX_DOCS_PER_KEY + 1` documents, and the rest as matches."""
    indices, starts, rank = _rank_entries(entries, MAX_DOCS_PER_KEY + 1)
    hot_entries = entries.take(indices)
    is_overflow = rank > MAX_DOCS_PER_KEY
    is_duplicate = ~changes(*hot_entries)
    overflow = hot_entries.take(is_overflow)
    earliest = hot_entries.take(starts[is_overflow])
    if len(indices):
        entries = IndexEntries(
            *(np.delete(col, indices[is_overflow | is_duplicate]) for col in entries)
        )
    return entries, KeyMatches(
        overflow.key.view(np.int64), *overflow[1:], *earliest[1:]
    )


def _rank_entries(
    entries: IndexEntries, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank the entries whose key occurs more than `threshold` times.

    Returns their indices sorted by key, document and tag, the position where each entry's key
    starts in that order, and the zero-based dense rank of its document within the key.
    """
    indices = duplicate_key_indices(entries.key, threshold)
    indices = indices[np.lexsort(entries.take(indices)[::-1])]
    key, doc_id, _ = entries.take(indices)
    is_key_start = changes(key)
    global_rank = np.cumsum(changes(key, doc_id))
    starts = np.flatnonzero(is_key_start)[np.cumsum(is_key_start) - 1]
    return indices, starts, global_rank - global_rank[starts]


def _pack(buckets: np.ndarray, columns: IndexEntries | KeyMatches) -> pa.RecordBatch:
    # A stable sort keeps a document's entries together, so that its id and tag compress well.
    order = pc.sort_indices(buckets).to_numpy().view(np.int64)
    buckets = buckets[order]
    starts = np.flatnonzero(changes(buckets))
    bounds = np.append(starts, len(order))
    packed = [RaggedArray(values[order], bounds).to_bytes() for values in columns]
    null_columns = dict.fromkeys(KeyMatches._fields, pa.nulls(len(starts), pa.binary()))
    return pa.record_batch(
        {"bucket": buckets[starts]} | null_columns | dict(zip(null_columns, packed))
    )


def _unpack(packed: pa.Array, value_type: type = np.int64) -> np.ndarray:
    return RaggedArray.of_bytes(packed, value_type).values
