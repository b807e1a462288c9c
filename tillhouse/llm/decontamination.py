"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton.

Documents and benchmark items are normalized the same way: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. Items are split into half-window phrases, so
every window contains a phrase and the automaton needs only one state per benchmark byte. Each
document is scanned once, without a shuffle. A phrase match is extended along its item in both
directions, accepted if it covers a full window, and mapped back to offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from operator import eq
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import map_texts
from tillhouse.llm.spans import SPANS_TYPE, merge_spans, total_length
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.frames import union_all

_FINDINGS_SCHEMA = f"n_words bigint, item_ids array<string>, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ARROW_FINDINGS = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "word_spans": _ARROW_SPANS,
        "spans": _ARROW_SPANS,
    }
)

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class ContaminationRule:
    """Flag a text if at least `percent` of its words (minimum one) fall in benchmark windows.

    A window is `window` consecutive words from one of an item's `fields`, such as its question or
    answer; a shorter field counts as one window. An automaton uses about 70 times the memory of
    its text, so a benchmark larger than `automaton_bytes` is sharded, with one scan per shard.
    """

    window: int = 13
    percent: int = 5
    fields: Sequence[str] = ("text",)
    automaton_bytes: int = 4 << 20


def contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` for each row.

    `item_ids` lists the matched items, sorted as strings, and `spans` the matched passages as code
    point offsets. A null text has no words. Duplicate rows and rows with a null id are evaluated
    normally. An item with no words never matches; one with a null `item_id` counts towards `n_hit`
    but is not listed. Texts are never truncated and other columns are ignored. Empty input returns
    no rows, and an empty benchmark flags no documents.
    """
    findings = col("found")
    return _scan_documents(docs.select("doc_id", "text"), benchmark, rule).select(
        "row.doc_id",
        "found.n_words",
        total_length(findings["word_spans"]).alias("n_hit"),
        "found.item_ids",
        "found.spans",
        _is_contaminated(findings, rule).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `contamination` flags, preserving all columns."""
    scanned = _scan_documents(docs, benchmark, rule)
    return scanned.where(~_is_contaminated(col("found"), rule)).select("row.*")


def _is_contaminated(findings: Column, rule: ContaminationRule) -> Column:
    n_hit = total_length(findings["word_spans"])
    return (n_hit > 0) & (100 * n_hit >= rule.percent * findings["n_words"])


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each document as a `row` struct, with its scan results in `found`."""
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*rule.fields)).alias("text")
    )
    items = items.where(col("text").isNotNull()).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_shards = -(-total_bytes // rule.automaton_bytes)

    def scan_shard(text: Column, shard: int) -> Column:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        scanner = _BenchmarkScanner(
            [tuple(item) for item in shard_items.collect()], rule.window
        )
        broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)
        return map_texts(
            text, lambda texts: broadcast_scanner.value.scan(texts), _FINDINGS_SCHEMA
        )

    text = col("row.text")
    rows = docs.select(struct("*").alias("row"))
    if n_shards == 1:
        return rows.withColumn("found", scan_shard(text, 0))

    def collect_flattened(field: str) -> Column:
        return flatten(collect_set(f"found.{field}"))

    rows = rows.withColumn("digest", sha2(coalesce(text, lit("")), 256))
    scans = (
        rows.select("digest", scan_shard(text, shard).alias("found"))
        for shard in range(n_shards)
    )
    merged_findings = struct(
        F.max("found.n_words").alias("n_words"),
        sort_array(array_distinct(collect_flattened("item_ids"))).alias("item_ids"),
        merge_spans(collect_flattened("word_spans")).alias("word_spans"),
        merge_spans(collect_flattened("spans")).alias("spans"),
    )
    findings_by_digest = (
        union_all(scans).groupBy("digest").agg(merged_findings.alias("found"))
    )
    return lookup_join(rows, findings_by_digest, "digest")


class _PhraseContext(NamedTuple):
    """An item's words around a phrase, nearest first; `needs` of them must match to fill a window."""

    needs: int
    before: tuple[bytes, ...]
    after: tuple[bytes, ...]


@dataclass(frozen=True)
class _BenchmarkScanner:
    """Match benchmark items on UTF-8 bytes, passed to the automaton as Latin-1 characters."""

    items: list[tuple[str | None, str]]
    window: int

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        phrase_index = defaultdict(lambda: defaultdict(set))
        for item_id, text in self.items:
            words = tuple(text.encode().translate(_NORMALIZATION_TABLE).split())
            n_context = self.window // 2 if len(words) > self.window else 0
            length = min(len(words), self.window) - n_context
            for start in range(
                0, len(words) - length + 1 if words else 0, n_context + 1
            ):
                end = start + length
                before = words[max(start - n_context, 0) : start]
                context = _PhraseContext(
                    n_context, before[::-1], words[end : end + n_context]
                )
                phrase_index[words[start:end]][context].update({item_id} - {None})
        automaton = ahocorasick.Automaton()
        for phrase, contexts in phrase_index.items():
            automaton.add_word(
                _join_padded(phrase), (len(phrase), tuple(contexts.items()))
            )
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [self._scan_one(text) for text in encoded_texts], _ARROW_FINDINGS
        )

    def _scan_one(self, text: bytes) -> tuple:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        item_ids, hits, spans = set(), set(), []
        for start, end, matched_ids in self._hits(words):
            hits.add((start, end))
            item_ids |= matched_ids
        for start, end in sorted(hits):
            if spans and start < spans[-1][1]:
                start = spans[-1][0]
                end = max(end, spans.pop()[1])
            spans.append((start, end))
        return (
            len(words),
            sorted(item_ids),
            spans,
            _to_code_point_spans(text, normalized, spans),
        )

    def _hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Yield `(start, end, item_ids)` for each match that covers at least one window."""
        text, prev_offset, end = _join_padded(words), 0, 0
        # Matches are ordered by end offset, which points at the space after the phrase's last word.
        for offset, (length, contexts) in (
            self._automaton.iter(text) if self._automaton else ()
        ):
            end += text.count(" ", prev_offset, offset)
            start, prev_offset = end - length, offset
            for (n_context, before, after), item_ids in contexts:
                n_left = _common_prefix_length(
                    before, reversed(words[max(start - n_context, 0) : start])
                )
                n_right = _common_prefix_length(after, words[end : end + n_context])
                if n_left + n_right >= n_context:
                    yield start - n_left, end + n_right, item_ids


def _common_prefix_length(left: Iterable[bytes], right: Iterable[bytes]) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _join_padded(words: Sequence[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _to_code_point_spans(
    text: bytes, normalized: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple]:
    """Convert word spans to code point spans. Relies on normalization preserving byte offsets."""
    if not word_spans:
        return []
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    boundaries -= np.searchsorted(continuation_bytes, boundaries)
    return [
        (boundaries[2 * start], boundaries[2 * end - 1]) for start, end in word_spans
    ]
