"""Deduplicate cumulative chat logs to their longest snapshots and render them for training.

A service that logs the full history with every request stores a conversation once per turn. Each
conversation's prefixes get a rolling hash, and an anti-join drops conversations whose full hash
matches a proper prefix of another. This step sorts and joins only digests; message text is
shuffled once, for rendering. Only built-in DataFrame functions are used.

The input columns are `conv_id`, `turn`, `role` and `text`; others are ignored. Rows with a null
`conv_id` are dropped and duplicate rows are removed. A null role defaults to `unknown` and null
text to an empty string. Rows with a null `turn` sort last, and ties are broken by a digest of
role and text. Turn numbers are used only for ordering, so gaps do not matter. Messages are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.selection import broadcast_if_small
from tillhouse.llm.spans import prefix_scan, span
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import OrderedRows
from tillhouse.runtime.scratch import materialize

SEGMENT_TURNS = 1024

_TURN_KEY = ["conv_id", "unnumbered", "turn", "digest"]
# Two independent 64-bit hashes, summed as decimals to avoid overflow.
_HASH_COLUMNS = ("lane_a", "lane_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Format for each turn: `turn_start`, role, newline, text, `turn_end`, newline."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_roles: Sequence[str] = ("assistant",)

    def header(self, turn: Column) -> Column:
        role = regexp_replace(self._defused(turn["role"]), r"\s+", " ")
        return concat(lit(self.turn_start), role, lit("\n"))

    def body(self, turn: Column) -> Column:
        return concat(self._defused(turn["text"]), lit(self.turn_end))

    def _defused(self, text: Column) -> Column:
        """Escape turn markers in a message by inserting a space, preventing turn injection."""
        for marker in (self.turn_start, self.turn_end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render conversations that are not a prefix of another, keeping the lowest ID of duplicates.

    Returns `conv_id`, `segment`, `n_turns`, `n_copies` (the number of identical conversations),
    `text` and `loss_spans` (code point ranges of messages from `trained_roles`, including the end
    marker). To bound row size, conversations with more than `segment_turns` turns are split into
    one row per segment, numbered from 0.
    """
    messages = _normalize_turns(turns)
    prefixes = materialize(_prefix_hashes(messages))
    segmented = prefixes.withColumn(
        "segment", floor((col("position") - 1) / segment_turns)
    )
    segment_keys = segmented.where((col("position") - 1) % segment_turns == 0).select(
        "conv_id", "segment"
    )
    # Only turns beyond the first segment need a segment lookup, and most logs have none.
    segment_lookup = broadcast_if_small(
        segmented.where(col("segment") > 0).select(*_TURN_KEY, "segment"), 6
    )
    sorted_turns = sort_array(collect_set(struct(*_TURN_KEY[1:], "role", "text")))
    segments = (
        lookup_join(messages, segment_lookup, _TURN_KEY, "left")
        .groupBy("conv_id", zeroifnull("segment").alias("segment"))
        .agg(sorted_turns.alias("turns"))
        .join(
            lookup_join(segment_keys, _maximal_conversations(prefixes), "conv_id"),
            ["conv_id", "segment"],
        )
    )

    def render_turn(turn: Column) -> Column:
        return concat(template.header(turn), template.body(turn), lit("\n"))

    def get_loss_span(turn: Column, end_offset: Column) -> Column:
        body_span = span(end_offset - 1 - length(template.body(turn)), end_offset - 1)
        return when(turn["role"].isin(*template.trained_roles), body_span)

    end_offsets = prefix_scan(transform("parts", lambda part: length(part)))
    return segments.withColumn("parts", transform("turns", render_turn)).select(
        "conv_id",
        "segment",
        size("turns").alias("n_turns"),
        "n_copies",
        array_join("parts", "").alias("text"),
        array_compact(zip_with("turns", end_offsets, get_loss_span)).alias(
            "loss_spans"
        ),
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    digest = sha2(concat_ws(":", length(role), role, text), 256)
    return turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        coalesce("turn", lit(0)).alias("turn"),
        unhex(left(digest, lit(32))).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _prefix_hashes(messages: DataFrame) -> DataFrame:
    """Compute each turn's 1-based `position`, rolling prefix hash and `is_last` flag."""
    ordered = OrderedRows.of(
        messages.select(*_TURN_KEY).distinct(), _TURN_KEY[:1], _TURN_KEY[1:]
    )
    numbered = ordered.scan(sums={"position": lit(1)}, following={"next": col("turn")})
    hash_terms = {
        name: xxhash64(lit(name), "position", "digest").cast("decimal(20,0)")
        for name in _HASH_COLUMNS
    }
    return (
        numbered.scan(sums=hash_terms)
        .rows.withColumn("is_last", col("next").isNull())
        .drop("next")
    )


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_copies` for conversations that are not a proper prefix of another."""
    join_keys = ["position", *_HASH_COLUMNS]
    full_hashes = prefixes.where("is_last").groupBy(*join_keys)
    full_hashes = full_hashes.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.where(~col("is_last")).select(*join_keys).distinct()
    return full_hashes.join(proper_prefixes, join_keys, "left_anti").select(
        "conv_id", "n_copies"
    )
