"""Column expressions for spans: structs with a zero-based `start` and an exclusive `end`.

They use only built-in functions and need no shuffle. Appending to an array and seeking in a
string both take linear time in Spark, so long arrays are processed in chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_CHUNK_SIZE = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(F.array(value), lambda x: func(x))[0]


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    fields = {"start": start.cast("bigint"), "end": end.cast("bigint"), **extra_fields}
    return struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the running totals of non-negative numbers, or running maxima with `F.greatest`."""
    zero = lit(0).cast("bigint")

    def reduce_chunk(values: Column) -> Column:
        return aggregate(values, zero, lambda acc, value: combine(acc, value))

    def scan(values: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), value))

        return aggregate(values, F.array(initial), accumulate)

    def scan_chunks(chunks: Column) -> Column:
        return let(
            scan(transform(chunks, reduce_chunk), zero),
            lambda prefixes: transform(
                chunks,
                lambda chunk, i: F.slice(scan(chunk, prefixes[i]), 2, _CHUNK_SIZE),
            ),
        )

    return flatten(let(_chunk_array(numbers), scan_chunks))


def regex_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as code point spans with the matched `text`."""

    def locate_matches(matches: Column) -> Column:
        strides = let(
            split(text, pattern),
            lambda gaps: transform(
                matches, lambda match, i: length(gaps[i]) + length(match)
            ),
        )
        ends = when(size(matches) > 0, prefix_scan(strides)).otherwise(F.array())
        return zip_with(
            matches, ends, lambda match, end: span(end - length(match), end, text=match)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those that overlap."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        start_markers = transform(
            sorted_spans,
            lambda x, i: when((i == 0) | (x["start"] >= get(max_ends, i - 1)), i),
        )

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(group_start: Column, i: Column) -> Column:
                group_end = coalesce(get(group_starts, i + 1), size(sorted_spans))
                return span(sorted_spans[group_start]["start"], max_ends[group_end - 1])

            return transform(group_starts, merge_group)

        return let(array_compact(start_markers), merge_groups)

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda ends: merge(sorted_spans, ends),
        ),
    )


def total_length(spans: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span of the text with `marker`. Overlapping spans share one marker."""

    def find_gaps(merged_spans: Column) -> Column:
        starts = concat(F.array(lit(0)), merged_spans["end"])
        ends = concat(merged_spans["start"], F.array(length(text)))
        return zip_with(starts, ends, lambda start, end: span(start, end))

    def extract_texts(gaps: Column) -> Column:
        offset = gaps[0]["start"]
        return let(
            _slice_text(text, offset, element_at(gaps, -1)["end"]),
            lambda chunk_text: transform(
                gaps,
                lambda gap: _slice_text(
                    chunk_text, gap["start"] - offset, gap["end"] - offset
                ),
            ),
        )

    return array_join(
        flatten(
            transform(_chunk_array(let(merge_spans(spans), find_gaps)), extract_texts)
        ),
        marker,
    )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def _chunk_array(values: Column) -> Column:
    def split_into_chunks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _CHUNK_SIZE))

    return let(values, split_into_chunks)
