"""Type inference for schemaless data: all-string tables, such as CSV, and JSON records.

Spark's `inferSchema` reads 007 as 7 and money as floating point, which can make distinct rows
equal. This module checks every value and casts a column only when the cast is lossless.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    nullif,
    octet_length,
    schema_of_variant_agg,
    substring_index,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillhouse.operators.profiling import column, aggregate_per_column

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# The types that naive inference would assign, narrowest first. Anything else is "text".
TYPE_PATTERNS = {
    "integer": r"-?[0-9]+",
    "number": r"-?[0-9]+(\.[0-9]+)?",
    "timestamp": rf"{_DATE} {_TIME}\.[0-9]{{6}}",
}
ZERO_PADDED_PATTERN = r"0[0-9]+"

# Database export formats. Leading zeros and negative zero are excluded, as a cast would lose them.
EXPORT_TYPE_PATTERNS = {
    "decimal": r"(?!-[0.]+\z)-?(0|[1-9][0-9]*)(\.[0-9]+)?",
    "timestamp_ntz": rf"(?!0000){_DATE} {_TIME}(\.[0-9]{{1,6}})?",
    "date": rf"(?!0000){_DATE}",
    "boolean": "(t|f|true|false)",
}

BIGINT_DIGITS = 18
DECIMAL_DIGITS = 38


def infer_types(table: str, df: DataFrame) -> DataFrame:
    """Infer each string column's type and count its values with leading zeros.

    The type is the first entry in `TYPE_PATTERNS` that matches all values. Nulls and empty
    strings are ignored, and a column without values is "text".
    """
    return aggregate_per_column(table, df, _type_inference_aggregates)


def infer_column_casts(df: DataFrame) -> list[Column]:
    """Return the columns of an all-string table, each cast to its narrowest lossless type.

    A column stays a string if it contains an empty string or an invalid date, or has no values.
    """
    column_stats = aggregate_per_column(
        "", _deduplicate_within_batches(df), _pattern_and_width_aggregates
    ).collect()
    return [
        column(stats.column_name).cast(_choose_lossless_type(stats))
        for stats in column_stats
    ]


def expand_variant_records(
    df: DataFrame, variant_col: str, variant_schema: str | None = None
) -> DataFrame:
    """Expand a stored table's variant column of JSON objects into one column per field.

    Nested objects and arrays keep their structure. Mixed-type and all-null fields become strings.
    Names that collide, ignoring case, get a trailing underscore. Inferring the schema costs a
    scan, unless the result of `schema_of_variant_agg` is passed as `variant_schema`.
    """
    variant_schema = (
        variant_schema or df.agg(schema_of_variant_agg(variant_col)).first()[0]
    )
    ddl = re.sub(
        "`[^`]*`|(OBJECT<)",
        lambda match: "STRUCT<" if match[1] else match[0],
        variant_schema,
    )
    schema = _to_storable_type(DataType.fromDDL(ddl))
    other_cols = df.drop(variant_col).columns
    if not isinstance(schema, StructType):
        return df.select(other_cols)
    record_struct = (
        col(variant_col)
        .cast(schema)
        .cast(_disambiguate_field_names(schema, other_cols))
    )
    return df.select(*other_cols, inline(F.array(record_struct)))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _type_inference_aggregates(text: Column, kind: str) -> dict[str, Column]:
    value = nullif(text, lit(""))
    matching_types = [
        when(bool_and(_matches_pattern(value, pattern)), type_name)
        for type_name, pattern in TYPE_PATTERNS.items()
    ]
    return {
        "inferred_type": coalesce(*matching_types, lit("text")),
        "value_count": count(value),
        "zero_padded": count_if(
            text.startswith("0") & _matches_pattern(text, ZERO_PADDED_PATTERN)
        ),
    }


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each column per Arrow batch, padding with nulls, to reduce pattern matching."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_arrays = [values.unique() for values in batch.columns]
            max_length = max(map(len, unique_arrays))
            padded = [
                pa.concat_arrays([array, pa.nulls(max_length - len(array), array.type)])
                for array in unique_arrays
            ]
            yield pa.record_batch(padded, names=batch.schema.names)

    temp_names = [f"text{index}" for index in range(len(df.columns))]
    schema = ", ".join(f"{name} string" for name in temp_names)
    return (
        df.toDF(*temp_names).mapInArrow(deduplicate_batches, schema).toDF(*df.columns)
    )


def _pattern_and_width_aggregates(text: Column, kind: str) -> dict[str, Column]:
    """Build aggregates for a type bitmask and the maximum integer digits and scale.

    Each matched entry in `EXPORT_TYPE_PATTERNS` sets one bit; an unmatched string sets all bits.
    """
    type_mask = when(text.isNull(), 0)
    for bit, (data_type, pattern) in enumerate(EXPORT_TYPE_PATTERNS.items()):
        is_castable = (
            lit(True)
            if data_type == "decimal"
            else text.try_cast(data_type).isNotNull()
        )
        type_mask = type_mask.when(
            _matches_pattern(text, pattern) & is_castable, 1 << bit
        )
    integer_length = octet_length(substring_index(text, ".", 1))
    return {
        "forms": bit_or(type_mask.otherwise(-1)),
        "digits": F.max(integer_length - text.startswith("-").cast("int")),
        "places": F.max(greatest(octet_length(text) - integer_length - 1, lit(0))),
    }


def _choose_lossless_type(stats: Row) -> str:
    data_type = {1 << bit: name for bit, name in enumerate(EXPORT_TYPE_PATTERNS)}.get(
        stats.forms
    )
    if data_type != "decimal":
        return data_type or "string"
    required_precision = stats.digits + stats.places
    if not stats.places and required_precision <= BIGINT_DIGITS:
        return "bigint"
    if required_precision > DECIMAL_DIGITS:
        return "string"
    # Using only two fixed precisions keeps the schema stable across daily snapshots.
    precision = BIGINT_DIGITS if required_precision <= BIGINT_DIGITS else DECIMAL_DIGITS
    return f"decimal({precision},{stats.places})"


def _to_storable_type(kind: DataType) -> DataType:
    """Recursively replace types that Parquet or `distinct` does not support with strings."""
    if isinstance(kind, ArrayType):
        return ArrayType(_to_storable_type(kind.elementType))
    if isinstance(kind, StructType) and kind.fields:
        return StructType(
            [
                StructField(field.name, _to_storable_type(field.dataType))
                for field in kind
            ]
        )
    return (
        StringType() if isinstance(kind, VariantType | NullType | StructType) else kind
    )


def _disambiguate_field_names(kind: DataType, reserved: Iterable[str] = ()) -> DataType:
    if isinstance(kind, ArrayType):
        return ArrayType(_disambiguate_field_names(kind.elementType))
    if not isinstance(kind, StructType):
        return kind
    used_names = {"", *map(str.lower, reserved)}
    renames = {}
    # Sort descending so that the lowercase spelling keeps its name in a collision.
    for original in sorted(kind.names, reverse=True):
        renames[original] = original
        while renames[original].lower() in used_names:
            renames[original] += "_"
        used_names.add(renames[original].lower())
    return StructType(
        [
            StructField(renames[field.name], _disambiguate_field_names(field.dataType))
            for field in kind
        ]
    )
