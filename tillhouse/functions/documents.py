"""Strict JSON parsing.

Plain `from_json` is too permissive for a feed that has to be audited: it ignores trailing
content, coerces numbers in string fields and cannot distinguish `{}` from an all-null record.
These expressions use the variant type, which preserves each value's original JSON type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    octet_length,
    raise_error,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
)

_JSON_OBJECT_TYPE = "map<string,variant>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Variants are limited to 128 MiB. No element of a document below this size can reach that limit.
_SAFE_VARIANT_BYTES = 16 << 20


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate key instead of rejecting it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_elements(text: Column) -> Column:
    """Parse JSON into an array of variants, treating a non-array document as a single element.

    The result is null if the text is not exactly one well-formed JSON document. The document may
    have any size; a single element that is too large for a variant raises an error.
    """
    is_array = text.rlike(r"\A[ \t\r\n]*\[")
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    as_array = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))
    wrapped = concat(lit("["), as_array, lit(f',["{sentinel}"]]'))
    too_large = (octet_length(text) > _SAFE_VARIANT_BYTES) & (
        json_array_length(wrapped) == 2
    )

    def extract_elements(doc: Column) -> Column:
        elements = get(doc, 0)
        has_sentinel = get(get(doc, 1), 0).try_cast("string") == sentinel
        return when(has_sentinel & (is_array | (size(elements) == 1)), elements).when(
            too_large,
            raise_error("cannot read an element of a very large JSON document"),
        )

    # Bind the document to a lambda variable so it is parsed once, however often it is referenced.
    parsed = from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)
    return transform(array(parsed), extract_elements)[0]


def json_objects(text: Column) -> Column:
    """Return the non-empty objects from `json_elements` as maps."""
    return F.filter(
        transform(json_elements(text), as_object), lambda fields: size(fields) > 0
    )


def as_object(value: Column) -> Column:
    """Convert a variant to a map of its fields, or null if it is not an object."""
    return try_variant_get(value, "$", _JSON_OBJECT_TYPE)


def typed_field(json_object: Column, name: str, data_type: str) -> Column:
    """Return a field as `data_type`, or null. String, bigint and boolean allow no coercion."""
    value = json_object[name]
    if data_type.lower() not in ("string", "bigint", "boolean"):
        return value.try_cast(data_type)
    return when(
        schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
