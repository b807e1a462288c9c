"""Snapshot readers and writers, configured for lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

CSV = "csv"
JSON_LINES = "json"
JSON_DOCUMENT = "json_document"
PARQUET = "parquet"
VERBATIM = "verbatim"
READABLE = (CSV, JSON_LINES, JSON_DOCUMENT, PARQUET)

# Compressed and multiline CSV files are not splittable, so limit each file to a size that a
# single task can handle.
CSV_ROWS_PER_FILE = 2_000_000

# Spark's default timestamp formats truncate to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Standard CSV: quotes are escaped by doubling, and backslash and NUL have no special meaning.
_CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Widely supported codecs that readers detect automatically.
_COMPRESSION = {
    CSV: {"compression": "gzip", "zlib.compress.level": "THREE"},
    PARQUET: {"compression": "zstd"},
}


def create_compressed_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer with stronger CSV and Parquet compression, for daily full snapshots."""
    return create_writer(df, file_format).options(**_COMPRESSION.get(file_format, {}))


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer for `CSV`, `JSON_LINES`, `PARQUET` or `VERBATIM`.

    CSV writes null as an empty field and an empty string as `""`, matching database exports.
    `VERBATIM` expects a single column of documents and writes each to a separate file.
    """
    if file_format == VERBATIM:
        return df.write.format("text").option("maxRecordsPerFile", 1)
    if file_format == PARQUET:
        return df.write.format("parquet")
    if file_format == JSON_LINES:
        return df.write.format("json").options(**_TIMESTAMP_OPTIONS)
    if file_format != CSV:
        raise ValueError(f"cannot write format {file_format!r}")
    if len(df.columns) < 2:
        raise ValueError(
            "CSV needs two columns or more: a lone null or blank is an empty line"
        )
    return df.write.format("csv").options(
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    )


def create_reader(
    spark: SparkSession,
    file_format: str,
    schema: StructType | None = None,
    line_end: str = "\n",
) -> DataFrameReader:
    """Create a reader that fails on malformed input instead of returning nulls.

    `JSON_DOCUMENT` parses each file as a single, possibly multiline, document: an array yields
    one row per element and an object yields one row. Without a schema, CSV columns are named from
    the header and read as strings, while the other formats infer their types from the files.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    if file_format == PARQUET:
        return reader.format("parquet")
    if file_format == VERBATIM:
        return reader.format("text").option("wholetext", True)
    if file_format in (JSON_LINES, JSON_DOCUMENT):
        return reader.format("json").option("multiLine", file_format == JSON_DOCUMENT)
    if file_format != CSV:
        raise ValueError(f"cannot read format {file_format!r}")
    has_strings = schema is None or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    return reader.format("csv").options(
        **_CSV_DIALECT,
        # An explicit separator stops the parser from normalising CRLF inside quoted values.
        lineSep=line_end,
        # Only string columns can contain line breaks; without them the files stay splittable.
        multiLine=has_strings,
        # Unquoted empty fields are always null. A random null sentinel prevents `""`, `NULL`
        # and `\N` from also being parsed as null.
        nullValue=uuid.uuid4().hex,
        # Fail if the header does not match the schema, instead of reading misaligned columns.
        enforceSchema=False,
    )


def line_end(spark: SparkSession, path: str) -> str:
    """Return the line separator (LF or CRLF) used by the header of the CSV export at `path`."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"
