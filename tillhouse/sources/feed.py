"""Parse out-of-stock records from raw stock service responses.

A record is a non-empty object in the valid JSON body of an HTTP 200 response. It reports that
a product was out of stock at the response's store on a given date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    size,
    struct,
    transform,
    when,
)

from tillhouse.functions.dates import parse_iso_date
from tillhouse.functions.documents import (
    allow_duplicate_json_keys,
    json_objects,
    typed_field,
)
from tillhouse.functions.nulls import all_not_null
from tillhouse.runtime.frames import repartition_small_scan
from tillhouse.sources.tables import Source, read_table

FEED_TABLE = "out_of_stock"

# Maps each field to extract from a record to its Spark SQL type.
Fields = Mapping[str, str]

RECORD_FIELDS = {
    "date": "string",
    "product_id": "bigint",
    "reason": "string",
    "substitute_id": "bigint",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
)

# Response outcomes that indicate an error, as opposed to "empty" and "good".
ERROR_OUTCOMES = ("failed", "malformed")


class Feed(Protocol):
    def replies(self, spark: SparkSession, dates: Sequence[date]) -> DataFrame:
        """Return the raw responses for the given request dates, with the `stock_feed` schema."""


@dataclass(frozen=True)
class ReplyArchive:
    """A feed that reads previously fetched responses from a source's `stock_feed` table."""

    source: Source

    def replies(self, spark: SparkSession, dates: Sequence[date]) -> DataFrame:
        return read_archived_responses(spark, self.source).where(
            col("request_date").isin(list(dates))
        )


def read_archived_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Read all responses from a source's `stock_feed` table."""
    return repartition_small_scan(read_table(spark, source, "stock_feed"), "reply_id")


def explode_response_objects(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per record, replacing `body` with the record's `object`."""
    allow_duplicate_json_keys(responses.sparkSession)
    ok_responses = responses.where(col("status") == 200)
    return ok_responses.withColumn("object", explode(json_objects(col("body")))).drop(
        "body"
    )


def parse_response_records(
    responses: DataFrame, fields: Fields = RECORD_FIELDS
) -> DataFrame:
    """Return one row per record with the declared fields. Missing or mistyped fields are null."""
    objects = explode_response_objects(responses)
    # Emit the fields through a generator so that downstream filters don't re-evaluate them.
    record = inline(array(_parse_record(col("object"), fields)))
    return objects.select(*objects.drop("store_id", "object", *fields).columns, record)


def classify_responses(
    responses: DataFrame, fields: Fields = RECORD_FIELDS
) -> DataFrame:
    """Add each response's parsed `records` and its `outcome`: failed, malformed, empty or good."""
    allow_duplicate_json_keys(responses.sparkSession)
    is_ok = col("status").eqNullSafe(200)
    objects = when(is_ok, json_objects(col("body")))
    records = transform(objects, lambda json_object: _parse_record(json_object, fields))
    return responses.withColumn("records", records).withColumn(
        "outcome",
        when(~is_ok, "failed")
        .when(col("records").isNull(), "malformed")
        .when(size("records") == 0, "empty")
        .otherwise("good"),
    )


def parse_dated_records(
    responses: DataFrame, fields: Fields = RECORD_FIELDS
) -> DataFrame:
    """Return records with a `product_id` and a valid yyyy-MM-dd date, parsed into `oos_date`."""
    records = parse_response_records(responses, fields).withColumn(
        "oos_date", parse_iso_date(col("date"))
    )
    return records.where(all_not_null("product_id", "oos_date"))


def outages(responses: DataFrame) -> DataFrame:
    """Return each distinct (`store_id`, `product_id`, `oos_date`) reported out of stock."""
    return (
        parse_dated_records(responses)
        .select("store_id", "product_id", "oos_date")
        .distinct()
    )


def _parse_record(json_object: Column, fields: Fields) -> Column:
    """Build a struct of `store_id` and `fields`. Chain-wide responses use the record's store ID."""
    values = {
        name: typed_field(json_object, name, data_type)
        for name, data_type in fields.items()
    }
    record_store_id = values.pop(
        "store_id", typed_field(json_object, "store_id", "bigint")
    )
    store_id = coalesce("store_id", record_store_id).alias("store_id")
    return struct(store_id, *(value.alias(name) for name, value in values.items()))


FEED_RECORDS_SQL = """
answered AS MATERIALIZED (
    SELECT * FROM stock_feed WHERE status = 200 AND json_valid(body)
), elements AS MATERIALIZED (
    SELECT * EXCLUDE (body),
           unnest(CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$[*]')
                  ELSE [body::JSON] END) AS item
    FROM answered
), objects AS MATERIALIZED (
    SELECT * FROM elements WHERE json_type(item) = 'OBJECT' AND len(json_keys(item)) > 0
), records AS (
    SELECT * EXCLUDE (item),
           CASE WHEN json_type(item, '$.date') = 'VARCHAR' THEN item ->> '$.date' END AS date,
           CASE WHEN json_type(item, '$.product_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(item ->> '$.product_id' AS BIGINT) END AS product_id,
           CASE WHEN json_type(item, '$.reason') = 'VARCHAR' THEN item ->> '$.reason' END AS reason,
           CASE WHEN json_type(item, '$.substitute_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(item ->> '$.substitute_id' AS BIGINT) END AS substitute_id
    FROM objects
), dated_records AS (
    SELECT *, TRY_CAST(date AS DATE) AS oos_date FROM records
    WHERE product_id IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND date >= '0001' AND TRY_CAST(date AS DATE) IS NOT NULL
), outages AS (
    SELECT DISTINCT store_id, product_id, oos_date FROM dated_records
)"""
