"""Audit the stock service feed for data gaps, reliability and schema drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from tillhouse.functions.dates import explode_date_range
from tillhouse.functions.documents import json_type
from tillhouse.periods import FIRST_DAY, LAST_DAY
from tillhouse.plans.bronze import ingest_feed
from tillhouse.sources.feed import (
    ERROR_OUTCOMES,
    FEED_RECORDS_SQL,
    RECORD_FIELDS,
    Fields,
    read_archived_responses,
    classify_responses,
    explode_response_objects,
)
from tillhouse.sources.tables import Source, read_table
from tillhouse.storage.lake import Lake


def find_feed_gaps(
    responses_df: DataFrame, stores_df: DataFrame, first: date, last: date
) -> DataFrame:
    """Return each store and date in the range that has no response with a "good" `outcome`.

    `attempts` counts the responses. `cause` is the latest outcome, or "not_requested" if none.
    """
    store_ids_df = stores_df.select("store_id").distinct()
    expected_df = store_ids_df.withColumn(
        "request_date", explode_date_range(first, last)
    )
    requested_df = responses_df.groupBy("store_id", "request_date").agg(
        max_by("outcome", struct("fetched_at", "reply_id")).alias("cause"),
        count("*").alias("attempts"),
        bool_or(col("outcome") == "good").alias("delivered"),
    )
    return (
        expected_df.join(requested_df, ["store_id", "request_date"], "left")
        .fillna({"cause": "not_requested", "attempts": 0, "delivered": False})
        .where(~col("delivered"))
        .drop("delivered")
    )


def empty_extract_guard(
    spark: SparkSession,
    source: Source,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    root: str | None = None,
    feed_fields: Fields = RECORD_FIELDS,
) -> DataFrame:
    """Ingest the archived feed and return each store and date with no records, and the cause.

    Only dates from `first` to `last` are read and ingested. No snapshot is written for a date
    with no records, so any existing snapshot for that date is preserved.
    """
    responses_df = read_archived_responses(spark, source).where(
        col("request_date").between(first, last)
    )
    ingest_result = ingest_feed(Lake(spark, root), responses_df, feed_fields)
    return find_feed_gaps(
        ingest_result.replies, read_table(spark, source, "stock_feed"), first, last
    )


def feed_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock service's success and retry metrics for each request date.

    A store counts as `answered` if it has a good or empty response, as `rescued` if that needed
    a retry, and as `answered_late` if the first such response arrived after the request date.
    Dates with no requests between the first and last request dates get a row of zeros.
    """
    is_successful = ~col("outcome").isin(*ERROR_OUTCOMES)
    store_stats_df = (
        classify_responses(read_archived_responses(spark, source))
        .groupBy("request_date", "store_id")
        .agg(
            count("*").alias("replies"),
            min_by(is_successful, struct("fetched_at", "reply_id")).alias("at_once"),
            F.min(when(is_successful, to_date("fetched_at"))).alias("answered_on"),
        )
    )
    daily_stats_df = store_stats_df.groupBy("request_date").agg(
        count("*").alias("stores_asked"),
        F.sum("replies").alias("replies"),
        count("answered_on").alias("answered"),
        (count("answered_on") - count_if("at_once")).alias("rescued"),
        count_if(col("answered_on") > col("request_date")).alias("answered_late"),
    )
    date_range = sequence(F.min("request_date"), F.max("request_date")).alias("days")
    calendar_df = (
        read_table(spark, source, "stock_feed").agg(date_range).select(explode("days"))
    )
    return (
        calendar_df.toDF("request_date")
        .join(daily_stats_df, "request_date", "left")
        .fillna(0)
    )


def feed_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the record count and the first and last seen dates for each field and JSON type."""
    fields_df = explode_response_objects(read_archived_responses(spark, source)).select(
        "request_date", explode("object").alias("field_name", "value")
    )
    typed_df = fields_df.withColumn("json_type", json_type(col("value")))
    return typed_df.groupBy("field_name", "json_type").agg(
        count("*").alias("record_count"),
        F.min("request_date").alias("first_seen"),
        F.max("request_date").alias("last_seen"),
    )


EMPTY_EXTRACT_GUARD_SQL = f"""
WITH {FEED_RECORDS_SQL},
classified AS (
    SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
                   WHEN reply_id NOT IN (SELECT reply_id FROM answered) THEN 'malformed'
                   WHEN reply_id NOT IN (SELECT reply_id FROM objects) THEN 'empty'
                   ELSE 'good' END AS outcome
    FROM stock_feed
), expected AS (
    SELECT store_id,
           unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE
               AS request_date
    FROM (SELECT DISTINCT store_id FROM stock_feed)
)
SELECT store_id, request_date,
       coalesce(last(outcome ORDER BY fetched_at, reply_id), 'not_requested') AS cause,
       count(reply_id) AS attempts
FROM expected LEFT JOIN classified USING (store_id, request_date)
GROUP BY store_id, request_date
HAVING count(*) FILTER (outcome = 'good') = 0
"""

FEED_RELIABILITY_SQL = """
WITH attempts AS (
    SELECT *, coalesce(status = 200 AND json_valid(body), false) AS usable,
           row_number() OVER (PARTITION BY request_date, store_id ORDER BY fetched_at, reply_id)
               AS attempt
    FROM stock_feed
), stores AS (
    SELECT request_date, count(*) AS replies, min(attempt) FILTER (usable) AS first_usable,
           min(fetched_at) FILTER (usable) AS answered_at
    FROM attempts GROUP BY request_date, store_id
)
SELECT request_date, count(replies) AS stores_asked, coalesce(sum(replies), 0)::BIGINT AS replies,
       count(first_usable) AS answered, count(*) FILTER (first_usable > 1) AS rescued,
       count(*) FILTER (answered_at::DATE > request_date) AS answered_late
FROM (SELECT unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY))::DATE
          AS request_date FROM stock_feed)
LEFT JOIN stores USING (request_date)
GROUP BY request_date
"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH {FEED_RECORDS_SQL},
fields AS (
    SELECT request_date, item, unnest(list_distinct(json_keys(item))) AS field_name FROM objects
)
SELECT field_name,
       CASE json_type(item, '$."' || field_name || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS record_count, min(request_date) AS first_seen, max(request_date) AS last_seen
FROM fields
GROUP BY ALL
"""
