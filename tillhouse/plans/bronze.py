"""Bronze layer: all source rows and feed records, including duplicates, partitioned by run date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, format_string, inline, sort_array

from tillhouse.periods import RUN_DATE
from tillhouse.runtime.frames import create_literal_df
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.feed import (
    ERROR_OUTCOMES,
    FEED_TABLE,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    Feed,
    Fields,
    classify_responses,
)
from tillhouse.sources.tables import Source, read_table_all_columns
from tillhouse.storage import formats
from tillhouse.storage.lake import Lake

log = logging.getLogger(__name__)


class EmptyExtractError(RuntimeError):
    """The feed returned no records for a run date."""


@dataclass(frozen=True)
class FeedIngestResult:
    """The snapshot `dates` written, and all responses (`replies`) with an outcome but no body."""

    dates: list[date]
    replies: DataFrame


def ingest_table(lake: Lake, source: Source, table: str, run_date: date) -> None:
    """Write a full CSV snapshot of a source table, overwriting any snapshot for that date."""
    source_df = read_table_all_columns(lake.spark, source, table)
    lake.bronze.write(table, run_date, source_df, formats.CSV, sample_keys=True)


def ingest_feed(
    lake: Lake, responses_df: DataFrame, fields: Fields = RECORD_FIELDS
) -> FeedIngestResult:
    """Write the response records to bronze as JSON Lines, using the request date as the run date.

    Dates without records are not written, so their existing snapshots are preserved. Failed and
    malformed responses are skipped and logged with their status and date.
    """
    # Materialize first so a live service is called only once, however many jobs read its responses.
    classified_df = materialize(classify_responses(responses_df, fields).drop("body"))
    _log_failed_responses(classified_df)
    records_df = classified_df.select(
        col("request_date").alias("run_date"), "reply_id", inline("records")
    )
    dates = lake.bronze.write_dates(FEED_TABLE, records_df, formats.JSON_LINES)
    return FeedIngestResult(dates, classified_df.drop("records"))


def fetch_feed(lake: Lake, feed: Feed, dates: Sequence[date]) -> DataFrame:
    """Fetch these dates from the feed, write them to bronze, and read the records back."""
    ingested_dates = ingest_feed(lake, feed.replies(lake.spark, dates)).dates
    if not ingested_dates:
        schema = f"run_date date, reply_id bigint, store_id bigint, {RECORD_SCHEMA}"
        return create_literal_df(lake.spark, [], schema)
    return lake.bronze.read_dates(FEED_TABLE, ingested_dates).select(
        "run_date", "reply_id", "store_id", *RECORD_FIELDS
    )


def _log_failed_responses(classified_df: DataFrame) -> None:
    failed_df = classified_df.where(col("outcome").isin(*ERROR_OUTCOMES))
    daily_counts_df = failed_df.groupBy("outcome", "status", "request_date").count()
    entry = format_string("%s (%d)", col("request_date").cast("string"), "count")
    summary_df = daily_counts_df.groupBy("outcome", "status").agg(
        sort_array(collect_list(entry))
    )
    for outcome, status, entries in summary_df.collect():
        log.warning(
            "%s stock replies with status %s: %s", outcome, status, ", ".join(entries)
        )


def table_to_bronze(
    spark: SparkSession,
    source: Source,
    table: str = "products",
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Ingest one table into bronze and return the stored snapshot with its `run_date`."""
    lake = Lake(spark, root)
    ingest_table(lake, source, table, run_date)
    return lake.bronze.read_dates(table, [run_date])


TABLE_TO_BRONZE_SQL = f"SELECT *, DATE '{RUN_DATE}' AS run_date FROM products"
