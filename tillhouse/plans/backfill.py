"""Backfill the feed. Database tables cannot be backfilled, as they only expose current state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillhouse.operators.validation import Rule
from tillhouse.periods import days_between
from tillhouse.plans.bronze import ingest_feed
from tillhouse.plans.silver import write_feed_to_silver
from tillhouse.runtime.frames import create_literal_df
from tillhouse.sources.feed import FEED_TABLE, RECORD_FIELDS, Feed, Fields
from tillhouse.storage.lake import Lake


def load_missing_dates(
    lake: Lake,
    feed: Feed,
    start_date: date,
    end_date: date,
    rules: Sequence[Rule] = (),
    fields: Fields = RECORD_FIELDS,
) -> dict[date, str]:
    """Load the dates in the range that are missing from silver, via bronze, in a single pass.

    Returns each date's outcome: "kept", "loaded", or "no_data" if the feed had no records.
    """
    existing_dates = set(lake.silver.dates(FEED_TABLE))
    outcomes = {
        day: "kept" if day in existing_dates else "no_data"
        for day in days_between(start_date, end_date)
    }
    missing_dates = [day for day in outcomes if day not in existing_dates]
    ingested_dates = (
        ingest_feed(lake, feed.replies(lake.spark, missing_dates), fields).dates
        if missing_dates
        else []
    )
    if ingested_dates:
        loaded_dates = write_feed_to_silver(
            lake, lake.bronze.read_dates(FEED_TABLE, ingested_dates), rules
        )
        outcomes.update(dict.fromkeys(loaded_dates, "loaded"))
    return outcomes


def backfill_feed(
    lake: Lake,
    feed: Feed,
    start_date: date,
    end_date: date,
    rules: Sequence[Rule] = (),
    fields: Fields = RECORD_FIELDS,
) -> DataFrame:
    """Load the missing dates, and report each `run_date` with its `outcome` and `silver_rows`."""
    outcomes = load_missing_dates(lake, feed, start_date, end_date, rules, fields)
    report_df = create_literal_df(
        lake.spark, outcomes.items(), "run_date date, outcome string"
    )
    stored_dates = [day for day, outcome in outcomes.items() if outcome != "no_data"]
    counts_df = lake.silver.row_counts(FEED_TABLE, stored_dates)
    return report_df.join(counts_df, "run_date", "left").select(
        "run_date", "outcome", coalesce("row_count", lit(0)).alias("silver_rows")
    )
