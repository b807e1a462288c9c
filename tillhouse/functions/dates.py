"""Calendar arithmetic on wall-clock timestamps that does not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    expr,
    hour,
    lit,
    sequence,
    timestamp_add,
    to_date,
    trunc,
    when,
)

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would shift hours that fall in a DST gap."""
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def day_start(day: date) -> Column:
    """Return the start of `day` as a timestamp literal suitable for predicate pushdown."""
    return lit(day).cast("timestamp_ntz")


def parse_iso_date(text: Column) -> Column:
    """Parse a string that is exactly a valid yyyy-MM-dd date, otherwise return null."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date), expr("INTERVAL 1 DAY")))
