"""Default business dates for jobs when the caller does not specify any."""

from __future__ import annotations

from datetime import date, timedelta

FIRST_DAY = date(2021, 1, 4)
LAST_DAY = date(2021, 5, 9)
RUN_DATE = date(2021, 5, 8)


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
