"""Null-check predicates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike `dropna`, this pushes down to Parquet and JDBC scans."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))
