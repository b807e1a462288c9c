"""An append-only, date-partitioned Parquet table that can deduplicate incoming rows."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from math import ceil
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    count,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillhouse.runtime.files import FileSystem
from tillhouse.runtime.frames import create_literal_df

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Range predicates are evaluated for every scanned row, so their number must not grow with the
# number of dates in a batch.
RANGES_PER_SCAN = 4

# Maps each partition date in a batch to the min/max bounds of each sort column.
PartitionBounds = dict[date | None, Row]


class DatePartitionedTable:
    """A table partitioned by the nullable date column `day`.

    Files are sorted by `sort_by`. A batch is compared only with its own partitions, and within
    them only with the Parquet pages that overlap its sort column bounds, so the cost does not grow
    with partition size. `add` is idempotent: replaying a batch after a complete or partial write
    inserts only the missing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        day: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.day = day
        self.sort_by = sort_by
        self._types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self.columns = list(self._types)
        self._files = FileSystem(spark, root)

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the partitions for `days` (all by default)."""
        folders = self._files.names(self.root)
        if days is not None:
            folders = sorted(set(folders) & set(map(self._folder, days)))
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).select(
            self.columns
        )

    def extent_of(self, df: DataFrame) -> PartitionBounds:
        """Compute the sort column bounds for each partition date in `df`."""

        def build_bounds(name: str) -> Column:
            # Collect as strings to avoid Python's time zone conversion of timestamps.
            min_max = (agg_func(name).cast("string") for agg_func in (F.min, F.max))
            return struct(*min_max, bool_or(isnull(name))).alias(name)

        partition_stats = df.groupBy(self.day).agg(
            count("*"), *map(build_bounds, self.sort_by)
        )
        return {row[self.day]: row for row in partition_stats.collect()}

    def within(self, bounds: PartitionBounds) -> DataFrame:
        """Read all rows within `bounds`, pushing the range predicates down to the scan.

        With many dates, adjacent ranges are merged, so rows outside `bounds` may also be returned.
        """
        folders = set(self._files.names(self.root))
        days = sorted(
            (day for day in bounds if self._folder(day) in folders), key=self._folder
        )
        if not days or not self.sort_by:
            return self.read(days)
        day_bounds = [bounds[day] for day in days]
        step = ceil(len(days) / RANGES_PER_SCAN)
        predicates = (
            self._inside(day_bounds[i : i + step]) for i in range(0, len(days), step)
        )
        return self.read(days).where(reduce(or_, predicates))

    def unseen(self, df: DataFrame, bounds: PartitionBounds) -> DataFrame:
        """Return the distinct rows of `df` that are not yet stored. `bounds` must cover `df`.

        `df` is scanned twice, so stage it first if it is expensive to compute.
        """
        df = df.select(self.columns)
        # Semi-join the stored rows to the batch first, so Spark can avoid shuffling them whenever
        # the batch is small enough to broadcast.
        duplicates = null_safe_semi_join(self.within(bounds), df, self.columns)
        return null_safe_anti_join(df.distinct(), duplicates, self.columns)

    def append(self, df: DataFrame) -> None:
        """Append `df` without deduplicating."""
        rebalanced = df.select(self.columns).hint("rebalance", self.day)
        sorted_df = rebalanced.sortWithinPartitions(self.day, *self.sort_by)
        # Hadoop commits all task output under the attempt ID, which defaults to 0. A random ID
        # avoids committing files left behind by an application that was killed mid-write.
        writer = sorted_df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy(self.day).parquet(self.root)

    def add(self, df: DataFrame) -> list[date | None]:
        """Append the rows that are not yet stored, and return all partition dates in `df`."""
        bounds = self.extent_of(df)
        if bounds:
            self.append(self.unseen(df, bounds))
        return list(bounds)

    def _folder(self, day: date | None) -> str:
        return f"{self.day}={day or NULL_PARTITION}"

    def _inside(self, day_bounds: Sequence[Row]) -> Column:
        days = [row[self.day] for row in day_bounds]
        predicates = [self._spanning(self.day, days, None in days)]
        for name in self.sort_by:
            min_values, max_values, has_null = zip(
                *(row[name] for row in day_bounds), strict=True
            )
            predicates.append(
                self._spanning(name, min_values + max_values, any(has_null))
            )
        return reduce(and_, predicates)

    def _spanning(
        self, name: str, values: Iterable[object], include_null: bool
    ) -> Column:
        """Build a predicate that the column lies between the minimum and maximum of `values`."""
        string_values = sorted({str(value) for value in values if value is not None})
        typed_values = lit(string_values).cast(ArrayType(self._types[name]))
        in_range = col(name).between(array_min(typed_values), array_max(typed_values))
        return in_range | isnull(name) if include_null else in_range
