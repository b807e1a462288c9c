"""Date-partitioned snapshots under `<root>/<layer>/<table>/run_date=YYYY-MM-DD/`.

A snapshot is committed once its manifest exists. The manifest is written after the last data file
and records the format and schema, so readers never see partial output or need to infer types.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StructType

from tillhouse.operators.repeats import KeySample, observe_keys
from tillhouse.runtime.files import FileSystem
from tillhouse.runtime.frames import create_literal_df
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import resolve_storage_root
from tillhouse.storage import formats

MANIFEST = "_snapshot.json"
DATE_FOLDER = re.compile(r"run_date=(\d{4}-\d\d-\d\d)")


class MissingSnapshotError(LookupError):
    """A table has no finished snapshot for the date asked for."""


@dataclass(frozen=True)
class Manifest:
    """Snapshot metadata: format, schema, load ID, upstream load ID and the rules applied."""

    file_format: str
    schema: StructType
    load_id: str
    derived_from: str | None = None
    rules: Sequence[str] = ()
    key_sample: KeySample | None = None


class Layer:
    """The date-partitioned snapshots of one lake layer, such as bronze or silver."""

    def __init__(self, spark: SparkSession, root: str, deduplicated: bool = False):
        self.spark = spark
        self.root = root
        self.deduplicated = deduplicated
        self._files = FileSystem(spark, root)

    def path(self, table: str, run_date: date | None = None) -> str:
        table_path = f"{self.root}/{table}"
        return (
            f"{table_path}/run_date={run_date.isoformat()}" if run_date else table_path
        )

    def tables(self) -> list[str]:
        return self._files.names(self.root)

    def has(self, table: str, run_date: date) -> bool:
        return self._files.exists(f"{self.path(table, run_date)}/{MANIFEST}")

    def dates(self, table: str) -> list[date]:
        """Return the dates with a committed snapshot, oldest first."""
        matches = filter(
            None, map(DATE_FOLDER.fullmatch, self._files.names(self.path(table)))
        )
        partition_dates = (date.fromisoformat(match[1]) for match in matches)
        return [day for day in partition_dates if self.has(table, day)]

    def manifest(self, table: str, run_date: date) -> Manifest:
        if not self.has(table, run_date):
            raise MissingSnapshotError(
                f"no finished snapshot at {self.path(table, run_date)}"
            )
        metadata = self._files.read_json(f"{self.path(table, run_date)}/{MANIFEST}")
        return Manifest(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def write(
        self,
        table: str,
        run_date: date,
        df: DataFrame,
        file_format: str = formats.PARQUET,
        derived_from: str | None = None,
        rules: Sequence[str] = (),
        sample_keys: bool = False,
    ) -> None:
        """Overwrite the snapshot for `run_date`, even if `df` is empty. Other dates are unaffected.

        An existing snapshot is replaced only after the new data has been fully written.
        With `sample_keys`, the manifest includes a `key_sample`, saving a scan in deduplication.
        """
        observation = Observation()
        output = observe_keys(df, observation) if sample_keys else df
        if not self.has(table, run_date):
            self._overwrite(table, run_date, output, file_format)
        else:
            self._swap_in(
                table, output.select("*", lit(run_date).alias("run_date")), file_format
            )
            # Dynamic overwrite leaves the old manifest in place only if the input was empty.
            if self.has(table, run_date):
                self._overwrite(table, run_date, df.limit(0), file_format)
        key_sample = KeySample(**observation.get) if sample_keys else None
        self.finish(
            table, [run_date], df.schema, file_format, derived_from, rules, key_sample
        )

    def write_dates(
        self,
        table: str,
        df: DataFrame,
        file_format: str = formats.PARQUET,
        regroup: bool = True,
        dates: Sequence[date] | None = None,
    ) -> list[date]:
        """Overwrite the snapshot for each `run_date` in `df` in one job, and return those dates.

        `dates`, if given, must exactly match the dates in `df`. Without it, `df` is scanned twice,
        so it should come from a stored table. `regroup` rebalances by date, writing a small
        partition as one file and splitting a large one across tasks. That shuffle is unnecessary
        if each input file holds a single date.
        """
        if dates is None:
            dates = [row.run_date for row in df.select("run_date").distinct().collect()]
        dates = sorted(dates)
        if dates:
            output = df.hint("rebalance", "run_date") if regroup else df
            self._swap_in(table, output, file_format)
            self.finish(table, dates, df.drop("run_date").schema, file_format)
        return dates

    def finish(
        self,
        table: str,
        dates: Sequence[date],
        schema: StructType,
        file_format: str = formats.PARQUET,
        derived_from: str | None = None,
        rules: Sequence[str] = (),
        key_sample: KeySample | None = None,
    ) -> None:
        """Commit the snapshots for `dates` by writing their manifests."""
        manifest = {
            "file_format": file_format,
            "schema": schema.jsonValue(),
            "load_id": uuid.uuid4().hex,
            "derived_from": derived_from,
            "rules": list(rules),
            "key_sample": key_sample,
        }
        paths = [f"{self.path(table, day)}/{MANIFEST}" for day in dates]
        run_concurrently(
            self.spark, lambda path: self._files.write_json(path, manifest), paths
        )

    def read(self, table: str, run_date: date) -> DataFrame:
        """Read one snapshot exactly as it was written, without a `run_date` column."""
        manifest = self.manifest(table, run_date)
        reader = formats.create_reader(
            self.spark, manifest.file_format, manifest.schema
        )
        return reader.load(self.path(table, run_date))

    def read_dates(self, table: str, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the snapshots for `dates` (all by default), including the `run_date` column.

        Columns missing from a snapshot are filled with nulls.
        """
        dfs = self.read_layouts(table, dates)
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def read_layouts(
        self, table: str, dates: Sequence[date] | None = None
    ) -> list[DataFrame]:
        """Like `read_dates`, but return one DataFrame per distinct format and schema."""
        dates = self.dates(table) if dates is None else dates
        if not dates:
            raise MissingSnapshotError(f"no snapshot to read at {self.path(table)}")
        paths_by_layout: dict[tuple[str, StructType], list[str]] = {}
        for day in dates:
            manifest = self.manifest(table, day)
            schema = StructType(list(manifest.schema.fields)).add(
                "run_date", DateType()
            )
            paths_by_layout.setdefault((manifest.file_format, schema), []).append(
                self.path(table, day)
            )
        return [
            formats.create_reader(self.spark, *layout)
            .option("basePath", self.path(table))
            .load(paths)
            for layout, paths in paths_by_layout.items()
        ]

    def row_counts(self, table: str, dates: Sequence[date]) -> DataFrame:
        """Return the `row_count` per `run_date` for `dates`, including empty snapshots."""
        counts = create_literal_df(
            self.spark, [(day, 0) for day in dates], "run_date date, rows int"
        )
        if dates:
            stored = self.read_dates(table, dates).select(
                "run_date", lit(1).alias("rows")
            )
            counts = counts.unionByName(stored)
        return counts.groupBy("run_date").agg(F.sum("rows").alias("row_count"))

    def on(self, run_date: date) -> SnapshotSource:
        """Return this layer's `run_date` snapshots as a source for reports and the star schema."""
        return SnapshotSource(self, run_date)

    def _overwrite(
        self, table: str, run_date: date, df: DataFrame, file_format: str
    ) -> None:
        writer = formats.create_compressed_writer(df, file_format)
        writer.mode("overwrite").save(self.path(table, run_date))

    def _swap_in(self, table: str, df: DataFrame, file_format: str) -> None:
        """Overwrite the partitions in `df`. Spark stages the output until the job commits."""
        writer = formats.create_compressed_writer(df, file_format).options(
            partitionOverwriteMode="dynamic"
        )
        writer.mode("overwrite").partitionBy("run_date").save(self.path(table))


@dataclass(frozen=True)
class SnapshotSource:
    layer: Layer
    run_date: date

    @property
    def deduplicated(self) -> bool:
        return self.layer.deduplicated

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.layer.read(table, self.run_date)


class Lake:
    """The lake layers under a storage root, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_storage_root(spark, root)
        self.bronze = Layer(spark, f"{self.root}/bronze")
        self.silver = Layer(spark, f"{self.root}/silver", deduplicated=True)
        self.quarantine = Layer(spark, f"{self.root}/quarantine")
