"""Targets for the gold tables: a `Database`, or Parquet tables published atomically."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.runtime.parallel import run_concurrently
from tillhouse.storage import formats
from tillhouse.storage.commits import CommitLog


class Warehouse(Protocol):
    def publish(self, tables: Mapping[str, DataFrame], run_date: date) -> None:
        """Atomically replace all the given tables."""

    def read(self, spark: SparkSession, table: str) -> DataFrame: ...


class ParquetWarehouse:
    """Blue-green Parquet tables that alternate between `<root>/<table>/a` and `<root>/<table>/b`.

    Publishing writes to the inactive directories and then switches all the tables in a single
    commit. Readers never see a mix of two run dates, and storage is limited to two copies.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._log = CommitLog(spark, f"{root}/_commits")

    def publish(self, tables: Mapping[str, DataFrame], run_date: date) -> None:
        previous_state = self._log.latest()
        active = previous_state.get("tables", {})

        def write_table(table: str) -> dict:
            inactive_side = (
                "b" if table in active and active[table]["side"] == "a" else "a"
            )
            writer = formats.create_compressed_writer(tables[table], formats.PARQUET)
            writer.mode("overwrite").save(f"{self.root}/{table}/{inactive_side}")
            schema = tables[table].schema.jsonValue()
            return {
                "side": inactive_side,
                "run_date": run_date.isoformat(),
                "schema": schema,
            }

        written = dict(
            zip(tables, run_concurrently(self.spark, write_table, tables), strict=True)
        )
        self._log.commit(previous_state, tables={**active, **written})

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        entry = self._log.latest().get("tables", {}).get(table)
        if entry is None:
            raise LookupError(f"{table} has not been published to {self.root}")
        reader = spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(f"{self.root}/{table}/{entry['side']}")

    def run_dates(self) -> dict[str, date]:
        """Return the current run date of each published table."""
        active = self._log.latest().get("tables", {})
        return {
            table: date.fromisoformat(entry["run_date"])
            for table, entry in active.items()
        }
