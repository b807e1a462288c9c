"""Daily batch load from the sources to the warehouse, run as a single Spark application."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.operators.validation import RulesByTable, ValidationError
from tillhouse.periods import RUN_DATE
from tillhouse.plans import bronze, silver, star
from tillhouse.runtime.frames import create_literal_df, union_all
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.feed import (
    FEED_RECORDS_SQL,
    FEED_TABLE,
    RECORD_FIELDS,
    Feed,
    Fields,
    ReplyArchive,
)
from tillhouse.sources.tables import CompositeSource, Source
from tillhouse.storage.lake import Lake
from tillhouse.storage.warehouse import ParquetWarehouse, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyLoad:
    """The daily load, configured with its sources, targets, validation rules and retry limit.

    `feed_fields` defines the names and types of the feed record fields propagated to gold.
    Tables in `streamed` skip extraction: gold reads them from a source maintained by a stream.
    """

    lake: Lake
    source: Source
    feed: Feed
    warehouse: Warehouse
    rules: RulesByTable = field(default_factory=dict)
    retries: int = 1
    feed_fields: Fields = field(default_factory=RECORD_FIELDS.copy)
    streamed: Mapping[str, Source] = field(default_factory=dict)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        source: Source,
        root: str | None = None,
        feed: Feed | None = None,
        warehouse: Warehouse | None = None,
        rules: RulesByTable | None = None,
    ) -> DailyLoad:
        """Create a load under `root`, defaulting to the archived feed and `<root>/gold`."""
        lake = Lake(spark, root)
        warehouse = warehouse or ParquetWarehouse(spark, f"{lake.root}/gold")
        return cls(lake, source, feed or ReplyArchive(source), warehouse, rules or {})

    def run(
        self,
        run_date: date,
        gold_tables: Sequence[str] = star.GOLD_TABLES,
        reload: bool = False,
    ) -> None:
        """Load the inputs of `gold_tables` into bronze and silver, then publish gold.

        Tables within a layer run concurrently, and each layer starts only after the previous one
        completes. Completed snapshots are reused, so a rerun resumes an interrupted load.
        Set `reload` to re-extract the sources.
        """
        self.run_bronze(run_date, star.get_source_tables(gold_tables), reload)
        self.run_silver(run_date, star.get_source_tables(gold_tables))
        self.run_gold(run_date, gold_tables)

    def run_bronze(
        self, run_date: date, tables: Sequence[str], reload: bool = False
    ) -> None:
        """Ingest the tables that have no bronze snapshot yet, or all of them if `reload` is set."""
        has_snapshot = self.lake.bronze.has
        pending_tables = [
            table
            for table in self._extracted(tables)
            if reload or not has_snapshot(table, run_date)
        ]
        run_concurrently(
            self.lake.spark, partial(self._attempt, self.land, run_date), pending_tables
        )

    def run_silver(self, run_date: date, tables: Sequence[str]) -> None:
        """Build silver snapshots that are missing, older than bronze or built with other rules.

        Omitting a table from `rules` does not trigger a rebuild. To clear its rules, map it to an
        empty sequence.
        """
        pending_tables = [
            table
            for table in self._extracted(tables)
            if not silver.is_silver_current(
                self.lake, table, run_date, self.rules.get(table)
            )
        ]
        run_concurrently(
            self.lake.spark,
            partial(self._attempt, self.refine, run_date),
            pending_tables,
        )

    def run_gold(self, run_date: date, gold_tables: Sequence[str]) -> None:
        """Publish from the date's silver snapshots, failing before any write if one is missing."""
        self._attempt(self.publish, run_date, gold_tables)

    def land(self, table: str, run_date: date) -> None:
        if table != FEED_TABLE:
            bronze.ingest_table(self.lake, self.source, table, run_date)
            return
        responses_df = self.feed.replies(self.lake.spark, [run_date])
        if not bronze.ingest_feed(self.lake, responses_df, self.feed_fields).dates:
            raise bronze.EmptyExtractError(
                f"the stock service gave no records for {run_date}"
            )

    def refine(self, table: str, run_date: date) -> None:
        silver.refine(self.lake, table, run_date, self.rules.get(table, ()))

    def publish(self, gold_tables: Sequence[str], run_date: date) -> None:
        silver_source = CompositeSource(self.lake.silver.on(run_date), self.streamed)
        star.publish(
            self.lake.spark, silver_source, self.warehouse, run_date, gold_tables
        )

    def row_counts(
        self, run_dates: Sequence[date], gold_tables: Sequence[str] = star.GOLD_TABLES
    ) -> DataFrame:
        """Scan the stored tables and count rows per `layer`, `table_name` and `run_date`.

        Gold holds a single date and is reported under the last entry in `run_dates`.
        """
        spark = self.lake.spark
        snapshots = {
            (layer_name, table, run_date): layer.read(table, run_date)
            for layer_name, layer in (
                ("bronze", self.lake.bronze),
                ("silver", self.lake.silver),
            )
            for table in layer.tables()
            for run_date in run_dates
            if layer.has(table, run_date)
        }
        for table in gold_tables:
            snapshots["gold", table, run_dates[-1]] = self.warehouse.read(spark, table)
        snapshot_keys_df = create_literal_df(
            spark,
            [(index, *snapshot_key) for index, snapshot_key in enumerate(snapshots)],
            "number int, layer string, table_name string, run_date date",
        )
        tagged_df = union_all(
            df.select(lit(index).alias("number"))
            for index, df in enumerate(snapshots.values())
        )
        counts_df = tagged_df.groupBy("number").agg(count("*").alias("row_count"))
        return (
            snapshot_keys_df.join(counts_df, "number", "left")
            .drop("number")
            .fillna({"row_count": 0})
        )

    def _extracted(self, tables: Sequence[str]) -> list[str]:
        return [table for table in tables if table not in self.streamed]

    def _attempt(
        self, step: Callable[..., None], run_date: date, target: object
    ) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                step(target, run_date)
                log.info("%s %s for %s: done", step.__name__, target, run_date)
                return
            except Exception as error:
                # Validation failures are deterministic, so they are not retried.
                if not retries_left or isinstance(error, ValidationError):
                    raise
                error_type = type(error).__name__
                log.warning(
                    "%s %s for %s: %s, retrying",
                    step.__name__,
                    target,
                    run_date,
                    error_type,
                )


def warehouse_refresh(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    root: str | None = None,
    feed: Feed | None = None,
    warehouse: Warehouse | None = None,
    rules: RulesByTable | None = None,
    reload: bool = False,
    feed_fields: Fields = RECORD_FIELDS,
) -> DataFrame:
    """Run the full daily load for one date and return row counts per layer and table.

    `source` and `warehouse` may be a `Database`, and `feed` may be the live `StockService`.
    Raises `EmptyExtractError` before any silver write if the date has no feed records.
    """
    load = DailyLoad.at(spark, source, root, feed, warehouse, rules)
    replace(load, feed_fields=feed_fields).run(run_date, reload=reload)
    return load.row_counts([run_date])


# Parameterized by `{run_date}` so it can also verify loads for other dates.
LAYER_ROW_COUNTS_SQL = f"""
WITH {FEED_RECORDS_SQL},
feed AS (
    SELECT store_id, date, product_id, reason, substitute_id FROM records
    WHERE request_date = DATE '{{run_date}}'
), sources (table_name, bronze, silver) AS (
    SELECT 'orders', count(*), count(DISTINCT t) FROM order_lines t
    UNION ALL SELECT 'clients', count(*), count(DISTINCT t) FROM shoppers t
    UNION ALL SELECT 'products', count(*), count(DISTINCT t) FROM products t
    UNION ALL SELECT 'stores', count(*), count(DISTINCT t) FROM stores t
    UNION ALL SELECT 'out_of_stock', count(*), count(DISTINCT t) FROM feed t
    UNION ALL
    SELECT name, (SELECT count(*) FROM lookups WHERE kind = name),
           (SELECT count(DISTINCT t) FROM lookups t WHERE kind = name)
    FROM (VALUES ('aisles'), ('departments'), ('store_types'), ('location_areas')) kinds (name)
), counts (layer, table_name, row_count) AS (
    SELECT 'bronze', table_name, bronze FROM sources
    UNION ALL SELECT 'silver', table_name, silver FROM sources
    UNION ALL SELECT 'gold', 'facts_' || table_name, silver FROM sources
              WHERE table_name IN ('orders', 'out_of_stock')
    UNION ALL SELECT 'gold', 'dim_clients', count(*) FROM ({star.DIM_CLIENTS_SQL})
    UNION ALL SELECT 'gold', 'dim_stores', count(*) FROM ({star.DIM_STORES_SQL})
    UNION ALL SELECT 'gold', 'dim_products', count(*) FROM ({star.DIM_PRODUCTS_SQL})
)
SELECT layer, table_name, DATE '{{run_date}}' AS run_date, row_count FROM counts
"""

WAREHOUSE_REFRESH_SQL = LAYER_ROW_COUNTS_SQL.replace("{run_date}", str(RUN_DATE))
