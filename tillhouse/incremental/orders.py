"""Order fact table that handles late-arriving rows and corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, when

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.ranking import greatest_per_key
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import staged
from tillhouse.storage.keyed_table import KeyedTable

LINE_KEY = ["order_id", "product_id"]

# Deduplication order: keep the latest `recorded_at`, breaking ties by the highest remaining values.
RECENCY_COLUMNS = [
    "recorded_at",
    "quantity",
    "unit_price",
    "ordered_at",
    "client_id",
    "store_id",
]


class OrderFacts:
    """Fact table holding the latest record for each order and product.

    Files are range-partitioned by order ID, so a daily batch adds new files and rewrites only
    those containing a corrected line.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root}/current/facts_orders", LINE_KEY)
        self.quarantine = KeyedTable(
            spark,
            f"{root}/quarantine/keyless_order_lines",
            [*RECENCY_COLUMNS, *LINE_KEY],
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert order lines and quarantine rows with a null key column."""
        if not self.table.exists():
            # Write the initial load directly. Staging it would cost more than it saves.
            self._merge_both(lines, resolved=False)
            return
        with staged(_deduplicate_lines(lines)) as latest:
            self._merge_both(latest, resolved=True)

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge_both(self, lines: DataFrame, resolved: bool) -> None:
        steps = [partial(self._apply, resolved=resolved), self._set_aside]
        run_concurrently(lines.sparkSession, lambda step: step(lines), steps)

    def _apply(self, lines: DataFrame, resolved: bool) -> None:
        valid_lines = lines.where(all_not_null(*LINE_KEY))
        self.table.merge(
            valid_lines,
            lambda df: greatest_per_key(df, LINE_KEY, RECENCY_COLUMNS),
            resolved=resolved,
        )

    def _set_aside(self, lines: DataFrame) -> None:
        null_key_lines = lines.where(~all_not_null(*LINE_KEY))
        self.quarantine.merge(null_key_lines, lambda df: df.distinct())


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the latest record per order line and all distinct null-key rows in a single pass."""
    tagged = lines.withColumn("_keyless", when(~all_not_null(*LINE_KEY), struct("*")))
    return greatest_per_key(tagged, [*LINE_KEY, "_keyless"], RECENCY_COLUMNS).drop(
        "_keyless"
    )
