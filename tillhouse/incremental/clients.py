"""The current-state client dimension (SCD Type 1), point-in-time snapshots and snapshot diffs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bit_xor, col, lit, when, xxhash64

from tillhouse.functions.dates import day_start
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import greatest_per_key
from tillhouse.periods import RUN_DATE
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.tables import Source, read_table
from tillhouse.storage.commits import CommitLog
from tillhouse.storage.keyed_table import KeyedTable
from tillhouse.storage.lake import Lake

QUARTER_END = date(2021, 3, 31)


class CurrentClients:
    """Client dimension holding the latest record for each client."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root}/current/dim_clients", ["client_id"])
        self._labels = CommitLog(spark, f"{self.table.root}/_labels")

    def merge(self, clients: DataFrame, location_areas: DataFrame) -> None:
        """Upsert clients. An older record never overwrites a newer one.

        `location_areas` must be the full lookup table. If it has changed since the last merge,
        `area` is recomputed for every stored client. Unmatched area IDs get a null `area`.
        """
        areas = location_areas.groupBy(col("area_id").alias("location_area_id")).agg(
            F.min("area").alias("area")
        )

        def deduplicate_and_enrich(df: DataFrame) -> DataFrame:
            recency_columns = ["updated_at", "client_name", "location_area_id"]
            latest = greatest_per_key(df.drop("area"), ["client_id"], recency_columns)
            return lookup_join(latest, areas, "location_area_id", "left").select(
                "client_id", "client_name", "location_area_id", "area", "updated_at"
            )

        changes = clients.where(all_not_null("id")).select(
            col("id").alias("client_id"),
            col("fullname").alias("client_name"),
            "location_area_id",
            "updated_at",
        )
        fingerprint = areas.agg(bit_xor(xxhash64(*areas.columns))).first()[0] or 0
        if self._labels.latest().get("fingerprint") == fingerprint:
            self.table.merge(changes, deduplicate_and_enrich)
            return
        if self.table.exists():
            changes = changes.unionByName(self.table.read().drop("area"))
        # Invalidate the fingerprint first: an interrupted merge could leave old or new area labels.
        self._labels.commit(self._labels.latest(), fingerprint=None)
        self.table.merge(changes, deduplicate_and_enrich)
        self._labels.commit(self._labels.latest(), fingerprint=fingerprint)

    def read(self) -> DataFrame:
        return self.table.read()


def clients_as_of(clients: DataFrame, day: date) -> DataFrame:
    """Return each client's latest record as of the end of `day`. Null timestamps always qualify."""
    updated_at = col("updated_at")
    eligible_records = clients.where(all_not_null("id")).where(
        updated_at.isNull() | (updated_at < day_start(day + timedelta(days=1)))
    )
    recency_columns = [
        "updated_at",
        "fullname",
        "location_area_id",
        "email",
        "loyalty_code",
    ]
    return greatest_per_key(eligible_records, ["id"], recency_columns)


def snapshot_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return rows present in only one snapshot, with a `change_type` of removed or added."""
    tagged = earlier.withColumn("_side", lit(1)).unionByName(
        later.withColumn("_side", lit(2))
    )
    grouped = tagged.groupBy(*earlier.columns).agg(bit_or("_side").alias("_side"))
    change = when(col("_side") == 1, "removed").when(col("_side") == 2, "added")
    return (
        grouped.withColumn("change_type", change)
        .where(all_not_null("change_type"))
        .drop("_side")
    )


def clients_snapshot_diff(
    spark: SparkSession,
    source: Source,
    earlier: date = QUARTER_END,
    later: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Write client snapshots for two dates and return the rows added or removed between them.

    An update appears as one removed and one added row. Changes to `updated_at` alone are ignored.
    """
    silver = Lake(spark, root).silver
    table = "clients_as_of"
    clients = read_table(spark, source, "clients")
    run_concurrently(
        spark,
        lambda day: silver.write(table, day, clients_as_of(clients, day)),
        {earlier, later},
    )
    before, after = (
        silver.read(table, day).drop("updated_at") for day in (earlier, later)
    )
    return snapshot_diff(before, after).select(
        "id", "change_type", *before.drop("id").columns
    )


CLIENTS_AS_OF_SQL = """
SELECT id, fullname, location_area_id, email, loyalty_code FROM shoppers
WHERE id IS NOT NULL AND (updated_at IS NULL OR updated_at::DATE <= DATE '{day}')
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, fullname DESC NULLS LAST,
    location_area_id DESC NULLS LAST, email DESC NULLS LAST, loyalty_code DESC NULLS LAST) = 1
"""

CLIENTS_SNAPSHOT_DIFF_SQL = f"""
WITH earlier AS ({CLIENTS_AS_OF_SQL.format(day=QUARTER_END)}),
later AS ({CLIENTS_AS_OF_SQL.format(day=RUN_DATE)})
SELECT id, 'removed' AS change_type, * EXCLUDE (id) FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT id, 'added', * EXCLUDE (id) FROM (FROM later EXCEPT FROM earlier)
"""
