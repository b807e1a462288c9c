"""Full history of out-of-stock facts. The daily fact table holds only the latest day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.ranking import greatest_per_key
from tillhouse.runtime.scratch import staged
from tillhouse.sources.feed import RECORD_FIELDS, parse_response_records
from tillhouse.storage.keyed_table import KeyedTable

STORE_DAY_KEY = ["request_date", "store_id"]
RECENCY_COLUMNS = ["fetched_at", "reply_id"]


class OutOfStockHistory:
    """Distinct records from the latest non-empty response for each store and request date."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(
            spark, f"{root}/history/facts_out_of_stock", STORE_DAY_KEY
        )

    def merge(self, responses: DataFrame) -> None:
        """Overwrite each store and date with its latest response, deleting any records it omits.

        Failed, malformed and empty responses have no records and leave existing data unchanged.
        """
        records = parse_response_records(responses).select(
            *STORE_DAY_KEY, *RECENCY_COLUMNS, *RECORD_FIELDS
        )
        with staged(records.withColumnRenamed("date", "oos_date")) as staged_records:
            self.table.merge(staged_records, _latest_response_records)

    def read(self) -> DataFrame:
        return self.table.read().drop("fetched_at")


def _latest_response_records(records: DataFrame) -> DataFrame:
    latest = greatest_per_key(
        records.select(*STORE_DAY_KEY, *RECENCY_COLUMNS), STORE_DAY_KEY, RECENCY_COLUMNS
    )
    return null_safe_semi_join(
        records, latest, [*STORE_DAY_KEY, *RECENCY_COLUMNS]
    ).distinct()
