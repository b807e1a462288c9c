"""Load chain-wide out-of-stock payloads into gold, preserving all fields, even undeclared ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    format_string,
    raise_error,
    schema_of_variant_agg,
    size,
    struct,
    to_variant_object,
)

from tillhouse.functions.documents import (
    allow_duplicate_json_keys,
    as_object,
    json_elements,
)
from tillhouse.operators.profiling import column
from tillhouse.operators.type_inference import expand_variant_records
from tillhouse.operators.validation import Rule
from tillhouse.plans.bronze import EmptyExtractError
from tillhouse.plans.silver import write_silver_partitions
from tillhouse.runtime.frames import union_all
from tillhouse.runtime.scratch import staged, staged_with
from tillhouse.storage import formats
from tillhouse.storage.lake import Lake
from tillhouse.storage.warehouse import ParquetWarehouse, Warehouse

PAYLOAD_TABLE = "stock_payloads"
FACT_TABLE = "facts_stock_payloads"


def payloads_to_gold(
    lake: Lake,
    payloads_df: DataFrame,
    rules: Sequence[Rule] = (),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load each `run_date`'s JSON `payload` to silver, publish all dates, and read them back."""
    warehouse = warehouse or ParquetWarehouse(lake.spark, f"{lake.root}/gold")
    payloads_to_silver(lake, ingest_payloads(lake, payloads_df), rules)
    facts_df = read_payload_facts(lake)
    warehouse.publish({FACT_TABLE: facts_df}, lake.silver.dates(PAYLOAD_TABLE)[-1])
    return warehouse.read(lake.spark, FACT_TABLE)


def ingest_payloads(lake: Lake, payloads_df: DataFrame) -> list[date]:
    """Write the payloads that contain records to bronze verbatim, and return their dates.

    Nothing is written if any payload is invalid JSON, or if no payload contains a record.
    """
    allow_duplicate_json_keys(lake.spark)
    with staged(
        payloads_df.select("run_date", "payload").where(
            size(_parse_payload_records()) > 0
        )
    ) as non_empty_df:
        dates = lake.bronze.write_dates(PAYLOAD_TABLE, non_empty_df, formats.VERBATIM)
    if not dates:
        raise EmptyExtractError("the payloads hold no records")
    return dates


def payloads_to_silver(
    lake: Lake, dates: Sequence[date], rules: Sequence[Rule] = ()
) -> None:
    """Write each date's distinct records to silver, with a schema inferred across all `dates`."""
    allow_duplicate_json_keys(lake.spark)
    bronze_df = lake.bronze.read_dates(PAYLOAD_TABLE, dates)
    parsed_df = bronze_df.select(
        "run_date", explode(_parse_payload_records()).alias("record")
    )
    metric_exprs = {
        "types": schema_of_variant_agg("record"),
        "dates": collect_set("run_date").cast("array<string>"),
    }
    with staged_with(parsed_df, **metric_exprs) as (records_df, metrics):
        typed_df = expand_variant_records(records_df, "record", metrics["types"])
        dates_with_records = [date.fromisoformat(day) for day in metrics["dates"]]
        write_silver_partitions(
            lake, PAYLOAD_TABLE, typed_df, rules, dates_with_records
        )


def read_payload_facts(lake: Lake) -> DataFrame:
    """Read the silver records for all dates. Fields whose type changed over time become strings."""

    def to_variant_records(df: DataFrame) -> DataFrame:
        record_struct = struct(*map(column, df.drop("run_date").columns))
        return df.select("run_date", to_variant_object(record_struct).alias("record"))

    facts_df, *other_dfs = per_schema_dfs = lake.silver.read_layouts(PAYLOAD_TABLE)
    if other_dfs:
        facts_df = expand_variant_records(
            union_all(map(to_variant_records, per_schema_dfs)), "record"
        )
    return facts_df.withColumnsRenamed({"oos_date": "oos_date_", "date": "oos_date"})


def _parse_payload_records() -> Column:
    error_message = format_string(
        "the payload of %s is not JSON", col("run_date").cast("string")
    )
    elements = coalesce(json_elements(col("payload")), raise_error(error_message))
    return F.filter(elements, lambda element: size(as_object(element)) > 0)
