"""Silver layer: deduplicate and validate bronze snapshots, then write them as Parquet."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.repeats import KeySample, deduplicate_colocated
from tillhouse.operators.validation import (
    RuleResult,
    Rule,
    RulesByTable,
    QuarantineUnless,
    broken_rule_names,
    enforce_rules,
)
from tillhouse.periods import RUN_DATE
from tillhouse.plans.bronze import ingest_table
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import staged
from tillhouse.sources.feed import (
    FEED_RECORDS_SQL,
    FEED_TABLE,
    RECORD_FIELDS,
    read_archived_responses,
    parse_response_records,
)
from tillhouse.sources.tables import Source
from tillhouse.storage.lake import Lake


class _ValidatedRows(NamedTuple):
    """Deduplicated valid rows, plus the quarantined rows if any quarantine rules were given."""

    passed: DataFrame
    set_aside: DataFrame | None
    rules: Sequence[Rule]
    findings: list[RuleResult]


def write_silver_snapshot(
    lake: Lake,
    table: str,
    run_date: date,
    rows: DataFrame,
    rules: Sequence[Rule] = (),
    derived_from: str | None = None,
    key_sample: KeySample | None = None,
) -> list[RuleResult]:
    """Deduplicate, validate and write one date's silver snapshot, and return the rule results.

    Rows that fail a `QuarantineUnless` rule are quarantined with their `reasons`. If the remaining
    rows violate any other rule, `ValidationError` is raised and nothing is written.
    """
    with _deduplicate_and_validate(
        table, rows, rules, key_sample=key_sample
    ) as validated:
        _write_validated_rows(lake, table, run_date, validated, derived_from)
    return validated.findings


def write_silver_tables(
    lake: Lake, tables: Mapping[str, DataFrame], run_date: date, rules: RulesByTable
) -> None:
    """Write silver snapshots for several tables. Nothing is written if any fails validation."""
    with ExitStack() as stack:
        validated_tables = {
            table: stack.enter_context(
                _deduplicate_and_validate(table, df, rules.get(table, ()))
            )
            for table, df in tables.items()
        }
        run_concurrently(
            lake.spark,
            lambda name: _write_validated_rows(
                lake, name, run_date, validated_tables[name]
            ),
            tables,
        )


def refine(lake: Lake, table: str, run_date: date, rules: Sequence[Rule] = ()) -> None:
    """Deduplicate and validate one bronze snapshot and write it to silver."""
    bronze_df = lake.bronze.read(table, run_date)
    if table == FEED_TABLE:
        # Drop the response ID so that refetched records count as duplicates.
        bronze_df = bronze_df.drop("reply_id")
    manifest = lake.bronze.manifest(table, run_date)
    write_silver_snapshot(
        lake, table, run_date, bronze_df, rules, manifest.load_id, manifest.key_sample
    )


def is_silver_current(
    lake: Lake, table: str, run_date: date, rules: Sequence[Rule] | None
) -> bool:
    """Return whether silver was built from the current bronze load and, if given, with `rules`."""
    if not lake.silver.has(table, run_date):
        return False
    silver_manifest = lake.silver.manifest(table, run_date)
    bronze_manifest = lake.bronze.manifest(table, run_date)
    same_rules = rules is None or list(silver_manifest.rules) == _serialize_rules(rules)
    return same_rules and silver_manifest.derived_from == bronze_manifest.load_id


def write_feed_to_silver(
    lake: Lake, records_df: DataFrame, rules: Sequence[Rule] = ()
) -> list[date]:
    """Write feed records for all their run dates to silver in one job; return the dates written."""
    return write_silver_partitions(lake, FEED_TABLE, records_df.drop("reply_id"), rules)


def write_silver_partitions(
    lake: Lake,
    table: str,
    rows: DataFrame,
    rules: Sequence[Rule] = (),
    dates: Sequence[date] | None = None,
) -> list[date]:
    """Like `write_silver_snapshot`, partitioned by the `run_date` column; return the dates written.

    If the exact dates in `rows` are known, pass them as `dates` to avoid scanning for them.
    """
    with _deduplicate_and_validate(
        table, rows, rules, within=["run_date"]
    ) as validated:
        if validated.set_aside is None:
            return lake.silver.write_dates(table, validated.passed, dates=dates)
        lake.quarantine.write_dates(table, validated.set_aside)
        # Ignore `dates` here, since every row for a date may have been quarantined.
        return lake.silver.write_dates(table, validated.passed)


@contextmanager
def _deduplicate_and_validate(
    table: str,
    rows: DataFrame,
    rules: Sequence[Rule],
    within: Sequence[str] = (),
    key_sample: KeySample | None = None,
) -> Iterator[_ValidatedRows]:
    # Multi-date input is repartitioned on write, which would undo any colocation.
    deduplicated_df = (
        rows.distinct() if within else deduplicate_colocated(rows, key_sample)
    )
    if not rules:
        yield _ValidatedRows(deduplicated_df, None, rules, [])
        return
    quarantine_rules = [rule for rule in rules if isinstance(rule, QuarantineUnless)]
    blocking_rules = [rule for rule in rules if rule not in quarantine_rules]
    reasons = broken_rule_names(quarantine_rules)
    # Stage the deduplicated rows so that validation and the writes share one shuffle.
    with staged(deduplicated_df) as staged_df:
        valid_df = staged_df.where(reasons == "")
        quarantined_df = staged_df.where(reasons != "").withColumn("reasons", reasons)
        results = enforce_rules(table, valid_df, blocking_rules, within)
        yield _ValidatedRows(
            valid_df, quarantined_df if quarantine_rules else None, rules, results
        )


def _write_validated_rows(
    lake: Lake,
    table: str,
    run_date: date,
    validated: _ValidatedRows,
    derived_from: str | None = None,
) -> None:
    # Write silver last, so a complete silver snapshot implies a complete quarantine snapshot.
    if validated.set_aside is not None:
        lake.quarantine.write(table, run_date, validated.set_aside.hint("rebalance"))
    elif lake.quarantine.has(table, run_date):
        empty_df = validated.passed.limit(0).withColumn("reasons", lit(""))
        lake.quarantine.write(table, run_date, empty_df)
    rules = _serialize_rules(validated.rules)
    lake.silver.write(
        table, run_date, validated.passed, derived_from=derived_from, rules=rules
    )


def _serialize_rules(rules: Sequence[Rule]) -> list[str]:
    return sorted(map(repr, rules))


def table_to_silver(
    spark: SparkSession,
    source: Source,
    table: str = "clients",
    run_date: date = RUN_DATE,
    rules: Sequence[Rule] = (),
    root: str | None = None,
) -> DataFrame:
    """Load one table through bronze into silver and return the stored silver snapshot."""
    lake = Lake(spark, root)
    ingest_table(lake, source, table, run_date)
    refine(lake, table, run_date, rules)
    return lake.silver.read(table, run_date)


def feed_to_silver(
    spark: SparkSession,
    source: Source,
    rules: Sequence[Rule] = (),
    root: str | None = None,
) -> DataFrame:
    """Load archived JSON responses for all request dates into silver and return the stored rows."""
    lake = Lake(spark, root)
    records_df = parse_response_records(read_archived_responses(spark, source)).select(
        col("request_date").alias("run_date"), "store_id", *RECORD_FIELDS
    )
    with staged(records_df) as staged_df:
        dates = write_feed_to_silver(lake, staged_df, rules)
    silver_df = (
        lake.silver.read_dates(FEED_TABLE, dates) if dates else records_df.limit(0)
    )
    return silver_df.select(records_df.columns)


TABLE_TO_SILVER_SQL = "SELECT DISTINCT * FROM shoppers"

FEED_TO_SILVER_SQL = f"""
WITH {FEED_RECORDS_SQL}
SELECT DISTINCT request_date AS run_date, store_id, date, product_id, reason, substitute_id
FROM records
"""
