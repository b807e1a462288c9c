"""Handle validation failures by blocking the whole table or quarantining the invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.validation import (
    Require,
    Rule,
    RulesByTable,
    QuarantineUnless,
    Unique,
    ValidationError,
)
from tillhouse.periods import RUN_DATE
from tillhouse.plans.silver import write_silver_snapshot
from tillhouse.runtime.frames import create_literal_df
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.tables import Source, read_table_all_columns
from tillhouse.storage.lake import Lake

log = logging.getLogger(__name__)


def key_not_null_rule(*key_columns: str) -> Require:
    return Require(
        "key_filled", " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    )


def key_rules(*key_columns: str) -> list[Rule]:
    return [key_not_null_rule(*key_columns), Unique("key_unique", key_columns)]


STANDARD_RULES: RulesByTable = {
    "orders": [
        *key_rules("order_id", "product_id"),
        Require("quantity_positive", "quantity > 0"),
    ],
    "clients": key_rules("id"),
    "products": key_rules("product_id"),
    "stores": key_rules("store_id"),
    "aisles": [key_not_null_rule("aisle_id")],
    "departments": [key_not_null_rule("department_id")],
    "store_types": [key_not_null_rule("store_type_id")],
    "location_areas": [key_not_null_rule("area_id")],
}

ORDER_LINE_RULES = (
    QuarantineUnless("missing_key", "order_id IS NOT NULL AND product_id IS NOT NULL"),
    QuarantineUnless("bad_quantity", "quantity <> 0"),
    QuarantineUnless("missing_price", "unit_price IS NOT NULL"),
    QuarantineUnless("bad_time", "recorded_at >= ordered_at"),
)


def validation_gate(
    spark: SparkSession,
    source: Source,
    rules: RulesByTable = STANDARD_RULES,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Validate each deduplicated table and write it to silver if it passes all its rules.

    A failing table keeps its previous snapshot and does not block the others. Returns, per
    table and rule, the checked and failed row counts and whether the table was `published`.
    """
    lake = Lake(spark, root)

    def validate_and_write(table: str) -> list[tuple]:
        df = read_table_all_columns(spark, source, table)
        try:
            results = write_silver_snapshot(lake, table, run_date, df, rules[table])
            return [(*result, True) for result in results]
        except ValidationError as error:
            log.warning("not published for %s: %s", run_date, error)
            return [(*result, False) for result in error.findings]

    return create_literal_df(
        spark,
        [
            row
            for report in run_concurrently(spark, validate_and_write, rules)
            for row in report
        ],
        "table_name string, rule_name string, checked_rows bigint, failed_rows bigint, "
        "published boolean",
    )


def orders_quarantine(
    spark: SparkSession,
    source: Source,
    rules: Sequence[QuarantineUnless] = ORDER_LINE_RULES,
    run_date: date = RUN_DATE,
    root: str | None = None,
) -> DataFrame:
    """Write valid order lines to silver and return the quarantined rows."""
    lake = Lake(spark, root)
    write_silver_snapshot(
        lake, "orders", run_date, read_table_all_columns(spark, source, "orders"), rules
    )
    return lake.quarantine.read("orders", run_date)


VALIDATION_GATE_SQL = """
WITH keyed (table_name, key_a, key_b, quantity) AS (
    SELECT 'orders', order_id, product_id, quantity FROM (SELECT DISTINCT * FROM order_lines)
    UNION ALL SELECT 'clients', id, 0, NULL FROM (SELECT DISTINCT * FROM shoppers)
    UNION ALL SELECT 'products', product_id, 0, NULL FROM (SELECT DISTINCT * FROM products)
    UNION ALL SELECT 'stores', store_id, 0, NULL FROM (SELECT DISTINCT * FROM stores)
    UNION ALL SELECT kind, lookup_id, 0, NULL FROM (SELECT DISTINCT * FROM lookups)
), judged AS (
    SELECT *, key_a IS NOT NULL AND key_b IS NOT NULL AS filled,
           count(*) OVER (PARTITION BY table_name, key_a, key_b) AS copies
    FROM keyed
), rules (table_name, rule_name) AS (
    SELECT unnest(['orders', 'clients', 'products', 'stores', 'aisles', 'departments',
                   'store_types', 'location_areas']), 'key_filled'
    UNION ALL SELECT unnest(['orders', 'clients', 'products', 'stores']), 'key_unique'
    UNION ALL SELECT 'orders', 'quantity_positive'
), findings AS (
    SELECT table_name, rule_name, count(copies) AS checked_rows,
           count(copies) FILTER (CASE rule_name WHEN 'key_filled' THEN NOT filled
                                                WHEN 'key_unique' THEN filled AND copies > 1
                                                ELSE coalesce(quantity, 0) <= 0 END) AS failed_rows
    FROM rules LEFT JOIN judged USING (table_name)
    GROUP BY ALL
)
SELECT *, sum(failed_rows) OVER (PARTITION BY table_name) = 0 AS published FROM findings
"""

ORDERS_QUARANTINE_SQL = """
SELECT *, concat_ws(',',
    CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_key' END,
    CASE WHEN quantity IS NULL OR quantity = 0 THEN 'bad_quantity' END,
    CASE WHEN unit_price IS NULL THEN 'missing_price' END,
    CASE WHEN ordered_at IS NULL OR recorded_at IS NULL OR recorded_at < ordered_at
         THEN 'bad_time' END) AS reasons
FROM (SELECT DISTINCT * FROM order_lines)
WHERE reasons <> ''
"""
