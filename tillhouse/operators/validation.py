"""Data quality rules and checks, applied after deduplication and before a silver write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    when,
)

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.nulls import all_not_null


@dataclass(frozen=True)
class Require:
    """Every row must satisfy a SQL condition. A null result counts as a failure."""

    name: str
    condition: str

    def broken(self) -> Column:
        return ~coalesce(expr(self.condition), lit(False))


@dataclass(frozen=True)
class QuarantineUnless(Require):
    """Rows that fail the condition are quarantined, and the remaining rows are still loaded."""


@dataclass(frozen=True)
class Unique:
    """Keys must be unique unless they contain a null. All rows with a duplicate key fail."""

    name: str
    key: Sequence[str]


Rule = Require | Unique
RulesByTable = Mapping[str, Sequence[Rule]]


class RuleResult(NamedTuple):
    table_name: str
    rule_name: str
    checked_rows: int
    failed_rows: int

    def __str__(self) -> str:
        return (
            f"{self.table_name}: {self.failed_rows} of {self.checked_rows} rows "
            f"break {self.rule_name}"
        )


class ValidationError(ValueError):
    """A table failed at least one rule. `findings` holds all rule results, including passes."""

    def __init__(self, findings: Sequence[RuleResult]):
        super().__init__(
            "; ".join(str(finding) for finding in findings if finding.failed_rows)
        )
        self.findings = list(findings)


def check_rules(
    table: str, df: DataFrame, rules: Sequence[Rule], partition_cols: Sequence[str] = ()
) -> list[RuleResult]:
    """Count the rows that fail each rule: one scan for all `Require`s, plus one per `Unique`.

    Uniqueness is checked within each combination of `partition_cols` values.
    """
    if not rules:
        return []
    row_rules = [rule for rule in rules if isinstance(rule, Require)]
    counts = df.agg(
        count("*"), *(count_if(rule.broken()) for rule in row_rules)
    ).first()
    failure_counts = dict(zip(row_rules, counts[1:], strict=True))

    def count_failed_rows(rule: Rule) -> int:
        if isinstance(rule, Require):
            return failure_counts[rule]
        keys_df = df.select(*partition_cols, *rule.key).where(all_not_null(*rule.key))
        key_counts_df = keys_df.groupBy(*keys_df.columns).agg(
            count("*").alias("_copies")
        )
        return (
            key_counts_df.where(col("_copies") > 1)
            .agg(sum_or_zero("_copies"))
            .first()[0]
        )

    return [
        RuleResult(table, rule.name, counts[0], count_failed_rows(rule))
        for rule in rules
    ]


def enforce_rules(
    table: str, df: DataFrame, rules: Sequence[Rule], partition_cols: Sequence[str] = ()
) -> list[RuleResult]:
    """Run `check_rules` and raise `ValidationError` if any row fails."""
    findings = check_rules(table, df, rules, partition_cols)
    if any(finding.failed_rows for finding in findings):
        raise ValidationError(findings)
    return findings


def broken_rule_names(rules: Sequence[Require]) -> Column:
    """Return the comma-separated names of the rules a row fails, in rule order; empty if none."""
    return concat_ws(",", *(when(rule.broken(), rule.name) for rule in rules))
