"""Equi-joins that let adaptive query execution (AQE) split a skewed key across tasks.

Spark splits a skewed join partition only if both inputs come directly from a shuffle and nothing
downstream relies on the join's partitioning. A lookup that was just aggregated on the key, or a
`groupBy` on the key after the join, silently disables the optimization. A null-safe join uses
a partitioning expression that no aggregate shares, so both conditions hold. There is no
broadcast hint: Spark broadcasts a side only when it determines that it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.nulls import all_not_null

Keys = str | Sequence[str]


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join on identically named keys that may be skewed in `df`. Null keys never match.

    `how` is "inner", "left", "left_semi" or "left_anti". The column order of `df` is preserved.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _null_safe_join(df, lookup.where(all_not_null(*keys)), keys, how)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose keys occur in `right`, treating nulls as equal."""
    return _null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose keys do not occur in `right`, treating nulls as equal."""
    return _null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
