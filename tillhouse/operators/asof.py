"""As-of join: match each event to the value in effect at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, count, struct, xxhash64

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import OrderedRows

SHORT_HISTORY_THRESHOLD = 64


def asof_join(
    events: DataFrame, changes: DataFrame, key: str, at: str, since: str, value: str
) -> DataFrame:
    """Add to each event the `value` of its key's latest change with `since` at or before `at`.

    Timestamp ties resolve to the greatest value. Events without a matching change get null.

    Short change histories are joined as one array per key, which avoids sorting the events.
    For all other keys, events and changes are unioned into a range-partitioned timeline and
    forward-filled, which avoids a many-to-many row explosion.
    """
    valid_changes = changes.where(all_not_null(key, since, value))
    changes = valid_changes.groupBy(key, since).agg(F.max(value).alias(value))
    change_counts = changes.groupBy(key).agg(count("*").alias("_changes"))
    hot_keys = change_counts.where(col("_changes") > SHORT_HISTORY_THRESHOLD)
    prior_changes = F.filter("_history", lambda change: change[since] <= col(at))
    output_cols = [*events.columns, array_max(prior_changes)[value].alias(value)]

    def collect_histories(changes_df: DataFrame) -> DataFrame:
        history = collect_list(struct(since, value)).alias("_history")
        return changes_df.groupBy(key).agg(history)

    if hot_keys.isEmpty():
        return lookup_join(events, collect_histories(changes), key, "left").select(
            output_cols
        )
    short_histories = collect_histories(
        lookup_join(changes, hot_keys, key, "left_anti")
    )
    all_keys = short_histories.unionByName(hot_keys, allowMissingColumns=True)
    joined = lookup_join(events, all_keys, key, "left")
    is_hot_key = col("_changes").isNotNull()
    hot_events = joined.where(is_hot_key).select(events.columns)
    hot_changes = lookup_join(changes, hot_keys, key, "left_semi")
    forward_filled = _asof_join_by_forward_fill(
        hot_events, hot_changes, key, at, since, value
    )
    return joined.where(~is_hot_key).select(output_cols).unionByName(forward_filled)


def _asof_join_by_forward_fill(
    events: DataFrame, changes: DataFrame, key: str, at: str, since: str, value: str
) -> DataFrame:
    # Changes have a null `_event`, so they sort before events with the same timestamp. The hash
    # lets events that share a timestamp spread across several range partitions.
    timeline = events.withColumn("_event", xxhash64(*events.columns)).unionByName(
        changes.withColumnsRenamed({since: at, value: "_new_value"}),
        allowMissingColumns=True,
    )
    ordered = OrderedRows.of(timeline, [key], [at, "_event"])
    forward_filled = ordered.scan(previous={value: col("_new_value")}).rows
    return forward_filled.where(col("_event").isNotNull()).select(
        *events.columns, value
    )
