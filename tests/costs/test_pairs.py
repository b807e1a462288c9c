"""Shuffled pairs do not carry their items' large-group memberships, which are handled separately."""

from __future__ import annotations

from tests.support import as_multiset, capture_stage_bytes
from tests.test_operators import make_membership_df, pair_counts, random_groups
from tillhouse.operators.pairs import frequent_pairs


def test_pairs_stay_within_byte_budget_when_items_are_in_large_groups(spark):
    groups = random_groups(1, [10] * 3_000 + [300] * 20, items=2_000)
    with capture_stage_bytes(spark) as stage_bytes:
        actual = as_multiset(frequent_pairs(make_membership_df(spark, groups), 5))
    assert actual == as_multiset(
        (*pair, n) for pair, n in pair_counts(groups).items() if n >= 5
    )
    assert 0 < sum(stage_bytes) < 40 * len(pair_counts(groups[:3_000]))
