"""Work partitioning and shuffle volume in community detection."""

from __future__ import annotations

import random

from tests.support import as_multiset, capture_shuffle_rows
from tillhouse.operators import modularity
from tillhouse.runtime.frames import create_literal_df


def planted_communities_df(spark, num_groups: int):
    rng = random.Random(1)
    rows = [
        (group, group % 3 * 100 + item)
        for group in range(num_groups)
        for item in rng.sample(range(12), rng.choice([3, 5, 8]))
    ]
    return create_literal_df(spark, rows, "group bigint, item bigint")


def test_memberships_are_shuffled_once_per_pass(spark):
    membership_df = planted_communities_df(spark, 3_000)
    with capture_shuffle_rows(spark) as shuffle_rows:
        assert modularity.find_communities(membership_df, min_gain=1).count() == 36
    assert sum(shuffle_rows) < 1.5 * membership_df.count()


def test_splitting_large_groups_and_frequent_items_preserves_result(spark, monkeypatch):
    membership_df = planted_communities_df(spark, 90)
    expected = as_multiset(modularity.find_communities(membership_df, min_gain=1))
    monkeypatch.setattr(modularity, "HUGE_GROUP", 4)
    monkeypatch.setattr(modularity, "GROUPS_PER_ROW", 5)
    assert (
        as_multiset(modularity.find_communities(membership_df, min_gain=1)) == expected
    )
