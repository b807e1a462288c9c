"""Compare generic operators with brute-force results on data spanning multiple blocks and partitions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, last, lit

from tests.support import as_multiset, capture_shuffle_rows
from tillhouse.operators import asof, networks, pairs, similarity
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tillhouse.operators.ranking import greatest_per_key
from tillhouse.operators.sequences import OrderedRows
from tillhouse.runtime.frames import create_literal_df


def make_membership_df(spark, groups):
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    return create_literal_df(spark, rows, "group bigint, item bigint")


def random_groups(seed: int, sizes: list[int], items: int) -> list[list[int]]:
    rng = random.Random(seed)
    return [sorted(rng.sample(range(items), size)) for size in sizes]


def pair_counts(groups) -> Counter:
    return Counter(pair for group in groups for pair in combinations(group, 2))


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = create_literal_df(spark, [(1,), (2,), (None,)], "key int")
    lookup_df = create_literal_df(
        spark, [(1, "a"), (1, "b"), (None, "c")], "key int, label string"
    )
    assert as_multiset(lookup_join(df, lookup_df, "key", "left")) == as_multiset(
        [(1, "a"), (1, "b"), (2, None), (None, None)]
    )
    assert as_multiset(null_safe_semi_join(df, lookup_df, ["key"])) == as_multiset(
        [(1,), (None,)]
    )
    assert as_multiset(null_safe_anti_join(df, lookup_df, ["key"])) == as_multiset(
        [(2,)]
    )


def test_greatest_per_key_returns_full_row_and_orders_strings_by_code_point(spark):
    rows = [
        (1, 1, "z"),
        (1, 2, None),
        (1, None, "z"),
        (2, 1, "～"),
        (2, 1, "\U0001f33f"),
    ]
    df = create_literal_df(spark, rows, "key int, at int, name string")
    assert as_multiset(greatest_per_key(df, ["key"], ["at", "name"])) == as_multiset(
        [rows[1], rows[4]]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_block_scans_match_window_functions(spark, many_partitions, keys):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 1, 1, 2]),
            position,
            rng.choice([None] * 40 + [-3, 7]),
        )
        for position in range(400)
    ]
    df = create_literal_df(spark, rows, "key int, at int, value int")
    value = col("value")
    ordered = OrderedRows.of(df, keys, ["at"])
    assert ordered.blocks.where("key = 1").select("_block").distinct().count() > 2
    scanned = ordered.scan(
        {"sum": value}, previous={"before": value}, following={"after": value}
    )
    window = Window.partitionBy(*keys).orderBy("at")
    expected_df = df.select(
        "*",
        coalesce(F.sum(value).over(window), lit(0)),
        last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first(value, True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert as_multiset(scanned.rows) == as_multiset(expected_df)


@pytest.mark.parametrize("change_count", [30, 600])
def test_asof_join_returns_value_effective_at_event_time(
    spark, many_partitions, change_count
):
    rng = random.Random(3)

    def make_rows(count):
        return [
            (
                rng.choice([None, 1, 1, 1, 1, 2, 3]),
                rng.choice([None, *range(200)]),
                n % 7 or None,
            )
            for n in range(count)
        ]

    events = make_rows(300) * 2
    changes = make_rows(change_count)

    def get_value_as_of(key, event_time):
        candidates = [
            c[1:]
            for c in changes
            if None not in (*c, event_time) and c[0] == key and c[1] <= event_time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = asof.asof_join(
        create_literal_df(spark, events, "key int, at int, note int"),
        create_literal_df(spark, changes, "key int, since int, value int"),
        *("key", "at", "since", "value"),
    )
    assert as_multiset(joined_df) == as_multiset(
        (*event, get_value_as_of(*event[:2])) for event in events
    )


@pytest.mark.parametrize("min_together", [1, 3, 7])
def test_frequent_pairs_are_exact_with_large_groups(spark, monkeypatch, min_together):
    monkeypatch.setattr(pairs, "SMALL_GROUP", 5)
    monkeypatch.setattr(pairs, "MAX_SET_ASIDE", 4)
    groups = random_groups(
        4, [40, 30, 30, 22, 14, 9, 9, 9, 6, 6] + [1, 2, 3, 5] * 40, items=40
    )
    expected = [
        (*pair, n) for pair, n in pair_counts(groups).items() if n >= min_together
    ]
    assert expected
    assert as_multiset(
        pairs.frequent_pairs(make_membership_df(spark, groups), min_together)
    ) == as_multiset(expected)


def test_skewed_group_does_not_cause_pair_explosion(spark):
    skewed_df = spark.range(200_000).select(lit(-1).cast("bigint").alias("group"), "id")
    singletons_df = spark.range(400_000).select(col("id") + 10, col("id") % 200_000)
    membership_df = (
        make_membership_df(spark, [[1, 2], [1, 2], [1, 3]])
        .union(skewed_df)
        .union(singletons_df)
    )
    assert as_multiset(pairs.frequent_pairs(membership_df, 3)) == as_multiset(
        [(1, 2, 3)]
    )
    assert as_multiset(
        pairs.partner_counts(membership_df).select("partners").distinct()
    ) == as_multiset([(199_999,)])


@pytest.mark.parametrize("mask_bits", [2, 63])
def test_partner_counts_are_exact_with_overlapping_large_groups(
    spark, monkeypatch, mask_bits
):
    monkeypatch.setattr(pairs, "SMALL_GROUP", 4)
    monkeypatch.setattr(pairs, "MASK_BITS", mask_bits)
    groups = random_groups(5, [30, 25, 20, 12, 7] + [1, 2, 4] * 10, items=90)
    expected = Counter({item: 0 for group in groups for item in group})
    expected.update(item for pair in pair_counts(groups) for item in pair)
    assert dict(
        pairs.partner_counts(make_membership_df(spark, groups)).collect()
    ) == dict(expected)


@pytest.mark.parametrize("mask_bits", [10, 63])
def test_pairs_of_many_overlapping_large_groups_are_not_shuffled(
    spark, monkeypatch, mask_bits
):
    monkeypatch.setattr(pairs, "MASK_BITS", mask_bits)
    groups = random_groups(10, [300] * 40, items=1500)
    membership_df = make_membership_df(spark, groups)
    expected = pair_counts(groups)
    assert len(expected) > 800_000
    with capture_shuffle_rows(spark) as shuffle_row_counts:
        frequent_pairs = as_multiset(pairs.frequent_pairs(membership_df, 7))
        partner_counts = dict(pairs.partner_counts(membership_df).collect())
    assert frequent_pairs == as_multiset(
        (*pair, count) for pair, count in expected.items() if count >= 7
    )
    assert partner_counts == Counter(item for pair in expected for item in pair)
    assert 0 < max(shuffle_row_counts) <= sum(map(len, groups))


def test_finds_frequent_itemsets_of_every_size(spark):
    groups = random_groups(6, [1, 2, 4, 6, 8] * 8, items=12) + [[0, 2, 3, 5, 9, 10]] * 3
    support = Counter(
        subset
        for group in groups
        for size in range(1, 9)
        for subset in combinations(group, size)
    )
    actual = frequent_itemsets(make_membership_df(spark, groups), 3).collect()
    assert as_multiset(
        (tuple(row.itemset), row.support) for row in actual
    ) == as_multiset(entry for entry in support.items() if entry[1] >= 3)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(7).sample(range(10, 210), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(300, 400)),
        (5, 5),
    ]
    expected = (
        {5: 5, 6: 6}
        | dict.fromkeys(chain, 10)
        | dict.fromkeys([*range(300, 400), 999], 300)
    )
    nodes_df = create_literal_df(spark, [(node,) for node in expected], "id bigint")
    actual_df = connected_components(
        nodes_df, create_literal_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert as_multiset(actual_df) == as_multiset(expected.items())


def test_shortest_distances_traverse_chain_and_exclude_unreachable_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(networks, "LEVELS_PER_MERGE", 3)
    groups = [[node, node + 1] for node in range(7)] + [[0, 2], [20, 21]]
    start_df = create_literal_df(spark, [(0,)], "item bigint")
    actual_df = networks.compute_shortest_distances(
        make_membership_df(spark, groups), start_df
    )
    assert as_multiset(actual_df) == as_multiset(
        [(0, 0), (1, 1), *((item, item - 1) for item in range(2, 8))]
    )


def test_page_rank_matches_power_iteration_over_all_edges(spark):
    groups = random_groups(8, [12, 5, 3, 3, 2, 2, 2, 1], items=20) + [
        [50],
        [51],
        [60, 61],
    ]
    weights = defaultdict(dict)
    for (src, dst), weight in pair_counts(groups).items():
        weights[src][dst] = weights[dst][src] = weight
    items = {item for group in groups for item in group}
    scores = dict.fromkeys(items, 1 / len(items))
    for _ in range(20):
        contributions = Counter()
        for item, score in scores.items():
            targets = weights[item] or dict.fromkeys(items, 1)
            contributions.update(
                {
                    target: score * w / sum(targets.values())
                    for target, w in targets.items()
                }
            )
        scores = {
            item: 0.15 / len(items) + 0.85 * contributions[item] for item in items
        }
    actual = dict(networks.page_rank(make_membership_df(spark, groups)).collect())
    assert actual == pytest.approx(scores, rel=1e-10)


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_similar_sets_matches_brute_force_jaccard(
    spark, monkeypatch, many_partitions, threshold
):
    monkeypatch.setattr(similarity, "SETS_PER_SALT", 7)
    sets = [
        {99, *group} for group in random_groups(9, [1, 2, 3, 5, 8, 12] * 12, items=14)
    ]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 3
        and len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    elements_df = make_membership_df(spark, sets).toDF("set_id", "element")
    assert as_multiset(
        similarity.similar_sets(elements_df, threshold, min_size=3)
    ) == as_multiset(expected)
