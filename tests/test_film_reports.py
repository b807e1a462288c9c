"""Tests for the rental reports against hand-computed results. Actor names are fictional."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import as_multiset, sql_rows
from tillhouse.films import actors, categories, network, payments, stock


@pytest.fixture
def shop(export):
    amounts = [(1, "1.00"), (2, "1.00"), (3, "9.99"), (3, None), (3, None)]
    return export(
        lookups=[
            (1, "category", "Action"),
            (2, "category", "Drama"),
            (3, "category", "Unused"),
        ],
        film_category=[(1, 1), (4, 1), (2, 2), (None, 2), (3, 9)],
        inventory=[(1, 1), (2, 2)],
        rental=[
            (rental_id, inventory_id, None, None, None)
            for rental_id, inventory_id in [(1, 1), (2, 1), (3, 2)]
        ],
        payment=[
            (i, rental_id, amount and Decimal(amount), None)
            for i, (rental_id, amount) in enumerate(amounts)
        ],
        film_actor=[(1, 1), (2, 1), (3, 2), (4, 2)],
        actor=[
            (1, "Sam", "Roe"),
            (2, "Sam", "Roe"),
            (3, "Max", None),
            (4, "Kit", "Fox"),
        ],
    )


def test_films_per_category_sorts_by_count_with_nulls_last_on_ties(spark, shop):
    rows = categories.films_per_category(spark, shop).collect()
    assert rows == [("Action", 2), ("Drama", 1), (None, 1)]


def test_top_actors_groups_by_name_and_ranking_groups_by_id(spark, shop):
    rows = actors.top_actors_by_rentals(spark, shop).collect()
    assert rows == [("Sam Roe", 4), ("Kit Fox", 1), (None, 1)]
    ranks_df = actors.actor_rental_ranking(spark, shop).select("actor_id", "place")
    assert dict(ranks_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 3}


def test_top_category_can_differ_by_payment_count_and_revenue(spark, shop):
    assert categories.top_category_by_payment_count(spark, shop).collect() == [
        ("Action", 2)
    ]
    assert categories.top_category_by_revenue(spark, shop).collect() == [
        ("Drama", 9.99)
    ]


def test_adjacent_rental_intervals_do_not_overlap(spark, export):
    days = {day: datetime(2021, 5, day) for day in range(1, 8)}
    intervals = [(1, 2), (2, 4), (3, None), (5, 6), (7, 7), (7, 6)]
    source = export(
        inventory=[(1, 10)],
        rental=[
            (i, 1, None, days[start], days.get(end))
            for i, (start, end) in enumerate(intervals)
        ],
    )
    assert stock.film_peak_demand(spark, source).collect() == [(10, 4, 1, 2, days[3])]


def test_reconciliation_reports_first_matching_issue_per_rental(spark, export):
    noon = datetime(2021, 5, 8, 12)
    amount = Decimal(2)
    payments_by_rental = {
        None: [(amount, noon)],
        2: [(None, noon), (amount, noon), (amount, noon)],
        3: [(amount, noon), (amount, noon)],
        4: [(amount, noon), (-amount, noon)],
        5: [(amount, None), (amount, None)],
    }
    rows = [
        (rental_id, *payment)
        for rental_id, rental_payments in payments_by_rental.items()
        for payment in rental_payments
    ]
    source = export(
        rental=[(rental_id, None, None, None, None) for rental_id in range(1, 6)],
        payment=[(payment_id, *row) for payment_id, row in enumerate(rows)],
    )
    issues_df = payments.rental_payment_reconciliation(spark, source).select(
        "rental_id", "issue"
    )
    assert dict(issues_df.collect()) == {
        None: "no_rental",
        1: "unpaid",
        2: "missing_amount",
        3: "double_charge",
        4: "nothing_kept",
    }


def test_actor_influence_counts_costars_and_scores_sum_to_one(spark, odd):
    rows = network.actor_influence(spark, odd).collect()
    costars_sql = """
        SELECT a.actor_id, count(DISTINCT b.actor_id) - 1
        FROM film_actor a JOIN film_actor b USING (film_id)
        WHERE a.actor_id IS NOT NULL GROUP BY a.actor_id"""
    assert as_multiset(row[:2] for row in rows) == as_multiset(
        sql_rows(odd, costars_sql)
    )
    assert sum(row.score for row in rows) == pytest.approx(1)
