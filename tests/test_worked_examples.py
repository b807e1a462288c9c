"""Test reports on small inputs against hand-calculated results."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

from tests.support import as_multiset
from tillhouse.films import actors, categories, stock
from tillhouse.incremental.clients import clients_snapshot_diff
from tillhouse.plans import gold_tables
from tillhouse.quality import keys, profile
from tillhouse.retail import clients, outages, sales, wide

MAY = date(2021, 5, 1)

LOOKUPS = [
    (1, "location_areas", "North"),
    (2, "location_areas", "South"),
    (3, "location_areas", "North"),
    (1, "store_types", "Kiosk"),
    (2, "store_types", None),
    (1, "departments", "Drinks"),
    (1, "departments", "Drinks"),
    (2, "departments", "Bakery"),
    (1, "aisles", "Tea"),
    (2, "aisles", "Buns"),
    (2, "aisles", "Rolls"),
    (1, "category", "Drama"),
    (2, "category", "Comedy"),
    (3, "category", "Drama"),
]


def may_datetime(day: int, hour: int = 12) -> datetime:
    return datetime(2021, 5, day, hour)


def make_order_line(
    order=1,
    product=1,
    client=1,
    store=1,
    quantity=1,
    price=1,
    at=may_datetime(3),
    recorded=None,
):
    return (
        order,
        product,
        client,
        store,
        quantity,
        price and Decimal(price),
        at,
        recorded,
    )


def make_product(product_id, name=None, aisle=1, department=1, price=None):
    return product_id, name, aisle, department, price and Decimal(price), None, None


def make_shopper(client_id, name=None, area=1, saved=None):
    return client_id, name, area, None, None, saved


def make_response(store: int, *records: tuple):
    fields = ("product_id", "date", "substitute_id")
    body = json.dumps([dict(zip(fields, record)) for record in records])
    return store, store, date(2021, 5, 9), may_datetime(9), 200, body


def test_revenue_cube_distinguishes_null_values_from_subtotals(spark, export):
    matched = make_order_line(quantity=2, price=5)
    unmatched = make_order_line(store=9, quantity=-1, price=None)
    source = export(
        order_lines=[matched, matched, unmatched],
        stores=[(1, 1, 1), (1, 2, 1)],
        products=[make_product(1), make_product(1, department=2)],
        lookups=LOOKUPS,
    )
    totals_by_type = [(0, "Kiosk", 1, 2, 10), (0, None, 1, -1, 0), (2, None, 2, 1, 10)]
    assert as_multiset(sales.revenue_cube(spark, source)) == as_multiset(
        (month_bit + type_bit + department_bit, month, store_type, department, *totals)
        for month_bit, month in [(0, MAY), (4, None)]
        for type_bit, store_type, *totals in totals_by_type
        for department_bit, department in [(0, "Bakery"), (1, None)]
    )


def test_orders_wide_uses_minimum_row_per_dimension_key(spark, export):
    lines = [make_order_line(), make_order_line(product=9, client=None, store=2)]
    source = export(
        order_lines=lines * 2,
        shoppers=[
            make_shopper(1, None, 1),
            make_shopper(1, "Bo", 1),
            make_shopper(1, "Ann", 2),
        ],
        stores=[(1, 2, 1), (1, 1, 2), (2, 9, 1)],
        products=[make_product(1, "Bun", aisle=2, department=2)],
        lookups=LOOKUPS,
    )
    attributes = ("Ann", "South", "North", None, "Bun", "Bakery", "Buns")
    expected = [(*lines[0], *attributes), (*lines[1], *[None] * 7)]
    assert as_multiset(wide.orders_wide(spark, source)) == as_multiset(expected)


def test_late_orders_measure_delay_in_calendar_days(spark, export):
    recorded_times = [
        may_datetime(1, 23),
        may_datetime(2, 0),
        may_datetime(3),
        may_datetime(8),
        may_datetime(9),
        None,
    ]
    lines = [
        make_order_line(at=may_datetime(1, 22), recorded=ts) for ts in recorded_times
    ]
    source = export(
        order_lines=[
            *lines,
            *lines,
            make_order_line(at=may_datetime(5), recorded=may_datetime(3)),
            make_order_line(at=None),
        ]
    )
    assert as_multiset(sales.late_orders_by_day(spark, source)) == as_multiset(
        [(MAY, 6, 1, 1, 2, 1, 1, 8), (date(2021, 5, 5), 1, 1, 0, 0, 0, 0, -2)]
    )


def test_top_products_counts_each_line_once_per_store_area(spark, export):
    lines = [make_order_line(product=n) for n in range(1, 13)]
    lines += [
        make_order_line(product=12, store=2, quantity=4),
        make_order_line(product=1, store=2, quantity=-1),
    ]
    stores = [(1, 1, 1), (1, 1, 2), (1, 1, 3), (2, 1, 3)]
    source = export(
        order_lines=[*lines, make_order_line(store=9)], stores=stores, lookups=LOOKUPS
    )
    north = [("North", 1, 12, 5), *(("North", n, n, 1) for n in range(2, 11))]
    south = [("South", n, n, 1) for n in range(1, 11)]
    assert as_multiset(sales.top_products_per_area(spark, source)) == as_multiset(
        north + south
    )


def test_cohort_weeks_start_on_monday(spark, export):
    visits = [(1, 2), (1, 3), (1, 9), (2, 1), (2, 17), (3, 3), (None, 3)]
    source = export(
        order_lines=[
            make_order_line(client=client, at=may_datetime(day))
            for client, day in visits
        ]
    )
    week1, week2 = date(2021, 4, 26), date(2021, 5, 3)
    assert as_multiset(clients.client_cohorts(spark, source)) == as_multiset(
        [
            (week1, 0, 2, 2, 1),
            (week1, 1, 1, 2, 0.5),
            (week1, 3, 1, 2, 0.5),
            (week2, 0, 1, 1, 1),
        ]
    )


def test_weekly_outage_change_uses_previous_calendar_week(spark, export):
    store1_records = [
        (1, "2021-05-03"),
        (1, "2021-05-03"),
        (2, "2021-05-09"),
        (9, "2021-05-03"),
    ]
    store2_records = [
        (1, "2021-05-03"),
        (1, "2021-05-10"),
        (1, "2021-05-24"),
        (1, "10.05.2021"),
    ]
    feed = [make_response(1, *store1_records), make_response(2, *store2_records)]
    products = [make_product(1), make_product(2)]
    source = export(stock_feed=feed, products=products, lookups=LOOKUPS)
    assert as_multiset(outages.department_weekly_outages(spark, source)) == as_multiset(
        [
            ("Drinks", date(2021, 5, 3), 3, 2, 2, 3),
            ("Drinks", date(2021, 5, 10), 1, 1, 1, -2),
            ("Drinks", date(2021, 5, 24), 1, 1, 1, 1),
            (None, date(2021, 5, 3), 1, 1, 1, 1),
        ]
    )


def test_substitute_orders_match_on_store_and_date(spark, export):
    offers = [(1, "2021-05-03", 7), (1, "2021-05-04", 7), (2, "2021-05-03", 7)] * 2
    matching_lines = [
        make_order_line(1, 7, quantity=2),
        make_order_line(2, 7, quantity=3),
    ] * 2
    excluded_lines = [
        make_order_line(3, 7, store=2, at=may_datetime(4)),
        make_order_line(4, 7, quantity=-1, at=may_datetime(4)),
    ]
    feed = [make_response(1, *offers, (3, "2021-05-03", 8), (4, "2021-05-03"))]
    source = export(stock_feed=feed, order_lines=matching_lines + excluded_lines)
    assert as_multiset(outages.outage_substitute_orders(spark, source)) == as_multiset(
        [(1, 7, 2, 1, 5), (2, 7, 1, 1, 5), (3, 8, 1, 0, 0)]
    )


def test_rental_counts_once_per_category_name_and_actor(spark, export):
    source = export(
        rental=[
            (n, inventory_id, None, None, None)
            for n, inventory_id in enumerate([1, 1, 2, None])
        ],
        inventory=[(1, 10), (2, 20)],
        film_category=[(10, 1), (10, 3), (20, 1), (20, 2)],
        film_actor=[(2, 10), (2, 10), (1, 10), (3, 20), (2, 20), (99, 10)],
        actor=[(1, "Ann", "Lee"), (2, "Bo", None), (3, "Ann", "Lee")],
        lookups=LOOKUPS,
    )
    assert as_multiset(actors.top_actors_per_category(spark, source)) == as_multiset(
        [
            ("Drama", 1, 2, None, 3),
            ("Drama", 2, 1, "Ann Lee", 2),
            ("Drama", 3, 3, "Ann Lee", 1),
        ]
        + [("Comedy", 1, 2, None, 1), ("Comedy", 2, 3, "Ann Lee", 1)]
    )


def test_payment_is_split_across_distinct_category_names(spark, export):
    payments = [
        (1, 5, may_datetime(1)),
        (1, -2, may_datetime(31)),
        (1, None, may_datetime(1)),
        (9, 4, may_datetime(1)),
        (1, 1, None),
    ]
    source = export(
        payment=[
            (n, rental_id, amount and Decimal(amount), ts)
            for n, (rental_id, amount, ts) in enumerate(payments)
        ],
        rental=[(1, 1, None, None, None)],
        inventory=[(1, 10)],
        film_category=[(10, 1), (10, 2), (10, 3), (10, 9)],
        lookups=LOOKUPS,
    )
    assert as_multiset(
        categories.category_monthly_revenue_split(spark, source)
    ) == as_multiset(
        [(MAY, "Drama", 2, 1.5), (MAY, "Comedy", 2, 1.5), (MAY, None, 1, 4)]
        + [(None, "Drama", 1, 0.5), (None, "Comedy", 1, 0.5)]
    )


def test_idle_films_reports_unstocked_films_and_unrented_copies(spark, export):
    source = export(
        inventory=[(1, 10), (2, 20), (3, 20), (4, 30), (5, None)],
        rental=[
            (n, inventory_id, None, None, None)
            for n, inventory_id in enumerate([1, 2, 2, None, 99])
        ],
        film_actor=[(1, 40), (1, 40)],
        film_category=[(50, 1), (10, 1)],
    )
    assert as_multiset(stock.idle_films(spark, source)) == as_multiset(
        [(20, 2, 1, "some_idle"), (30, 1, 1, "never_rented")]
        + [(40, 0, 0, "not_stocked"), (50, 0, 0, "not_stocked")]
    )


def test_back_to_back_rentals_do_not_overlap(spark, export):
    intervals = [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, None),
        (2, 4, 5),
        (2, 6, 7),
        (3, 1, 2),
        (3, 1, 3),
    ]
    intervals += [(4, 1, 9), (4, 5, 2)]
    rental = [
        (n, inventory_id, 1, may_datetime(start), end and may_datetime(end))
        for n, (inventory_id, start, end) in enumerate(intervals)
    ]
    report = stock.overlapping_loans(spark, export(rental=rental))
    assert as_multiset(report) == as_multiset(
        [(2, 3, 2, may_datetime(4)), (3, 2, 1, may_datetime(1))]
    )


def test_dimension_rejects_lists_each_failed_lookup(spark, export):
    source = export(
        shoppers=[
            make_shopper(1, "Ann", 9),
            make_shopper(1, "Ann", 9),
            make_shopper(1, "Bo", 9),
            make_shopper(2),
        ],
        stores=[(None, None, 9), (1, 2, 1)],
        products=[make_product(1, department=3)],
        lookups=LOOKUPS,
    )
    assert as_multiset(keys.dimension_rejects(spark, source)) == as_multiset(
        [
            ("dim_clients", 1, "location_areas", 9, 2),
            ("dim_stores", None, "store_types", None, 1),
            ("dim_stores", None, "location_areas", 9, 1),
            ("dim_products", 1, "departments", 3, 1),
        ]
    )


def test_dangling_fact_keys_are_classified_by_cause(spark, export):
    source = export(
        order_lines=[
            make_order_line(),
            make_order_line(1, client=None),
            make_order_line(2, client=None),
            make_order_line(product=7, store=2),
        ],
        shoppers=[make_shopper(1), make_shopper(1, area=9), make_shopper(None)],
        stores=[(1, 2, 1), (2, 1, 9), (2, 9, 1)],
        products=[make_product(1)],
        lookups=LOOKUPS,
    )
    assert as_multiset(keys.dangling_fact_keys(spark, source)) == as_multiset(
        [
            ("dim_clients", None, "null_key", 2),
            ("dim_stores", 2, "dropped_by_join", 1),
            ("dim_products", 7, "not_in_source", 1),
        ]
    )


def test_null_and_empty_string_conflict_but_exact_duplicates_do_not(spark, export):
    source = export(
        shoppers=[
            make_shopper(1, None),
            make_shopper(1, ""),
            make_shopper(2),
            make_shopper(2),
        ],
        stores=[(1, 1, 1), (1, 2, 1), (1, 2, None), (None, 1, 1), (None, 2, 2)],
    )
    assert as_multiset(keys.conflicting_keys(spark, source)) == as_multiset(
        [
            ("shoppers", 1, 2, "fullname"),
            ("stores", 1, 3, "location_area_id,store_type_id"),
        ]
    )


def test_source_profile_counts_blanks_and_code_points(spark, export):
    names = ["Ann", "Ann", "", "  ", "\t", "\U0001f33f" * 4, None]
    report = profile.source_profile(
        spark, export(shoppers=[make_shopper(1, name) for name in names])
    )
    column_stats = {
        row[1]: row[2:] for row in report.where("table_name = 'shoppers'").collect()
    }
    assert column_stats["fullname"] == (7, 1, 1, 5, 2, 4)
    assert column_stats["email"] == (7, 1, 7, 0, 0, None)
    assert column_stats["id"] == (7, 1, 0, 1, None, None)


def test_snapshot_diff_reports_updates_as_remove_and_add_and_ignores_no_ops(
    spark, export
):
    march = datetime(2021, 3, 31, 23)
    versions = [
        (1, "Ann", None),
        (1, "ann", may_datetime(8)),
        (2, "Bo", march),
        (2, "Bo", may_datetime(1)),
    ]
    versions += [(3, "Cy", may_datetime(1)), (4, "Di", may_datetime(9))]
    source = export(
        shoppers=[make_shopper(client, name, saved=ts) for client, name, ts in versions]
    )
    report = clients_snapshot_diff(spark, source).select(
        "id", "change_type", "fullname"
    )
    assert as_multiset(report) == as_multiset(
        [(1, "removed", "Ann"), (1, "added", "ann"), (3, "added", "Cy")]
    )


def test_dim_stores_requires_both_lookups_but_allows_null_label_and_id(spark, export):
    stores = [
        (2, 2, 2),
        (1, 1, 1),
        (1, 1, 1),
        (1, 1, 3),
        (None, 1, 2),
        (3, 9, 1),
        (4, 1, None),
    ]
    rows = gold_tables.dim_stores(
        spark, export(stores=stores, lookups=LOOKUPS)
    ).collect()
    assert rows == [
        (None, "South", "Kiosk"),
        *[(1, "North", "Kiosk")] * 2,
        (2, "South", None),
    ]


def test_dim_products_has_one_row_per_version_and_label(spark, export):
    versions = [make_product(1, "Tea", price=price) for price in (2, 2, 3)]
    other_products = [
        make_product(2, None, aisle=2, department=2),
        make_product(3, aisle=None),
    ]
    result = gold_tables.dim_products(
        spark, export(products=other_products + versions, lookups=LOOKUPS)
    )
    assert as_multiset(result) == as_multiset(
        [*[(1, "Tea", "Drinks", "Tea")] * 2, (2, None, "Bakery", "Buns")]
        + [(2, None, "Bakery", "Rolls")]
    )
