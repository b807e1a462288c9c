"""Test retail report edge cases against hand-computed results. Email addresses are fictitious."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import as_multiset
from tillhouse.quality.order_audit import order_corrections, store_volume_anomalies
from tillhouse.retail import clients, identity, outages, products, sales


def may_datetime(day: int) -> datetime:
    return datetime(2021, 5, day, 12)


def make_order_line(
    order=1, product=1, quantity=1, price=1, at=may_datetime(1), recorded=None
):
    return order, product, 1, 1, quantity, Decimal(price), at, recorded


def make_stock_response(*days: int):
    body = json.dumps([{"product_id": 1, "date": f"2021-05-{day:02d}"} for day in days])
    return 1, 1, date(2021, 5, 9), may_datetime(9), 200, body


def test_rolling_7d_revenue_uses_calendar_days_not_rows(spark, export):
    source = export(
        order_lines=[
            make_order_line(price=10**n, at=may_datetime(day))
            for n, day in enumerate((1, 7, 8))
        ]
    )
    report_df = sales.store_daily_revenue(spark, source).select(
        "revenue_7d", "revenue_to_date"
    )
    assert as_multiset(report_df) == as_multiset([(1, 1), (11, 11), (110, 111)])


def test_class_b_starts_after_exactly_80_percent_of_cumulative_revenue(spark, export):
    revenues = {1: 80, 2: 15, 3: 5, 4: -7}
    source = export(
        order_lines=[
            make_order_line(product=p, price=amount) for p, amount in revenues.items()
        ]
    )
    report_df = products.product_revenue_classes(spark, source).select(
        "product_id", "revenue_class"
    )
    assert dict(report_df.collect()) == {1: "A", 2: "B", 3: "C"}


def test_list_price_effective_timestamp_is_inclusive(spark, export):
    prices = [(5, may_datetime(2)), (6, may_datetime(2)), (9, may_datetime(4))]
    source = export(
        order_lines=[
            make_order_line(price=4, at=may_datetime(day)) for day in (1, 2, 3)
        ],
        products=[
            (1, None, None, None, Decimal(price), None, valid_from)
            for price, valid_from in prices
        ],
    )
    assert products.orders_at_list_price(spark, source).collect() == [
        (1, 2, 1, 12, 8, 4)
    ]


def test_repeat_purchases_use_order_sequence_not_line_timestamp(spark, export):
    lines = [
        make_order_line(1, 7, at=may_datetime(1)),
        make_order_line(1, 8, at=may_datetime(9)),
        make_order_line(2, 8, at=may_datetime(4)),
    ]
    report_df = clients.client_order_history(spark, export(order_lines=lines))
    assert as_multiset(report_df.drop("client_id", "ordered_at")) == as_multiset(
        [(1, 1, None, 2, 0), (2, 2, 3, 1, 1)]
    )


def test_identities_link_transitively_by_email_and_code_ignoring_blanks(spark, export):
    identifiers = [
        (" A@x.example", None),
        ("a@X.example", "007"),
        (" ", "007 "),
        (" ", "7"),
        ("7", ""),
    ]
    source = export(
        shoppers=[(n, None, None, *pair, None) for n, pair in enumerate(identifiers, 1)]
    )
    groups_df = identity.client_identity_groups(spark, source)
    assert as_multiset(groups_df) == as_multiset(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    )


def test_gap_in_reported_dates_ends_outage_spell(spark, export):
    spells = outages.outage_spells(
        spark, export(stock_feed=[make_stock_response(1, 2, 2, 4)])
    ).collect()
    assert sorted((row.first_date.day, row.day_count) for row in spells) == [
        (1, 2),
        (4, 1),
    ]


def test_lost_units_estimate_requires_in_stock_baseline_days(spark, export):
    lines = [
        make_order_line(quantity=6, at=may_datetime(3)),
        make_order_line(quantity=1, at=may_datetime(1)),
    ]
    source = export(stock_feed=[make_stock_response(1, 2)], order_lines=lines)
    lost_units = [
        outages.outage_lost_units(spark, source, date(2021, 5, 1), end_date)
        .first()
        .lost_units
        for end_date in (date(2021, 5, 4), date(2021, 5, 2))
    ]
    assert lost_units == [5.0, None]


def test_only_superseded_rows_count_as_overstated(spark, export):
    lines = [
        make_order_line(quantity=5, price=2, recorded=may_datetime(1)),
        make_order_line(quantity=3, recorded=may_datetime(2)),
        make_order_line(2),
    ]
    report_df = order_corrections(spark, export(order_lines=lines * 2))
    assert report_df.collect() == [(date(2021, 5, 1), 1, 1, 5, 10)]


def test_date_correction_reports_overstatement_on_original_date(spark, export):
    lines = [
        make_order_line(quantity=5, at=may_datetime(1), recorded=may_datetime(1)),
        make_order_line(at=may_datetime(3), recorded=may_datetime(4)),
    ]
    report_df = order_corrections(spark, export(order_lines=lines))
    assert report_df.collect() == [(date(2021, 5, 1), 1, 1, 5, 5)]


def test_detects_missing_high_and_low_volume_for_any_date_and_store(spark, export):
    days = [datetime(2022, 5, 2) + timedelta(weeks=week) for week in range(5)]
    volumes = {
        1: [9, 0, 9, 9, 9],
        2: [3, 3, 3, 3, 30],
        3: [9, 50, 50, 50, 50],
        4: [1, 0, 2, 4, 1],
    }
    lines = [
        (order, 1, 1, store, 1, None, day, None)
        for store, counts in volumes.items()
        for day, count in zip(days, counts)
        for order in range(count)
    ]
    report_df = store_volume_anomalies(spark, export(order_lines=lines))
    assert as_multiset(
        report_df.select("store_id", "order_date", "finding", "usual_orders")
    ) == as_multiset(
        [(1, days[1].date(), "missing", 9), (2, days[4].date(), "high", 3)]
        + [(3, days[0].date(), "low", 50)]
    )


def test_flags_duplicate_daily_upload_but_not_single_duplicate_row(spark, export):
    def make_batch(day: int, order_count: int, recorded: int):
        return [
            make_order_line(
                order, at=may_datetime(day), recorded=may_datetime(recorded)
            )
            for order in range(order_count)
        ]

    lines = (
        make_batch(1, 4, 1) * 2
        + make_batch(2, 4, 2)
        + make_batch(2, 4, 5)
        + make_batch(3, 1, 3) * 2
    )
    report_df = store_volume_anomalies(spark, export(order_lines=lines))
    assert as_multiset(
        report_df.select("order_date", "finding", "raw_lines", "line_count")
    ) == as_multiset((may_datetime(day).date(), "doubled", 8, 4) for day in (1, 2))
