"""Evaluate models on holdout data and check that it does not leak into their predictions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from tests.odd_rows import make_edge_case_tables
from tests.support import as_multiset, sql_rows
from tillhouse.models.communities import product_communities
from tillhouse.models.demand import store_demand_forecast
from tillhouse.models.departments import department_suggestions
from tillhouse.models.evaluation import MetricsStore
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.risks import client_lapse_risk, outage_risk
from tillhouse.models.segments import client_segments
from tillhouse.sources.feed import FEED_RECORDS_SQL

TABLES = make_edge_case_tables(seed=1)


def run(model, spark, source, root):
    rows = model(spark, source, root=root).collect()
    return rows, MetricsStore(spark, root, model.__name__).latest()


def lines_before(cutoff: datetime) -> list[tuple]:
    return [line for line in TABLES["order_lines"] if line[6] and line[6] < cutoff]


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float((np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2)


def purchases(data_dir, comparison_op):
    sql = f"""
        SELECT DISTINCT client_id, product_id FROM order_lines
        WHERE client_id + product_id IS NOT NULL AND ordered_at {comparison_op} '2021-04-12'"""
    return set(sql_rows(data_dir, sql))


def assert_valid_recommendations(rows, train_pairs):
    catalog = {product for _, product in train_pairs}
    rows_by_client = defaultdict(list)
    for row in sorted(rows):
        rows_by_client[row.client_id].append(row)
    for client, purchased_count in Counter(client for client, _ in train_pairs).items():
        client_rows = rows_by_client.pop(client, [])
        assert [row.place for row in client_rows] == [
            *range(1, min(10, len(catalog) - purchased_count) + 1)
        ]
        assert client_rows == sorted(client_rows, key=lambda row: -row.score)
        assert len({row.product_id for row in client_rows} & catalog) == len(
            client_rows
        )
    assert not rows_by_client
    assert not {(row.client_id, row.product_id) for row in rows} & train_pairs


def test_recommendations_outperform_popularity_baseline(spark, larger_samples, root):
    rows, metrics = run(product_recommendations, spark, larger_samples, root)
    train_pairs = purchases(larger_samples, "<")
    holdout_pairs = purchases(larger_samples, ">=")
    assert_valid_recommendations(rows, train_pairs)
    buyer_counts = Counter(product for _, product in train_pairs)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        pair
        for client in {client for client, _ in train_pairs}
        for pair in [
            (client, p) for p in best_sellers if (client, p) not in train_pairs
        ][:10]
    }
    hits = len({(row.client_id, row.product_id) for row in rows} & holdout_pairs)
    assert metrics == {"hits": hits, "baseline_hits": len(baseline & holdout_pairs)}
    assert hits > 1.2 * metrics["baseline_hits"]


def test_recommendations_ignore_holdout_data_and_fill_top_k_when_possible(
    spark, odd, export
):
    rows = product_recommendations(spark, odd).collect()
    assert_valid_recommendations(rows, purchases(odd, "<"))
    train_source = export(order_lines=lines_before(datetime(2021, 4, 12)))
    assert as_multiset(product_recommendations(spark, train_source)) == as_multiset(
        rows
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, larger_samples, root):
    rows, metrics = run(store_demand_forecast, spark, larger_samples, root)
    daily_units_sql = """
        SELECT store_id, ordered_at::DATE - DATE '2021-04-26', coalesce(sum(quantity), 0)
        FROM (SELECT DISTINCT * FROM order_lines)
        WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL"""
    units = Counter(
        {row[:2]: row[2] for row in sql_rows(larger_samples, daily_units_sql)}
    )
    store_days = [
        (store, day)
        for store in {s for s, day in units if day < 0}
        for day in range(14)
    ]
    actual = [
        (r.store_id, (r.forecast_date - date(2021, 4, 26)).days, r.actual_units)
        for r in rows
    ]
    assert as_multiset(actual) == as_multiset((*key, units[key]) for key in store_days)
    errors = [row.forecast_units - row.actual_units for row in rows]
    baseline_errors = [
        units[store, day % 7 - 7] - units[store, day] for store, day in store_days
    ]
    rmse, baseline_rmse = (
        math.sqrt(np.square(residuals).mean())
        for residuals in (errors, baseline_errors)
    )
    assert metrics == pytest.approx({"rmse": rmse, "baseline_rmse": baseline_rmse})
    assert rmse < 0.9 * baseline_rmse


def test_forecast_ignores_holdout_data_and_is_non_negative(spark, odd, export):
    train_source = export(order_lines=lines_before(datetime(2021, 4, 26)))
    with_holdout, train_only = (
        as_multiset(store_demand_forecast(spark, s).drop("actual_units"))
        for s in (odd, train_source)
    )
    assert with_holdout == train_only
    returns_source = export(
        order_lines=[(1, 1, 1, 1, -5, None, datetime(2021, 4, 20), None)]
    )
    assert {
        row.forecast_units
        for row in store_demand_forecast(spark, returns_source).collect()
    } == {0}


def test_forecast_is_robust_to_single_outlier_order(spark, export):
    daily_units = [(day, 10_000 if day == 20 else 10) for day in range(5, 26)]
    lines = [
        (day, 1, 1, 1, units, None, datetime(2021, 4, day), None)
        for day, units in daily_units
    ]
    rows = store_demand_forecast(spark, export(order_lines=lines)).collect()
    assert all(9 < row.forecast_units < 20 for row in rows)


def test_lapse_risk_separates_lapsed_from_retained_clients(spark, larger_samples, root):
    rows, metrics = run(client_lapse_risk, spark, larger_samples, root)
    labels_sql = """
        SELECT client_id, max(day) FILTER (day < '2021-04-12') AS last_day,
               NOT bool_or(day BETWEEN '2021-04-12' AND '2021-05-09')
        FROM (SELECT client_id, ordered_at::DATE AS day FROM order_lines)
        WHERE client_id IS NOT NULL GROUP BY client_id HAVING last_day IS NOT NULL"""
    assert as_multiset((*row[:2], row.lapsed) for row in rows) == as_multiset(
        sql_rows(larger_samples, labels_sql)
    )
    auc = area_under_roc([row.risk for row in rows], [row.lapsed for row in rows])
    assert metrics["area_under_roc"] == pytest.approx(auc)
    assert auc > 0.7


def test_lapse_risk_ignores_holdout_data(spark, odd, export):
    train_source = export(order_lines=lines_before(datetime(2021, 4, 12)))
    with_holdout, train_only = (
        as_multiset(client_lapse_risk(spark, source).drop("lapsed"))
        for source in (odd, train_source)
    )
    assert with_holdout == train_only and all(
        0 <= risk <= 1 for *_, risk in with_holdout
    )


def test_outage_risk_ranks_next_weeks_outages_first(spark, larger_samples, root):
    rows, metrics = run(outage_risk, spark, larger_samples, root)
    labels_sql = f"""
        WITH {FEED_RECORDS_SQL}
        SELECT store_id, product_id, bool_or(oos_date BETWEEN '2021-05-03' AND '2021-05-09')
        FROM dated_records GROUP BY ALL
        HAVING bool_or(greatest(oos_date, request_date) < '2021-05-03')"""
    assert as_multiset((*row[:2], row.went_out) for row in rows) == as_multiset(
        sql_rows(larger_samples, labels_sql)
    )
    auc = area_under_roc([row.risk for row in rows], [row.went_out for row in rows])
    assert metrics["area_under_roc"] == pytest.approx(auc)
    assert auc > 0.75


def test_outage_risk_ignores_records_reported_after_cutoff(spark, samples, export):
    responses = sql_rows(samples, "FROM stock_feed")
    train_responses = [
        response for response in responses if response[2] < date(2021, 5, 3)
    ]
    body = '{"product_id": 1, "date": "2021-04-28"}'
    late_responses = [
        (-s, s, date(2021, 5, 4), datetime(2021, 5, 4), 200, body) for s in range(1, 6)
    ]
    with_holdout, train_only = (
        as_multiset(outage_risk(spark, export(stock_feed=feed)).drop("went_out"))
        for feed in (responses + late_responses, train_responses)
    )
    assert with_holdout == train_only


@pytest.mark.parametrize("data", ["larger_samples", "odd"])
def test_segments_report_euclidean_distance_to_centroid(spark, request, root, data):
    data_dir = request.getfixturevalue(data)
    rows, _ = run(client_segments, spark, data_dir, root)
    lines_sql = """
        SELECT client_id, department FROM (SELECT DISTINCT * FROM order_lines)
        JOIN (SELECT product_id, min(department_id) AS department FROM products GROUP BY ALL)
        USING (product_id) WHERE client_id + department IS NOT NULL"""
    counts = Counter(sql_rows(data_dir, lines_sql))
    assert sorted(row.client_id for row in rows) == sorted(
        {client for client, _ in counts}
    )
    departments = {department for _, department in counts}
    count_matrix = np.array(
        [[counts[row.client_id, d] for d in departments] for row in rows]
    )
    assert [row.line_count for row in rows] == count_matrix.sum(axis=1).tolist()
    profiles = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segments]
    )
    distances = np.linalg.norm(profiles - centroids, axis=1)
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-7)
    saved_profiles_df = spark.read.parquet(f"{root}/models/client_segments/profiles")
    assert sum(row["mean"] for row in saved_profiles_df.collect()) == pytest.approx(
        len(set(segments))
    )
    if data == "larger_samples":
        assert set(segments) == set(range(6))
        assert (
            np.square(distances).sum()
            < 0.45 * np.square(profiles - profiles.mean(0)).sum()
        )


def test_department_suggestions_exceed_accuracy_threshold(spark, larger_samples, root):
    rows, metrics = run(department_suggestions, spark, larger_samples, root)
    is_correct = [
        row.suggested_id == row.department_id for row in rows if row.department_id
    ]
    assert metrics == {
        "labelled": len(is_correct),
        "accuracy": pytest.approx(np.mean(is_correct)),
    }
    assert metrics["accuracy"] > 0.8


def test_department_suggestion_excludes_products_own_label(spark, export):
    def get_suggestions(catalog):
        products = [
            (n, name, None, label, None, None, None)
            for n, (name, label) in catalog.items()
        ]
        source = export(
            products=products, lookups=[(d, "departments", None) for d in (1, 2, 3)]
        )
        return {
            row[0]: row[1:] for row in department_suggestions(spark, source).collect()
        }

    catalog = {1: ("green tea", 1), 2: ("black TEA", 1), 3: ("soap", 2), 4: ("Tea", 3)}
    catalog |= {5: ("soap bar", 77), 6: ("", None), 7: (None, 1)}
    expected = {1: (1, 1), 2: (1, 1), 3: (2, 1), 4: (3, 1), 5: (None, 2), 6: (None, 1)}
    assert get_suggestions(catalog) == expected
    assert get_suggestions({1: ("tea", 1)}) == {1: (1, None)}


def test_detects_planted_communities(spark, export, root):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(start, start + 15), 4) for start in (100, 200, 300) * 80
    ]
    baskets += [[100, 200], [214, 314], [7]]
    source = export(
        order_lines=[
            (n, item, *[None] * 6)
            for n, basket in enumerate(baskets)
            for item in basket
        ],
        products=[(item, None, 1, *[None] * 4) for item in (8, 101, 102, 201)],
    )
    rows, metrics = run(product_communities, spark, source, root)
    expected = {item: (item // 100 * 100, 15) for basket in baskets for item in basket}
    expected |= {7: (7, 1), 8: (8, 1)}
    assert {
        row.product_id: (row.community_id, row.community_size) for row in rows
    } == expected
    aisle_shares = {row.product_id: row.aisle_share for row in rows if row.aisle_id}
    assert aisle_shares == {8: 0.25, 101: 0.5, 102: 0.5, 201: 0.25}
    assert metrics == {"communities": 3, "modularity": pytest.approx(2 / 3, abs=0.01)}


def test_community_count_is_inferred_from_baskets(spark, export, root):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(start, start + 5), 3) for start in [*range(0, 1000, 10)] * 20
    ]
    lines = [
        (n, item, *[None] * 6) for n, basket in enumerate(baskets) for item in basket
    ]
    rows, metrics = run(product_communities, spark, export(order_lines=lines), root)
    assert all(row.community_id == row.product_id // 10 * 10 for row in rows)
    assert metrics == {"communities": 100, "modularity": pytest.approx(0.99)}


def test_high_cardinality_departments_have_no_feature_collisions(spark, export):
    # One client makes 200 departments the most frequent. Clients 2-5 each buy from one rare department.
    items_by_client = {0: range(200), 1: range(300)} | {
        n: [1000 + 128 * n] for n in range(2, 6)
    }
    source = export(
        order_lines=[
            (1, item, n, *[None] * 5)
            for n, items in items_by_client.items()
            for item in items
        ],
        products=[(item, None, None, item, None, None, None) for item in range(2000)],
    )
    rows = client_segments(spark, source).collect()
    assert len({row.segment for row in rows}) == 6
    assert [row.distance for row in rows] == pytest.approx([0] * 6, abs=1e-7)
