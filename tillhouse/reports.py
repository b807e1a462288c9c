"""Registry of the reports, audits and models available from the CLI, keyed by name.

Each takes a SparkSession and a source and returns a DataFrame.
"""

from __future__ import annotations

from tillhouse.films import actors, categories, network, payments, stock
from tillhouse.incremental.clients import clients_snapshot_diff
from tillhouse.models import (
    communities,
    demand,
    departments,
    recommendations,
    risks,
    segments,
)
from tillhouse.quality import (
    csv_types,
    feed_audit,
    gate,
    keys,
    order_audit,
    profile,
    reconciliation,
)
from tillhouse.retail import (
    baskets,
    clients,
    estimates,
    identity,
    outages,
    products,
    sales,
    wide,
)

REPORTS = {
    report.__name__: report
    for report in (
        categories.films_per_category,
        categories.top_category_by_payment_count,
        categories.top_category_by_revenue,
        categories.category_monthly_revenue_split,
        actors.top_actors_by_rentals,
        actors.actor_rental_ranking,
        actors.top_actors_per_category,
        stock.idle_films,
        stock.film_peak_demand,
        stock.overlapping_loans,
        payments.rental_payment_reconciliation,
        network.actor_separation,
        network.actor_influence,
        network.approx_similar_films,
        sales.late_orders_by_day,
        sales.revenue_cube,
        sales.top_products_per_area,
        sales.store_daily_revenue,
        wide.orders_wide,
        products.orders_at_list_price,
        products.product_revenue_classes,
        baskets.basket_pairs,
        baskets.frequent_baskets,
        clients.client_cohorts,
        clients.client_order_history,
        identity.client_identity_groups,
        clients_snapshot_diff,
        outages.outage_spells,
        outages.department_weekly_outages,
        outages.outage_lost_units,
        outages.outage_substitute_orders,
        estimates.approx_clients_per_product,
        estimates.approx_rolling_active_clients,
        estimates.approx_order_value_quantiles,
        estimates.approx_heavy_keys,
        gate.validation_gate,
        gate.orders_quarantine,
        feed_audit.empty_extract_guard,
        feed_audit.feed_reliability,
        feed_audit.feed_schema_drift,
        order_audit.order_corrections,
        order_audit.store_volume_anomalies,
        reconciliation.load_reconciliation,
        keys.dimension_rejects,
        keys.dangling_fact_keys,
        keys.conflicting_keys,
        profile.source_profile,
        csv_types.csv_type_inference,
        communities.product_communities,
        recommendations.product_recommendations,
        demand.store_demand_forecast,
        risks.outage_risk,
        risks.client_lapse_risk,
        segments.client_segments,
        departments.department_suggestions,
    )
}
