"""Data that scales with the number of clients or purchases is never collected to the driver."""

from __future__ import annotations

from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.support import settings, stage_figures
from tillhouse.models.recommendations import recommend_products
from tillhouse.runtime.scratch import materialize


def test_full_candidate_set_is_not_collected_to_driver(spark):
    client_id = col("id") % 20_000
    product_id = pmod(xxhash64("id"), lit(20_000))
    purchases_df = spark.range(200_000).select(
        client_id.alias("client_id"), product_id.alias("product_id")
    )
    recommendations_df = recommend_products(
        materialize(purchases_df.distinct()), count=10, tastes=1
    )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}),
        stage_figures(spark, "resultSize") as result_sizes,
    ):
        assert recommendations_df.count() == 200_000
    assert sum(result_sizes) < 500_000
