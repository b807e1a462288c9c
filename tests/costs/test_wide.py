"""The lines of an order stay in the same partition during denormalization."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from tests.costs.orders import order_lines
from tests.support import as_multiset
from tillhouse.operators import repeats
from tillhouse.retail.wide import denormalize_orders
from tillhouse.sources.tables import read_order_facts


def test_deduplication_keeps_order_lines_colocated(
    spark, export, many_partitions, monkeypatch
):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 1_000)
    lines = order_lines(500)
    source = export(order_lines=lines * 2)
    facts = read_order_facts(spark, source, by_order=True)
    assert len(as_multiset(facts.select("order_id", spark_partition_id()))) == 500
    assert as_multiset(denormalize_orders(spark, source)) == as_multiset(
        (*line, *[None] * 7) for line in lines
    )
