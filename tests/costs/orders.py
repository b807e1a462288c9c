"""Synthetic order lines, in volumes large enough to outweigh a job's fixed overhead."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal


def order_lines(num_orders: int, lines_per_order: int = 8) -> list[tuple]:
    rng, lines = random.Random(1), []
    for order_id in range(num_orders):
        ordered_at = datetime(2021, 1, 4) + timedelta(seconds=rng.randrange(10**7))
        recorded_at = ordered_at + timedelta(microseconds=rng.randrange(10**8))
        client_id = rng.randrange(10**6)
        store_id = rng.randrange(10**4)
        for product_id in rng.sample(range(200), lines_per_order):
            lines.append(
                (
                    order_id,
                    product_id,
                    client_id,
                    store_id,
                    1,
                    Decimal("1.50"),
                    ordered_at,
                    recorded_at,
                )
            )
    return lines
