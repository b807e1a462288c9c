"""Small synthetic tables with frequent nulls, duplicates, ties, orphaned rows and skewed keys.

All names, addresses and malformed documents are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TEXTS = [
    "Ann Lee",
    "ann lee",
    " Ann Lee ",
    "",
    "  ",
    "NULL",
    "\\N",
    'say "hi", twice',
    "two\r\nlines",
    "back\\",
    "café",
    "café",
    "～",
    "\U0001f33f",
]

TIMES = [
    datetime(2020, 6, 1),
    datetime(2021, 1, 3, 23, 59, 59, 999999),
    datetime(2021, 1, 4),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 31, 23, 59, 59, 999999),
    datetime(2021, 4, 1),
    datetime(2021, 5, 1, 9, 0, 0, 1),
    datetime(2021, 5, 6, 12),
    datetime(2021, 5, 7, 12),
    datetime(2021, 5, 8),
    datetime(2021, 5, 8, 23, 59, 59),
    datetime(2021, 5, 9, 8),
    datetime(2021, 5, 10),
]

AMOUNTS = [
    Decimal(text) for text in ("-1.50", "0.00", "0.99", "0.99", "2.10", "1999.99")
]

INVALID_RESPONSE_BODIES = [
    None,
    "",
    " \n",
    "[]",
    "{}",
    "null",
    "7",
    "[{}, null, [{}]]",
    "<html>Please sign in</html>",
    '[{"product_id": 1, "date": "2021-05-08"}, {"prod',
    '[{"product_id": 1, "date": "2021-05-08"}] and more',
    '{"product_id": 1}, {"product_id": 2}',
    "{'product_id': 1}",
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def skewed_key(max_id: int):
        """Return a nullable ID up to `max_id`, with about a third of rows on hot key 1."""
        return 1 if rng.random() < 1 / 3 else choice_or_null(range(1, max_id + 1))

    def make_rows_with_duplicates(count: int, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def make_stock_record(day: date) -> dict:
        dates = [str(day)] * 8 + [
            f"{day:%d.%m.%Y}",
            f"{day:%Y-%d-%m}",
            f"{day}\n",
            "2021-02-30",
            5,
        ]
        fields = {
            "date": choice_or_null(dates),
            "product_id": choice_or_null(
                [1, 1, 2, 3, 4, 5, 99, "n/a", "2", 2.5, True, [1]]
            ),
            "reason": choice_or_null([*TEXTS, 3, {"code": 3}]),
            "substitute_id": choice_or_null([1, 2, 3, "1"]),
            "Extra": 1,
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def make_response(response_id: int) -> tuple:
        day = date(2021, 5, 9) - timedelta(days=rng.choice([0, 1, 1, 2, 3, 8, 39, 56]))
        records = [
            *make_rows_with_duplicates(5, lambda: make_stock_record(day)),
            *rng.choice([[], [], [{}, 4, "x", None]]),
        ]
        body = rng.choice(
            [json.dumps(records, indent=2)] * 3
            + [json.dumps(records[0]), choice_or_null(INVALID_RESPONSE_BODIES)]
        )
        status = choice_or_null([200] * 8 + [401, 503])
        return response_id, rng.randint(1, 4), day, rng.choice(TIMES), status, body

    lookup_types = [
        "aisles",
        "departments",
        "store_types",
        "location_areas",
        "category",
    ]
    emails = ["a@x.example", " A@X.example ", "É@x.example", "é@x.example", "007", " "]
    distinct_emails = [f"{i}@x.example" for i in range(60)]
    codes = ["007", "7", " 7", "", *map(str, range(100, 180))]
    return {
        "order_lines": make_rows_with_duplicates(
            500,
            lambda: (
                skewed_key(60),
                skewed_key(14),
                skewed_key(12),
                skewed_key(7),
                choice_or_null([-1, 0, 1, 2, 5]),
                choice_or_null(AMOUNTS),
                choice_or_null(TIMES),
                choice_or_null(TIMES),
            ),
        )
        + [(None,) * 8] * 2,
        "stock_feed": [make_response(response_id) for response_id in range(90)],
        "shoppers": make_rows_with_duplicates(
            50,
            lambda: (
                skewed_key(30),
                choice_or_null(TEXTS),
                skewed_key(6),
                choice_or_null(emails * 3 + distinct_emails),
                choice_or_null(codes),
                choice_or_null(TIMES),
            ),
        )
        + [(None,) * 6],
        "products": make_rows_with_duplicates(
            60,
            lambda: (
                skewed_key(12),
                choice_or_null(TEXTS[:4]),
                skewed_key(5),
                skewed_key(5),
                choice_or_null(AMOUNTS),
                choice_or_null(TEXTS),
                choice_or_null(TIMES),
            ),
        ),
        "stores": make_rows_with_duplicates(
            14, lambda: (skewed_key(6), skewed_key(5), skewed_key(5))
        ),
        "lookups": [
            row
            for lookup_type in lookup_types
            for row in make_rows_with_duplicates(
                7, lambda: (skewed_key(4), lookup_type, choice_or_null(TEXTS))
            )
        ],
        "actor": [
            (actor_id, choice_or_null(TEXTS[:4]), choice_or_null(TEXTS[-4:]))
            for actor_id in range(1, 25)
        ],
        "film_actor": make_rows_with_duplicates(
            45, lambda: (skewed_key(27), skewed_key(30))
        ),
        "film_category": make_rows_with_duplicates(
            25, lambda: (skewed_key(14), skewed_key(5))
        ),
        "inventory": [(inventory_id, skewed_key(12)) for inventory_id in range(1, 41)],
        "rental": [
            (
                rental_id,
                skewed_key(36),
                skewed_key(9),
                choice_or_null(TIMES),
                choice_or_null(TIMES),
            )
            for rental_id in range(1, 201)
        ],
        "payment": [
            (
                payment_id,
                skewed_key(210),
                choice_or_null(AMOUNTS),
                choice_or_null(TIMES),
            )
            for payment_id in range(300)
        ],
    }
