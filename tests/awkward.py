"""A small synthetic dataset covering the edge cases allowed in the raw tables.

Keys are skewed: one person, product, seller and state each account for about a third of the rows. The data
also has ties, nulls in every nullable column and orphaned foreign keys. Review texts are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

CITIES = [
    "São Paulo",
    "sao paulo",
    " SÃO PAULO ",
    "São Paulo do Sul",
    "Évora",
    "zeta",
    "",
    None,
]
STATES = ["SP", "SP", "SP", "RJ", "MG", "sp", "missing", None]
CATEGORIES = ["casa", "casa", "Casa", "água", "livros", "～", "\U0001f600", None]
MEASUREMENTS = [0.0, 1.5, 20.0, 20.0, 300.0, 1250.0, float("nan"), float("inf"), None]
AMOUNTS = [
    "0",
    "0.01",
    "19.90",
    "19.90",
    "50",
    "99.99",
    "100",
    "299.99",
    "300",
    "1000",
    "-5.25",
    None,
]
STATUSES = ["delivered"] * 6 + ["shipped", "shipped", "canceled", "Delivered", None]
METHODS = [
    "credit_card",
    "credit_card",
    "voucher",
    "boleto",
    "debit_card",
    "not_defined",
    None,
]
PHRASES = {
    1: ["Não é PÉSSIMO, é pior", "quebrado", "nunca mais", "atrasou 10x"],
    3: ["razoável", "mais ou menos", "ok", "generalizations"],
    5: ["ótimo produto", "adorei \U0001f44d", "chegou rápido", "relational caresses"],
}
EDGE_CASE_MESSAGES = [None, None, None, "", " \t", "?!", 'a "b"\\\r\nc', "bom " * 3000]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_key(prefix: str, num_keys: int) -> str:
        """Sample one of ``num_keys`` keys, picking the first a third of the time and occasionally an orphaned key."""
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(num_keys + 2)}"

    def sample_timestamp(
        start: datetime, min_days: int, max_days: int
    ) -> datetime | None:
        return (
            None
            if rng.random() < 0.12
            else start
            + timedelta(seconds=rng.randint(min_days * 86400, max_days * 86400))
        )

    def truncate_to_day(timestamp: datetime | None) -> datetime | None:
        return timestamp and timestamp.replace(
            hour=0, minute=0, second=0, microsecond=0
        )

    boundary_times = [
        datetime(2018, 1, 1),
        datetime(2018, 12, 1),
        datetime(2018, 12, 31, 23, 59, 59),
        datetime(2019, 1, 1),
    ]
    boundary_times += [
        datetime(2018, 6, 6, 23, 59, 59),
        datetime(2018, 6, 7),
        datetime(2018, 9, 4, 23),
        datetime(2018, 9, 5),
    ]
    boundary_times += [
        datetime(2017, 11, 24, 10, minute, 0, 250) for minute in (0, 1, 2)
    ]
    timestamps = boundary_times + [
        datetime(2017, 1, 1) + timedelta(minutes=rng.randrange(900_000))
        for _ in range(60)
    ]

    orders = []
    for order_index in range(300):
        purchased_at = rng.choice(timestamps)
        dates = (
            sample_timestamp(purchased_at, 0, 1),
            sample_timestamp(purchased_at, -1, 5),
            sample_timestamp(purchased_at, 2, 25),
            truncate_to_day(sample_timestamp(purchased_at, 8, 20)),
        )
        orders.append(
            (
                f"o{order_index}",
                sample_key("c", 90),
                rng.choice(STATUSES),
                purchased_at,
                *dates,
            )
        )

    items = []
    for order_index in range(305):
        item_fields = None
        for order_item_id in range(
            1, 1 + (60 if order_index == 1 else rng.choice([0, 1, 1, 2, 3, 5]))
        ):
            if item_fields is None or rng.random() < (
                0.05 if order_index == 1 else 0.6
            ):
                item_fields = (
                    sample_key("p", 30),
                    sample_key("s", 8),
                    rng.choice(AMOUNTS),
                    rng.choice(AMOUNTS),
                )
            items.append((f"o{order_index}", order_item_id, *item_fields))

    reviews = {}
    for _ in range(420):
        score = rng.choice([1, 2, 3, 4, 5, 5, None])
        phrases = PHRASES[
            (
                {1: 1, 2: 1, 4: 5, 5: 5}.get(score, 3)
                if rng.random() < 0.8
                else rng.choice([1, 3, 5])
            )
        ]
        message = (
            rng.choice(EDGE_CASE_MESSAGES)
            if rng.random() < 0.3
            else ", o ".join(rng.choices(phrases, k=2))
        )
        created_at = truncate_to_day(sample_timestamp(rng.choice(timestamps), 0, 3))
        review = (
            f"r{rng.randrange(330)}",
            sample_key("o", 300),
            score,
            rng.choice([None, None, "", *phrases]),
            message,
            created_at,
        )
        reviews[review[:2]] = review

    return {
        "shop_customers": [
            (
                f"c{n}",
                sample_key("u", 45),
                rng.choice([1000, 1000, 99990, None]),
                rng.choice(CITIES),
                rng.choice(STATES),
            )
            for n in range(90)
        ],
        "shop_orders": orders,
        "order_items": items,
        "order_payments": [
            (
                sample_key("o", 300),
                rng.choice(METHODS),
                rng.choice([0, 1, 1, 6, None]),
                rng.choice(AMOUNTS),
            )
            for _ in range(420)
        ],
        "order_reviews": [
            *reviews.values(),
            *rng.choices(list(reviews.values())[:12], k=90),
        ],
        "shop_products": [
            (
                f"p{n}",
                rng.choice(CATEGORIES),
                *rng.choices(MEASUREMENTS, k=4),
                rng.choice([1, 2, None]),
            )
            for n in (*range(30), *range(40, 46))
        ],
        "shop_sellers": [
            (f"s{n}", rng.choice([1000, 5000, 70000, None]), rng.choice(STATES))
            for n in range(8)
        ],
        "category_names": [("casa", "home"), ("livros", "books")],
        "stop_words": [("o",), ("é",), ("e",), ("MAIS",), ("ou",), ("d'água",)],
    }
