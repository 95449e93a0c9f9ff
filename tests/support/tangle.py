"""Generate a small random retail dataset with a high rate of edge cases for fuzz testing.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common.
"""

import math
from collections.abc import Callable
from datetime import date, timedelta
from random import Random

from tests.support.shops import (
    SourceFolder,
    at,
    make_order_document,
    line,
    money,
    make_order,
    records,
)

# Includes a pair that sorts one way by code point and the other way in UTF-16.
EDGE_CASE_STRINGS = (None, "", " ", "a", "A", "a ", "unknown", "é", "～", "\U0001f600")
STATUSES = (
    ("completed",) * 8
    + ("processing",) * 3
    + ("cancelled", "Completed", "completed ", "")
)
AMOUNTS = (-5, 0, 0.01, 10, 10, 10, 10, 10, 10, 12.5, 20, 20, 33.33)
CUSTOMER_IDS = (
    None,
    "",
    "～",
    "\U0001f600",
    *["reseller"] * 20,
    *(f"c{n}" for n in range(40)),
)
PRODUCT_IDS = ("", "～", "\U0001f600", *["hit"] * 10, *(f"p{n}" for n in range(20)))
BOUNDARY_DATES = (
    "2024-02-29",
    "2025-01-01",
    "2025-07-01",
    "2025-10-01",
    "2025-12-01",
    "2026-01-01",
)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DELAYS = (
    -TICK,
    0 * TICK,
    MINUTE,
    HOUR,
    HOUR + MINUTE,
    72 * HOUR,
    72 * HOUR + TICK,
    900 * HOUR,
)

# A mix of valid and deliberately malformed strings.
NUMERIC_STRINGS = (
    "1",
    "1",
    "2.5",
    "-0.005",
    "7.994",
    "99999999.995",
    "1,5",
    "NaN",
    "",
    None,
)
DATE_STRINGS = (
    "2024-02-29",
    "2025-01-31",
    "2025-06-15",
    "2025-02-29",
    "2025-1-1",
    "",
    None,
)
BOOLEAN_STRINGS = ("true", "FALSE", "1", "0", " True ", "yes", "")


def generate_fuzz_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate unordered rows for every input table."""
    random = Random(seed)
    orders, items = _random_orders_and_items(random)
    tables = {
        "raw_orders": orders,
        "raw_order_items": items,
        "raw_customers": _random_versions(
            random, "customer_id", CUSTOMER_IDS[1:-3], _random_customer
        ),
        "raw_products": _random_versions(
            random, "product_id", PRODUCT_IDS[:-2], _random_product
        ),
        "order_returns": [
            _random_return(random, random.choice(items)) for _ in range(200)
        ],
        "product_reviews": [_random_review(random) for _ in range(200)],
        "events": [_random_event(random) for _ in range(900)],
    }
    for rows in tables.values():
        rows += random.choices(rows, k=len(rows) // 8)
        random.shuffle(rows)
    return tables | {
        "order_feed": records(_random_order_body(random) for _ in range(300)),
        "product_feed": records(_random_product_body(random) for _ in range(200)),
        "customer_feed": records(_random_customer_fields(random) for _ in range(200)),
    }


def write_fuzz_tables(source: SourceFolder, seed: int = 0) -> SourceFolder:
    for table, rows in generate_fuzz_tables(seed).items():
        source.land(table, rows[::2])
        source.land(table, rows[1::2])
    return source


def _random_timestamp(random: Random):
    if random.random() < 0.6:
        return at(random.choice(BOUNDARY_DATES)) + random.choice(
            (-HOUR, -TICK, 0 * TICK)
        )
    return at("2024-01-01") + timedelta(hours=6 * random.randrange(4 * 735))


def _random_orders_and_items(random: Random) -> tuple[list[dict], list[dict]]:
    choice = random.choice
    orders = []
    items = [line("without an order")]
    dimension_columns = (
        "payment_method",
        "shipping_address_country",
        "device_type",
        "traffic_source",
    )
    for order_number in range(500):
        placed_at = _random_timestamp(random)
        customer_id = choice(CUSTOMER_IDS)
        for delay in random.sample(DELAYS, choice((1, 1, 2, 3))):
            is_amended = random.random() < 0.15
            row = make_order(
                f"o{order_number}",
                _random_timestamp(random) if is_amended else placed_at,
                choice(AMOUNTS) * choice((*[1] * 25, 9, 150)),
                placed_at + delay,
                customer_id=choice(CUSTOMER_IDS) if is_amended else customer_id,
                status=choice(STATUSES),
                discount_amount=money(choice((0, 0, 0, 0.01, 10))),
                shipping_cost=choice((None, money(4.9))),
                **{name: choice(EDGE_CASE_STRINGS) for name in dimension_columns},
            )
            orders.append(row)
            loaded_at = row["created_at"] + choice(
                (0 * TICK, MINUTE, -MINUTE, MINUTE + TICK)
            )
            for _ in range(choice((0, 1, 2, 3, 9))):
                item_args = (
                    choice(PRODUCT_IDS),
                    choice((-1, 0, 1, 1, 2, 3)),
                    choice(AMOUNTS),
                    loaded_at,
                )
                text_fields = {
                    "category": choice(EDGE_CASE_STRINGS),
                    "product_name": choice(EDGE_CASE_STRINGS),
                }
                items.append(line(row["order_id"], *item_args, **text_fields))
    return orders, items


def _random_versions(
    random: Random, key_column: str, ids: tuple, make_attributes: Callable
) -> list[dict]:
    return [
        {key_column: entity_id, "created_at": created_at} | make_attributes(random)
        for entity_id in [*sorted(set(ids)), *(f"unused{n}" for n in range(8))]
        for created_at in sorted(
            {_random_timestamp(random) for _ in range(random.choice((1, 2, 5)))}
        )
    ]


def _random_customer(random: Random) -> dict:
    choice = random.choice
    email = f"u{random.randrange(120)}@example.test"
    return {
        "email": choice((email, email.upper(), f" {email}", f"É{email}", "n/a", None)),
        "country": choice(EDGE_CASE_STRINGS),
        "age": choice((None, -1, 0, 9, 10, 255)),
        "is_premium": choice((None, True, False)),
        "registration_date": choice(
            (None, date(2023, 12, 15), _random_timestamp(random).date())
        ),
    }


def _random_product(random: Random) -> dict:
    choice = random.choice
    return {
        "category": choice(EDGE_CASE_STRINGS[:7]),
        "supplier": choice(EDGE_CASE_STRINGS[:4]),
        "unit_cost": choice((None, money(0), money(5))),
        "unit_price": choice((None, money(10))),
        "is_active": choice((None, True, True, False)),
        "launch_date": choice((None, date(2025, 10, 2), date(2025, 10, 3))),
    }


def _random_return(random: Random, item: dict) -> dict:
    return {
        "return_id": random.randrange(150),
        "order_id": random.choice((item["order_id"], item["order_id"], None)),
        "product_id": item["product_id"],
        "quantity": random.choice((None, -1, 1, 1, 50)),
    }


def _random_review(random: Random) -> dict:
    return {
        "review_id": random.randrange(90),
        "product_id": random.choice((None, *PRODUCT_IDS[:6])),
        "rating": random.choice((None, 0, 1, 2, 3, 5, 6)),
        "created_at": at(random.choice(BOUNDARY_DATES[:2])),
    }


def _random_event(random: Random) -> dict:
    choice = random.choice
    event_time = (
        at("2024-03-09 20:00") + random.randrange(14) * HOUR - choice((0 * TICK, TICK))
    )
    edge_case_values = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, 500.0)
    return {
        "event_id": random.randrange(3),
        "ts": choice((None, *[event_time] * 20)),
        "event_type": choice(EDGE_CASE_STRINGS[:4]),
        "value": choice((*edge_case_values, *[0.1] * 12, *[2.0] * 12)),
    }


def _random_order_body(random: Random) -> str | None:
    choice = random.choice
    amounts = (*[12.5] * 20, 0.1 + 0.2, 1.005, 12345678.9, 1e9, True, *NUMERIC_STRINGS)
    items = [
        {
            "product_id": choice((None, *PRODUCT_IDS)),
            "brand": choice(EDGE_CASE_STRINGS),
            "quantity": choice(
                (*[1] * 9, "2", 0, 2**32 - 1, 2**32, 10**30, -1, 1.5, 2.0, None)
            ),
            "unit_price": choice(amounts),
            "total_price": choice(amounts),
        }
        for _ in range(random.randrange(4))
    ]
    body = make_order_document(
        order_id=choice((None, "", *(f"o{n}" for n in range(60)))),
        customer_id=choice(CUSTOMER_IDS),
        order_date=f"{choice(DATE_STRINGS[:3] * 6 + DATE_STRINGS)} {choice(('23:59:59',) * 9 + ('24:00:00',))}",
        status=choice(STATUSES),
        total_amount=choice(amounts),
        shipping_cost=choice(amounts),
        device_type=choice(EDGE_CASE_STRINGS),
        items=choice((*[items] * 8, [*items, None], None)),
    )
    return choice(
        (
            *[body] * 25,
            body[:-1],
            body + "}",
            body + body,
            f"[{body}]",
            "null",
            "",
            None,
        )
    )


def _random_product_body(random: Random) -> str | None:
    choice = random.choice
    texts = (
        *["plain"] * 30,
        "",
        " padded ",
        '"with, comma"',
        '"say ""hi"""',
        '" "',
        "é",
        '"open',
    )
    numbers = (choice(("1.5",) * 20 + NUMERIC_STRINGS[:-1]) for _ in range(3))
    body = ",".join(
        [
            *(choice(texts) for _ in range(6)),
            *numbers,
            choice(BOOLEAN_STRINGS),
            choice(DATE_STRINGS[:-1]),
        ]
    )
    return choice((*[body] * 15, body + ",", "", None))


def _random_customer_fields(random: Random) -> dict:
    choice = random.choice
    return {
        "customer_id": choice((" ", *CUSTOMER_IDS)),
        "first_name": choice(EDGE_CASE_STRINGS),
        "age": choice(
            (*["30"] * 6, "0", "007", " 255 ", "256", "-1", "3.0", "٣", None)
        ),
        "registration_date": choice(DATE_STRINGS[:3] * 3 + DATE_STRINGS),
        "customer_lifetime_value": choice(NUMERIC_STRINGS[:5] * 3 + NUMERIC_STRINGS),
        "is_premium": choice(BOOLEAN_STRINGS),
    }
