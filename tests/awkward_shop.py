"""A small synthetic shop dataset covering the edge cases that the tables' key constraints allow.

The data is skewed: one session, one user and one product each account for about a third of the rows. Timestamps fall
on coarse intervals with up to a microsecond of jitter, so ties and exact boundary values are common.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from random import Random

from cartflow.functions.funnel import FUNNEL_STEPS
from cartflow.schemas import CART_KEY, EVENT_KEY
from tests.support import (
    cart,
    make_event,
    make_raw_record,
    message,
    payload,
    make_log_record,
    touch,
)

USERS = ["guest"] * 12 + [
    "",
    " ",
    "Guest",
    "ü",
    "\U0001f34b",
    "￿",
    *(f"user-{n}" for n in range(18)),
]
PRODUCTS = ["hit"] * 5 + [None, "", "unlisted", *(f"p{n}" for n in range(7))]
EVENT_TYPES = (
    [*FUNNEL_STEPS[:2]] * 5
    + [*FUNNEL_STEPS[2:4]] * 2
    + [FUNNEL_STEPS[4], "ADD_TO_CART", "", "a/b=c"]
)
PRICES = [
    10.0,
    10.0,
    30.0,
    50.0,
    100.0,
    9.95,
    29.99,
    1.005,
    0.125,
    0.0,
    -4.5,
    None,
    math.nan,
    math.inf,
]
QUANTITIES = [1, 1, 1, 1, 2, 3, 0, -1, None]
PRODUCT_NAMES = ["Mug"] * 6 + ["Mug ", 'a "quoted" \\ name', "é", "é", None]
CATEGORIES = ["Kitchen", "kitchen", "Garden", "", None]
ENGAGEMENT_TYPES = ["open"] * 6 + ["click", "OPEN", None]
# Deliberately malformed payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "ping",
    "[]",
    '[{"user_id": "u"}]',
    '{"user_id": "u", "sess',
    "{}",
    '{"userId": 7}',
    "null",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def sample_day() -> datetime:
        return datetime(2025, 3, 21, 20, tzinfo=UTC) + timedelta(days=rng.randrange(24))

    def add_jitter(start: datetime) -> datetime:
        minutes = choice([0, 0, 0, 1, 1, 2, 5, 15, 30, 60, 90, 240, 1440, 4320])
        return start + timedelta(
            minutes=minutes, microseconds=choice([0, 0, 0, 0, 1, -1])
        )

    def maybe_corrupt(timestamp: datetime) -> datetime | None:
        return choice(
            [timestamp] * 40
            + [None, None, timestamp.replace(year=1965), timestamp.replace(year=2031)]
        )

    sessions = [
        (f"s{rng.randrange(230)}", choice(USERS), sample_day()) for _ in range(160)
    ]
    sessions += [("", user, sample_day()) for user in USERS[10:16]]
    hot_key = ("kiosk", "lobby")

    def sample_cart() -> tuple[str, str, datetime]:
        return (*hot_key, sample_day()) if rng.random() < 0.3 else choice(sessions)

    def generate_event(session: str, user: str, timestamp: datetime | None) -> dict:
        product = {
            "product_id": choice(PRODUCTS),
            "product_name": choice(PRODUCT_NAMES),
            "category": choice(CATEGORIES),
        }
        line_item = {
            "price": choice(PRICES),
            "quantity": choice(QUANTITIES),
            "processed_at": datetime(2025, 4, 14, tzinfo=UTC),
        }
        return make_event(
            session, choice(EVENT_TYPES), timestamp, user, **product, **line_item
        )

    def generate_events(count: int) -> list[dict]:
        carts = (sample_cart() for _ in range(count))
        return [
            generate_event(session, user, maybe_corrupt(add_jitter(start)))
            for session, user, start in carts
        ]

    def deduplicate(rows: list[dict], key_columns: list[str]) -> list[dict]:
        return list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )

    burst_start = sample_day()
    bot_events = [
        generate_event(
            f"robot{n % 3}",
            "bot",
            burst_start + timedelta(seconds=choice(range(0, 150, 10))),
        )
        for n in range(200)
    ]
    null_time_events = [
        make_event(f"timeless{n}", step, None, "guest")
        for n in range(4)
        for step in FUNNEL_STEPS[: 2 + n]
    ]
    events = deduplicate(
        generate_events(1500) + bot_events + null_time_events, EVENT_KEY
    )

    sessions += [(f"new{n}", choice(USERS), sample_day()) for n in range(20)]
    payloads = [payload(row) for row in generate_events(500) + rng.sample(events, 40)]
    payloads += [
        f"[{payloads[1]}, {payloads[-1]}]",
        payloads[2].replace("session_id", "sid").replace("quantity", "qty"),
    ]
    payloads += MALFORMED_PAYLOADS + rng.sample(payloads, 30) + [payloads[0]] * 200
    rng.shuffle(payloads)
    log, offset = [], 2**32 - 200
    for text in payloads:
        offset += 1 if len(log) < 300 else choice([1] * 20 + [2, 64, 65, 1000])
        log.append(
            (
                offset,
                text,
                add_jitter(burst_start),
                0 if len(log) < 500 else choice([1, 2]),
            )
        )
    raw_records = [
        make_raw_record(*entry, delay=choice([1, 30, 90_000]))
        for entry in log[:400] + log[450:] + log[440:470]
    ]

    ledger = [
        message(
            session,
            add_jitter(start),
            user,
            step=choice(["initial"] * 7 + ["escalation"]),
            segment=choice(["discount", "standard", "urgency", "trouble"]),
            channel=choice(["email", "email", "push"]),
            run_id=choice(["run-1", "run-2"]),
        )
        for session, user, start in (sample_cart() for _ in range(250))
    ]
    engagement = [
        touch(
            choice([session] * 20 + [None]),
            choice(ENGAGEMENT_TYPES),
            maybe_corrupt(add_jitter(start)),
            user,
        )
        for session, user, start in (sample_cart() for _ in range(500))
    ]
    carts = [
        cart(
            session,
            choice(PRICES + [100.01, -0.0, -math.inf]),
            choice([False] * 4 + [True, None]),
            user,
        )
        | {
            "abandoned_at": maybe_corrupt(add_jitter(start)),
            "minutes_inactive": choice([0.0, 1.5, None]),
        }
        for session, user, start in sessions[60:]
        + [(f"old{n}", choice(USERS), sample_day()) for n in range(100)]
    ]
    catalog = [
        {
            "product_id": product_id,
            "product_name": choice(PRODUCT_NAMES),
            "category": choice(CATEGORIES),
            "list_price": price,
        }
        for product_id, price in zip(
            ["hit", "", "never-seen", *(f"p{n}" for n in range(7))],
            [10.0, 29.99, 5.0, 9.95, 50.0, 1.005, 0.0, 0.004, None, math.nan],
        )
    ]
    return {
        "cart_topic": [make_log_record(*entry) for entry in log],
        "cart_raw": raw_records + raw_records[:5],
        "cart_events": events,
        "published_carts": deduplicate(carts, CART_KEY),
        "recovery_ledger": ledger + ledger[:20],
        "recovery_engagement": engagement + engagement[:20],
        "product_catalog": catalog,
        "erasure_requests": [
            {"user_id": user}
            for user in (None, "", "u", "Guest", "ü", "user-3", "user-3", "nobody")
        ],
    }
