"""SQL equivalents of the cart and hourly aggregation queries."""

from cartflow.plans.shared_sql import (
    EVENT_COLUMNS,
    NEW_EVENTS_CTES,
    SESSIONS_CTES,
    build_cleaning_ctes,
    build_events_cte,
    build_sessions_ctes,
)

_SESSIONS_TO_CARTS_CTES = """spans AS (
    SELECT *, date_diff('second', date_trunc('second', timezone('UTC', first_time)),
                        date_trunc('second', timezone('UTC', last_time))) AS span FROM sessions),
carts AS (
    SELECT session_id, user_id, cart_value, item_count, first_time AS first_add_time, last_time AS last_event_time,
           ((span + 3) // 6) / 10 AS minutes_inactive, false AS recovery_sent, last_time AS abandoned_at, span
    FROM spans WHERE abandoned)"""

_CARTS_CTES = f"{SESSIONS_CTES},\n{_SESSIONS_TO_CARTS_CTES}"

_EVENTS_TO_HOURLY_CTES = """judged AS (
    SELECT hour(utc)::INTEGER AS hour, session_id, bool_or(event_type = 'add_to_cart') AS added,
           bool_or(event_type = 'checkout_complete') AS bought, sum(amount) AS amount
    FROM ev GROUP BY ALL),
totals AS (SELECT hour(utc)::INTEGER AS hour, count(DISTINCT session_id) AS total_sessions FROM ev GROUP BY 1),
lost AS (SELECT hour, count(*) AS abandoned_sessions, coalesce(round(sum(amount), 2), 0)::DOUBLE AS revenue_lost
         FROM judged WHERE added AND NOT bought GROUP BY 1),
won AS (SELECT hour, count(*) AS converted_sessions FROM judged WHERE bought GROUP BY 1),
stats AS (
    SELECT hour, total_sessions, coalesce(lost.abandoned_sessions, 0) AS abandoned_sessions,
           coalesce(converted_sessions, 0) AS converted_sessions,
           ((20000 * coalesce(lost.abandoned_sessions, 0) + total_sessions) // (2 * total_sessions)) / 100
               AS abandonment_rate,
           coalesce(revenue_lost, 0) AS revenue_lost
    FROM totals LEFT JOIN lost USING (hour) LEFT JOIN won USING (hour))"""


def build_hourly_ctes(source: str) -> str:
    return f"{build_events_cte(source)},\n{_EVENTS_TO_HOURLY_CTES}"


_HOURLY_CTES = build_hourly_ctes("cart_events")

SESSION_ROLLUP = f"""
WITH {SESSIONS_CTES}
SELECT session_id, user_id, cart_value, item_count, first_time AS first_add_time, last_time AS last_event_time,
       add_count, checkout_count,
       CASE WHEN purchased THEN 'purchased' WHEN abandoned THEN 'abandoned' ELSE 'browse_only' END AS outcome
FROM sessions
"""

DISTINCT_SESSIONS = (
    "SELECT count(DISTINCT session_id) AS total_sessions FROM cart_events"
)

ABANDONED_CARTS = f"WITH {_CARTS_CTES} SELECT * EXCLUDE span FROM carts"

HALF_HOUR_CARTS = f"{ABANDONED_CARTS} WHERE span >= 1800"

CAUGHT_UP_CARTS = f"""
WITH {NEW_EVENTS_CTES},
{build_sessions_ctes(f"(SELECT {EVENT_COLUMNS} FROM cart_events UNION ALL FROM new_events)")},
{_SESSIONS_TO_CARTS_CTES}
SELECT * EXCLUDE span FROM carts
"""

CARTS_BY_ADDS = f"""
WITH {SESSIONS_CTES},
units AS (SELECT session_id, user_id, sum(quantity)::BIGINT AS units FROM ev WHERE step = 2 GROUP BY ALL)
SELECT session_id, user_id, round(added, 2)::DOUBLE AS cart_value, sessions.cart_value AS all_events_value,
       units.units AS item_count, first_add AS first_add_time, last_time AS last_event_time
FROM sessions JOIN units USING (session_id, user_id) WHERE abandoned
"""

INACTIVE_CARTS = f"""
WITH {build_sessions_ctes("(FROM cart_events WHERE event_timestamp <= TIMESTAMPTZ '2025-04-01 20:00:00+00')")}
SELECT session_id, user_id, cart_value, item_count, last_time AS last_event_time,
       (epoch_us(TIMESTAMPTZ '2025-04-01 20:00:00+00') - epoch_us(last_time)) / 6e7 AS minutes_silent
FROM sessions WHERE abandoned AND last_time <= TIMESTAMPTZ '2025-04-01 19:30:00+00'
"""

UPSERTED_CARTS = f"""
WITH {_CARTS_CTES}
SELECT c.* EXCLUDE span REPLACE (CASE WHEN p.user_id IS NULL THEN false ELSE p.recovery_sent END AS recovery_sent)
FROM carts c LEFT JOIN published_carts p ON (c.session_id, c.user_id) = (p.session_id, p.user_id)
UNION ALL
FROM published_carts ANTI JOIN (FROM sessions WHERE abandoned OR purchased) USING (session_id, user_id)
"""

CART_CHANGES = f"""
WITH {NEW_EVENTS_CTES},
old AS (WITH {SESSIONS_CTES} FROM sessions WHERE abandoned),
new AS (WITH {build_sessions_ctes(f"(SELECT {EVENT_COLUMNS} FROM cart_events UNION ALL FROM new_events)")}
        FROM sessions WHERE abandoned)
SELECT session_id, user_id,
       CASE WHEN old.item_count IS NULL THEN 'insert' WHEN new.item_count IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       old.cart_value AS old_value, new.cart_value AS new_value, old.item_count AS old_items,
       new.item_count AS new_items
FROM old FULL JOIN new USING (session_id, user_id) WHERE old.item_count IS DISTINCT FROM new.item_count
"""

TOP_CARTS = """
SELECT session_id, user_id, cart_value, minutes_inactive, abandoned_at FROM published_carts
ORDER BY CASE WHEN NOT isnan(cart_value) THEN cart_value END DESC NULLS LAST, session_id, user_id LIMIT 10
"""

SESSIONS_BY_HOUR = f"WITH {_HOURLY_CTES} FROM totals"
ABANDONED_BY_HOUR = f"WITH {_HOURLY_CTES} FROM lost"
CONVERTED_BY_HOUR = f"WITH {_HOURLY_CTES} FROM won"
HOURLY_STATS = f"WITH {_HOURLY_CTES} FROM stats ORDER BY hour NULLS FIRST"
HOURLY_REPORT = f"WITH {_HOURLY_CTES} SELECT * EXCLUDE converted_sessions FROM stats ORDER BY hour NULLS FIRST"

RUN_SUMMARY = f"""
WITH {SESSIONS_CTES},
counts AS (
    SELECT count(DISTINCT session_id) AS ids, count(*) FILTER (abandoned) AS carts,
           count(*) FILTER (purchased) AS orders, count(*) FILTER (NOT abandoned AND NOT purchased) AS browsers
    FROM sessions)
SELECT (SELECT count(*) FROM ev) AS event_rows, ids AS total_sessions, carts AS abandoned, ids - carts AS converted,
       orders AS purchased, browsers AS browse_only,
       coalesce(((20000 * carts + ids) // nullif(2 * ids, 0)) / 100, 0) AS abandonment_rate,
       (SELECT count(*) FROM (SELECT DISTINCT hour(utc) FROM ev)) AS hourly_rows
FROM counts
"""

_CLEANED_SUBQUERY_TEMPLATE = "(WITH {} FROM cleaned)"
_FIRST_LANDED, _LAST_LANDED = (
    _CLEANED_SUBQUERY_TEMPLATE.format(
        build_cleaning_ctes(
            f"(FROM cart_raw WHERE ingestion_date {op} DATE '2025-04-17')"
        )
    )
    for op in ("<", ">=")
)
_REFRESHES_UNION = " UNION ALL ".join(
    f"(WITH {build_hourly_ctes(f'(FROM counted WHERE refresh <= {refresh_number})')} SELECT {refresh_number} AS refresh_number, * FROM stats)"
    for refresh_number in range(3)
)

REFRESHED_HOURLY_STATS = f"""
WITH counted AS (
    FROM (SELECT {EVENT_COLUMNS}, 0 AS refresh FROM cart_events
          UNION ALL SELECT *, 1 FROM {_FIRST_LANDED} UNION ALL SELECT *, 2 FROM {_LAST_LANDED})
    QUALIFY refresh = min(refresh) OVER (PARTITION BY user_id, session_id, event_type, event_timestamp))
FROM ({_REFRESHES_UNION})
"""
