"""SQL queries for the ground truth that model outputs include or are evaluated against."""

from cartflow.plans.shared_sql import EVENTS_CTE, SESSIONS_CTES

LATER_CART_OUTCOMES = f"""
WITH {SESSIONS_CTES}
SELECT session_id, user_id, first_add AS first_add_at, abandoned
FROM sessions WHERE first_add >= TIMESTAMPTZ '2025-03-31 00:00:00+00'
"""

LATER_MESSAGE_CLICKS = """
SELECT session_id, user_id, segment, channel, dispatched_at,
       EXISTS (FROM recovery_engagement e
               WHERE e.session_id = l.session_id AND e.user_id = l.user_id AND kind = 'click') AS clicked
FROM recovery_ledger l WHERE step = 'initial'
QUALIFY row_number() OVER (PARTITION BY session_id, user_id ORDER BY dispatched_at, segment, channel) = 1
        AND dispatched_at >= TIMESTAMPTZ '2025-03-24 00:00:00+00'
"""

PRODUCT_INTERACTIONS = """
SELECT DISTINCT user_id, product_id, event_timestamp >= TIMESTAMPTZ '2025-03-31 00:00:00+00' AS later
FROM cart_events JOIN product_catalog USING (product_id)
WHERE event_type IN ('page_view', 'add_to_cart') AND event_timestamp IS NOT NULL
"""

SHOPPER_BEHAVIOUR = f"""
WITH {EVENTS_CTE}
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (step = 1) AS "views",
       count(*) FILTER (step = 2) AS adds, count(*) FILTER (step = 4) AS checkout_starts,
       count(*) FILTER (step = 5) AS checkouts
FROM ev GROUP BY user_id
"""

ABANDONED_IN_FORECAST_WEEK = f"""
WITH {SESSIONS_CTES},
hours AS (SELECT TIMESTAMPTZ '2025-04-07 00:00:00+00' + to_hours(n) AS hour_start FROM range(168) numbers(n))
SELECT hour_start, count(session_id) AS actual
FROM hours LEFT JOIN (FROM sessions WHERE abandoned)
ON last_time >= hour_start AND last_time < hour_start + INTERVAL 1 HOUR
GROUP BY hour_start
"""

MEAN_ABANDONED_PER_HOUR = f"""
WITH {SESSIONS_CTES}
SELECT count(*) / 840 AS carts FROM sessions
WHERE abandoned AND last_time >= TIMESTAMPTZ '2025-03-03 00:00:00+00'
  AND last_time < TIMESTAMPTZ '2025-04-07 00:00:00+00'
"""
