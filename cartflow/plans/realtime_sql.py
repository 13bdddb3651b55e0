"""SQL equivalents of the streaming jobs' final output after all input is processed."""

from cartflow.plans.shared_sql import (
    CHANNEL_EXPR,
    CLEANED_LOG_CTES,
    EVENTS_CTE,
    VALUE_SEGMENT_EXPR,
    build_events_cte,
)

_BURSTS_CTES = """instants AS (
    SELECT *, utc > lag(utc) OVER (PARTITION BY session_id, user_id ORDER BY utc) + INTERVAL 30 MINUTE AS resumes
    FROM (SELECT DISTINCT session_id, user_id, utc FROM ev WHERE utc IS NOT NULL)),
numbered AS (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY session_id, user_id ORDER BY utc) AS burst
             FROM instants),
bursts AS (
    SELECT session_id, user_id, min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time,
           count(*) AS item_count, round(sum(amount), 2)::DOUBLE AS cart_value, bool_or(step = 4) AS stalled
    FROM ev JOIN numbered USING (session_id, user_id, utc) GROUP BY session_id, user_id, burst
    HAVING bool_or(event_type = 'add_to_cart') AND NOT bool_or(event_type = 'checkout_complete'))"""

EVENTS_FROM_LOG = f"WITH {CLEANED_LOG_CTES} FROM cleaned"

ABANDONED_BURSTS = (
    f"WITH {EVENTS_CTE}, {_BURSTS_CTES} SELECT * EXCLUDE stalled FROM bursts"
)

FIRST_BURST_ACTIONS = f"""
WITH {CLEANED_LOG_CTES}, {build_events_cte("cleaned")}, {_BURSTS_CTES}
SELECT session_id, user_id, last_event_time AS abandoned_at, cart_value,
       CASE WHEN stalled THEN 'trouble' ELSE {VALUE_SEGMENT_EXPR} END AS segment, {CHANNEL_EXPR} AS channel
FROM bursts QUALIFY row_number() OVER (PARTITION BY session_id, user_id ORDER BY first_event_time) = 1
"""

CLOCK_HOUR_OUTCOMES = f"""
WITH {EVENTS_CTE},
judged AS (
    SELECT timezone('UTC', date_trunc('hour', utc)) AS hour_start, sum(amount) AS amount,
           bool_or(event_type = 'checkout_complete') AS bought, bool_or(event_type = 'add_to_cart') AS added
    FROM ev WHERE utc IS NOT NULL GROUP BY 1, session_id)
SELECT hour_start, count(*) AS total_sessions, count(*) FILTER (added AND NOT bought) AS abandoned_sessions,
       count(*) FILTER (bought) AS converted_sessions,
       coalesce(round(sum(amount) FILTER (added AND NOT bought), 2), 0)::DOUBLE AS revenue_lost
FROM judged GROUP BY hour_start
"""

SLIDING_CATEGORY_FUNNEL = f"""
WITH {EVENTS_CTE},
windows AS (
    SELECT timezone('UTC', time_bucket(INTERVAL 15 MINUTE, utc) - to_minutes(unnest([0, 15, 30, 45]))) AS window_start,
           listed.category, step, amount
    FROM ev LEFT JOIN product_catalog listed USING (product_id) WHERE utc IS NOT NULL AND step IN (2, 4, 5))
SELECT window_start, category, count(*) FILTER (step = 2) AS adds, count(*) FILTER (step = 4) AS checkout_starts,
       count(*) FILTER (step = 5) AS checkouts,
       coalesce(round(sum(amount) FILTER (step = 2), 2), 0)::DOUBLE AS added_value
FROM windows GROUP BY window_start, category
"""

DUE_PUSHES = """
SELECT session_id, user_id, dispatched_at, min(engaged_at) FILTER (kind = 'open') AS first_opened_at,
       dispatched_at + INTERVAL 24 HOUR AS push_due_at
FROM recovery_ledger JOIN recovery_engagement USING (session_id, user_id)
WHERE step = 'initial' AND channel = 'email' AND engaged_at BETWEEN dispatched_at AND dispatched_at + INTERVAL 24 HOUR
GROUP BY session_id, user_id, dispatched_at HAVING bool_or(kind = 'open') AND NOT bool_or(kind = 'click')
"""
