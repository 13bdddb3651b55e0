"""SQL equivalents of the journey queries."""

from cartflow.plans.shared_sql import EVENTS_CTE, SESSIONS_CTES

ORDERED_FUNNEL = f"""
WITH RECURSIVE {EVENTS_CTE},
reached AS (
    SELECT session_id, user_id, min(utc)::DATE AS start_date, 1 AS done, min(utc) AS done_at
    FROM ev WHERE step = 1 AND utc IS NOT NULL GROUP BY session_id, user_id
    UNION ALL
    SELECT session_id, user_id, start_date, done + 1, min(utc)
    FROM reached JOIN ev USING (session_id, user_id) WHERE step = done + 1 AND utc >= done_at GROUP BY ALL)
SELECT start_date, count(*) FILTER (done = 1) AS viewed, count(*) FILTER (done = 2) AS added,
       count(*) FILTER (done = 3) AS cart_viewed, count(*) FILTER (done = 4) AS checkout_started,
       count(*) FILTER (done = 5) AS completed
FROM reached GROUP BY start_date
"""

TRANSITIONS = f"""
WITH {EVENTS_CTE},
moves AS (
    SELECT event_type AS from_type, coalesce(lead(event_type) OVER w, 'exit') AS to_type,
           (epoch_us(lead(utc) OVER w) - epoch_us(utc)) / 1e6 AS gap
    FROM ev WHERE step IS NOT NULL AND utc IS NOT NULL
    WINDOW w AS (PARTITION BY session_id, user_id ORDER BY utc, step))
SELECT from_type, to_type, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
       list(gap ORDER BY gap)[(count(*) * 50 + 99) // 100] AS median_seconds,
       list(gap ORDER BY gap)[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM moves GROUP BY from_type, to_type
"""

TOP_PATHS = f"""
WITH {EVENTS_CTE},
runs AS (FROM ev WHERE step IS NOT NULL AND utc IS NOT NULL
         QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY session_id, user_id ORDER BY utc, step)),
paths AS (
    SELECT CASE WHEN bool_or(step = 5) THEN 'purchased' WHEN bool_or(step = 2) THEN 'abandoned' END AS outcome,
           string_agg(event_type, '>' ORDER BY utc, step) AS path
    FROM runs GROUP BY session_id, user_id)
SELECT outcome, (row_number() OVER (PARTITION BY outcome ORDER BY count(*) DESC, path))::INTEGER AS path_rank, path,
       count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY outcome) AS share
FROM paths WHERE outcome IS NOT NULL GROUP BY outcome, path QUALIFY path_rank <= 20
"""

INACTIVITY_THRESHOLD_SWEEP = f"""
WITH {SESSIONS_CTES},
gaps AS (SELECT *, lag(event_timestamp) OVER (PARTITION BY session_id, user_id ORDER BY event_timestamp) AS since
         FROM ev WHERE utc IS NOT NULL),
stretches AS (
    SELECT session_id, user_id, first_add,
           min(event_timestamp) FILTER (step = 5 AND event_timestamp >= first_add) AS bought_at
    FROM sessions JOIN ev USING (session_id, user_id) WHERE first_add IS NOT NULL GROUP BY ALL),
carts AS (
    SELECT bought_at IS NOT NULL AS bought,
           coalesce(max(epoch_us(event_timestamp) - epoch_us(since))
                    FILTER (since >= first_add AND event_timestamp <= bought_at), 0) AS longest
    FROM stretches JOIN gaps USING (session_id, user_id) GROUP BY session_id, user_id, bought_at),
verdicts AS (
    SELECT threshold_minutes, (SELECT count(*) FROM carts) AS carts,
           (SELECT count(*) FROM carts WHERE NOT bought OR longest >= threshold_minutes * 6e7) AS flagged,
           (SELECT count(*) FROM carts WHERE bought AND longest >= threshold_minutes * 6e7) AS false_alarms
    FROM unnest([5, 15, 30, 60, 240, 1440]) thresholds(threshold_minutes))
SELECT *, false_alarms / nullif(flagged, 0) AS false_alarm_share FROM verdicts
"""

AUTOMATED_SESSIONS = f"""
WITH {SESSIONS_CTES},
minutes AS (
    SELECT session_id, user_id, event_timestamp AS peak_from,
           count(*) OVER (PARTITION BY session_id, user_id ORDER BY epoch_us(utc)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS peak_events
    FROM ev WHERE utc IS NOT NULL)
SELECT session_id, user_id, peak_events, peak_from, item_count AS event_count, abandoned AS is_abandoned, cart_value
FROM minutes JOIN sessions USING (session_id, user_id) WHERE peak_events >= 20
QUALIFY row_number() OVER (PARTITION BY session_id, user_id ORDER BY peak_events DESC, peak_from) = 1
"""
