"""SQL reference implementations of the trend queries."""

from cartflow.plans.shared_sql import EVENTS_CTE, SESSIONS_CTES

DAILY_OUTCOMES = f"""
WITH {SESSIONS_CTES},
days AS (
    SELECT timezone('UTC', first_time)::DATE AS start_date, count(*) AS sessions,
           count(*) FILTER (s.abandoned) AS abandoned, count(*) FILTER (s.purchased) AS purchased,
           coalesce(round(sum(added) FILTER (s.abandoned), 2), 0)::DOUBLE AS lost_value
    FROM sessions s WHERE first_time IS NOT NULL GROUP BY 1)
SELECT *, abandoned / sessions AS abandoned_share, sum(abandoned) OVER w / sum(sessions) OVER w AS abandoned_share_7d
FROM days WINDOW w AS (ORDER BY start_date RANGE INTERVAL 6 DAY PRECEDING)
"""

BERLIN_WEEK_OUTCOMES = f"""
WITH {SESSIONS_CTES},
placed AS (SELECT timezone('Europe/Berlin', first_add) AS wall_time, abandoned AS lost FROM sessions),
slots AS (SELECT (slot // 24 + 1)::INTEGER AS local_weekday, (slot % 24)::INTEGER AS local_hour FROM range(168) r(slot))
SELECT local_weekday, local_hour, count(wall_time) AS carts, count(*) FILTER (lost) AS abandoned,
       abandoned / nullif(carts, 0) AS abandoned_share
FROM slots LEFT JOIN placed ON isodow(wall_time) = local_weekday AND hour(wall_time) = local_hour GROUP BY 1, 2
"""

DECILE_OUTCOMES = f"""
WITH {SESSIONS_CTES},
ranked AS (
    SELECT round(added, 2)::DOUBLE AS value, purchased,
           (1 + 10 * (rank() OVER (ORDER BY round(added, 2)) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM sessions WHERE added IS NOT NULL)
SELECT decile, count(*) AS carts, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (NOT purchased) AS abandoned, abandoned / carts AS abandoned_share
FROM ranked GROUP BY decile
"""

PEAK_OPEN_CARTS = f"""
WITH {SESSIONS_CTES},
carts AS (
    SELECT first_add AS opens,
           least(first_add + INTERVAL 24 HOUR, min(event_timestamp) FILTER (step = 5 AND event_timestamp >= first_add))
               AS closes
    FROM sessions JOIN ev USING (session_id, user_id) WHERE first_add IS NOT NULL
    GROUP BY session_id, user_id, first_add),
instants AS (SELECT opens AS instant, count(*) AS opening FROM carts GROUP BY 1),
loads AS (SELECT instant, opening, count(opens) AS open_now
          FROM instants LEFT JOIN carts ON opens <= instant AND closes > instant GROUP BY ALL)
SELECT timezone('UTC', instant)::DATE AS open_date, sum(opening)::BIGINT AS opened, max(open_now) AS peak_open,
       first(instant ORDER BY open_now DESC, instant) AS peak_at
FROM loads GROUP BY 1
"""

CHECKOUT_ALERTS = f"""
WITH {SESSIONS_CTES},
tries AS (SELECT session_id, user_id, date_trunc('hour', min(utc)) AS hour FROM ev WHERE step = 4 GROUP BY ALL),
hours AS (SELECT hour, count(*) AS started, count(*) FILTER (NOT purchased) AS dropped
          FROM tries JOIN sessions USING (session_id, user_id) WHERE hour IS NOT NULL GROUP BY hour),
rates AS (SELECT *, sum(dropped) OVER w / sum(started) OVER w AS rate FROM hours
          WINDOW w AS (ORDER BY hour RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
SELECT timezone('UTC', hour) AS hour_start, started, dropped, round(rate::DECIMAL(18, 15), 6)::DOUBLE AS baseline,
       round((dropped - started * rate) / nullif(sqrt(started * rate * (1 - rate)), 0), 6) AS z_score,
       coalesce(z_score >= 3, false) AS alert
FROM rates
"""

# Exact reference values for the sketch-based estimates.
EXACT_HOURLY_AUDIENCE = f"""
WITH {EVENTS_CTE}
SELECT hour(utc), count(*), count(DISTINCT session_id), count(DISTINCT user_id),
       count(DISTINCT session_id) FILTER (step = 2)
FROM ev GROUP BY 1 ORDER BY 1
"""

EXACT_ROLLING_AUDIENCE = f"""
WITH {SESSIONS_CTES},
carts AS (SELECT timezone('UTC', last_time)::DATE AS day, user_id FROM sessions WHERE abandoned)
SELECT today, count(*) FILTER (day = today), count(DISTINCT user_id) FILTER (day = today),
       count(DISTINCT user_id) FILTER (day > today - 7), count(DISTINCT user_id)
FROM (SELECT DISTINCT day AS today FROM carts) JOIN carts ON day BETWEEN today - 27 AND today
GROUP BY 1 ORDER BY 1
"""

SORTED_WEEKLY_VALUES = """
SELECT date_trunc('week', timezone('UTC', abandoned_at))::DATE, list(cart_value ORDER BY cart_value)
FROM published_carts WHERE isfinite(cart_value) GROUP BY 1 ORDER BY 1
"""
