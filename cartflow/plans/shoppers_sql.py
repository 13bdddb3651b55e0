"""SQL reference implementations of the shopper queries."""

from cartflow.plans.shared_sql import EVENTS_CTE, SESSIONS_CTES, build_sessions_ctes

VISITS = f"""
WITH {EVENTS_CTE},
instants AS (
    SELECT user_id, utc, coalesce(utc > lag(utc) OVER (PARTITION BY user_id ORDER BY utc) + INTERVAL 30 MINUTE, true)
               AS starts
    FROM (SELECT DISTINCT user_id, utc FROM ev WHERE utc IS NOT NULL)),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY utc) AS visit_number FROM instants)
SELECT user_id, visit_number, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS event_count, count(DISTINCT session_id) AS session_ids,
       CASE WHEN bool_or(step = 5) THEN 'purchased' WHEN bool_or(step = 2) THEN 'abandoned' ELSE 'browse_only' END
           AS outcome
FROM ev JOIN numbered USING (user_id, utc) GROUP BY user_id, visit_number
"""

PROFILES = f"""
WITH {SESSIONS_CTES},
totals AS (
    SELECT user_id, count(*) AS sessions, count(*) FILTER (s.abandoned) AS abandoned,
           count(*) FILTER (s.purchased) AS purchased,
           coalesce(round(sum(added) FILTER (s.abandoned), 2), 0)::DOUBLE AS lost_value, max(last_time) AS last_seen
    FROM sessions s GROUP BY user_id),
favourites AS (
    SELECT user_id, category AS top_category FROM ev WHERE step = 2 AND category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1),
islands AS (
    SELECT user_id, abandoned,
           row_number() OVER (PARTITION BY user_id ORDER BY first_time NULLS LAST, session_id)
           - row_number() OVER (PARTITION BY user_id, abandoned ORDER BY first_time NULLS LAST, session_id) AS island
    FROM sessions WHERE abandoned OR purchased),
streaks AS (
    SELECT user_id, max(run) AS longest
    FROM (SELECT user_id, count(*) AS run FROM islands WHERE abandoned GROUP BY user_id, island) GROUP BY user_id)
SELECT totals.*, top_category, coalesce(longest, 0) AS longest_streak
FROM totals LEFT JOIN favourites USING (user_id) LEFT JOIN streaks USING (user_id)
"""

ABANDONER_COHORTS = f"""
WITH {SESSIONS_CTES},
dated AS (SELECT *, date_trunc('week', timezone('UTC', first_time))::DATE AS week FROM sessions),
members AS (SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
            FROM dated WHERE abandoned GROUP BY user_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (purchased) AS buying_users
FROM dated JOIN members USING (user_id) WHERE week >= cohort_week GROUP BY ALL
"""

ITEMS_BOUGHT_LATER = f"""
WITH {SESSIONS_CTES},
items AS (SELECT DISTINCT session_id, user_id, product_id, abandoned, last_time, first_purchase
          FROM ev JOIN sessions USING (session_id, user_id) WHERE step = 2 AND product_id IS NOT NULL)
SELECT a.session_id, a.user_id, a.product_id, a.last_time AS abandoned_at, b.session_id AS bought_in,
       b.first_purchase AS bought_at
FROM items a LEFT JOIN items b
ON a.user_id = b.user_id AND a.product_id = b.product_id AND b.first_purchase > a.last_time
   AND b.first_purchase <= a.last_time + INTERVAL 168 HOUR
WHERE a.abandoned
QUALIFY row_number() OVER (PARTITION BY a.session_id, a.user_id, a.product_id ORDER BY bought_at, bought_in) = 1
"""

TIME_TO_PURCHASE = f"""
WITH {build_sessions_ctes("(FROM cart_events WHERE event_timestamp < TIMESTAMPTZ '2025-04-14 00:00:00+00')")},
waits AS (
    SELECT last_time, (SELECT min(event_timestamp) FROM ev
                       WHERE ev.user_id = s.user_id AND step = 5 AND event_timestamp > last_time) AS bought_at
    FROM sessions s WHERE abandoned),
hours AS (
    SELECT (epoch_us(coalesce(bought_at, TIMESTAMPTZ '2025-04-14 00:00:00+00')) - epoch_us(last_time)) // 3600000000
               AS waited_hours,
           (sum(count(*)) OVER (ORDER BY waited_hours DESC))::BIGINT AS at_risk, count(bought_at) AS bought,
           count(*) - count(bought_at) AS censored
    FROM waits GROUP BY 1)
SELECT *, product(1 - bought / at_risk) OVER (ORDER BY waited_hours) AS still_lost FROM hours
"""

LINKED_IDS = """
WITH RECURSIVE pairs AS (SELECT DISTINCT session_id, user_id FROM cart_events WHERE user_id <> ''),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other
          FROM pairs a JOIN pairs b USING (session_id) WHERE session_id <> '' AND a.user_id <> b.user_id),
smaller AS (
    SELECT DISTINCT user_id, user_id AS label FROM pairs
    UNION
    SELECT other, label FROM smaller JOIN links ON user_id = one WHERE label < other)
SELECT user_id, min(label) AS shopper_id, count(*) OVER (PARTITION BY min(label)) AS linked_ids
FROM smaller GROUP BY user_id
"""
