"""SQL reference implementations of the recovery queries."""

from cartflow.plans.shared_sql import (
    CHANNEL_EXPR,
    CLEANED_LOG_CTES,
    EVENTS_CTE,
    SESSIONS_CTES,
    VALUE_SEGMENT_EXPR,
    build_sessions_ctes,
)

_ACTIONS_CTE = f"""actions AS (
    SELECT session_id, user_id, cart_value, minutes_inactive, abandoned_at, {VALUE_SEGMENT_EXPR} AS segment,
           {CHANNEL_EXPR} AS channel,
           CASE segment WHEN 'discount' THEN '10% discount — complete your order'
                        WHEN 'urgency' THEN 'Your cart is waiting — items selling fast!'
                        ELSE 'You left something behind' END AS message
    FROM published_carts WHERE NOT recovery_sent)"""

_HISTORY_CTES = f"""{SESSIONS_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_time NULLS LAST, session_id) > 1 AS is_returning
    FROM sessions),
history AS (
    SELECT *, CASE WHEN cart_value > 100 AND is_returning THEN 'discount'
                   WHEN cart_value < 30 AND NOT is_returning THEN 'urgency' ELSE 'standard' END AS by_history
    FROM numbered WHERE abandoned)"""

_ESCALATING_CTE = """escalating AS (
    (SELECT session_id, user_id FROM recovery_ledger WHERE step = 'initial' AND channel = 'email'
     INTERSECT SELECT session_id, user_id FROM recovery_engagement WHERE kind = 'open')
    EXCEPT SELECT session_id, user_id FROM recovery_ledger WHERE step = 'escalation'
    EXCEPT SELECT session_id, user_id FROM recovery_engagement WHERE kind = 'click')"""

PENDING_ACTIONS = f"WITH {_ACTIONS_CTE} FROM actions"

ACTION_COUNTS = f"""
WITH {_ACTIONS_CTE}
SELECT count(*) AS total_actions, count(*) FILTER (channel = 'email') AS emails,
       count(*) FILTER (channel = 'push') AS pushes, count(*) FILTER (segment = 'discount') AS discount_emails,
       count(*) FILTER (segment = 'standard') AS standard_emails
FROM actions
"""

SENDING_ORDER = """
SELECT session_id, user_id,
       row_number() OVER (ORDER BY CASE WHEN NOT isnan(cart_value) THEN cart_value END DESC NULLS LAST,
                                   session_id, user_id) AS queue_position,
       cart_value, minutes_inactive, abandoned_at
FROM published_carts WHERE NOT recovery_sent
"""

ACTION_LINES = f"""
WITH {_ACTIONS_CTE}
SELECT session_id, user_id,
       printf('[recovery] $%-8s → %-5s  "%s"  user=%s',
              CASE WHEN isfinite(cart_value) THEN round(cart_value::DECIMAL(30, 8), 2)::VARCHAR ELSE 'null' END,
              channel, message, user_id[:8]) AS line
FROM actions
"""

MARKED_CARTS = """
SELECT * REPLACE (CASE WHEN NOT recovery_sent
                       THEN EXISTS (FROM recovery_ledger l WHERE (l.session_id, l.user_id) = (c.session_id, c.user_id))
                       ELSE recovery_sent END AS recovery_sent)
FROM published_carts c
"""

UNMESSAGED_CART_ACTIONS = f"""
WITH {SESSIONS_CTES}
SELECT session_id, user_id, cart_value, 'initial' AS step, {VALUE_SEGMENT_EXPR} AS segment, {CHANNEL_EXPR} AS channel,
       'first' AS run_id
FROM sessions ANTI JOIN recovery_ledger USING (session_id, user_id) WHERE abandoned
"""

ACTIONS_FROM_LOG = f"""
WITH {CLEANED_LOG_CTES}, {build_sessions_ctes("cleaned")}
SELECT session_id, user_id, cart_value, last_time AS abandoned_at, {VALUE_SEGMENT_EXPR} AS segment, {CHANNEL_EXPR} AS channel
FROM sessions WHERE abandoned
"""

CHECKOUT_DROPOFFS = f"""
WITH {SESSIONS_CTES},
tries AS (SELECT session_id, user_id, max(event_timestamp) AS last_attempt_at FROM ev WHERE step = 4 GROUP BY ALL)
SELECT session_id, user_id, attempts, last_attempt_at, cart_value, 'email' AS channel, 'Having trouble?' AS message
FROM sessions JOIN tries USING (session_id, user_id) WHERE NOT purchased
"""

OFFERS_BY_HISTORY = f"""
WITH {_HISTORY_CTES}
SELECT session_id, user_id, cart_value, is_returning, by_history AS segment, {CHANNEL_EXPR} AS channel FROM history
"""

ESCALATIONS = f"""
WITH {_ESCALATING_CTE},
emails AS (FROM recovery_ledger WHERE step = 'initial' AND channel = 'email'
           QUALIFY row_number() OVER (PARTITION BY session_id, user_id ORDER BY dispatched_at, segment) = 1),
opens AS (SELECT session_id, user_id, min(engaged_at) AS first_opened_at
          FROM recovery_engagement WHERE kind = 'open' GROUP BY ALL)
SELECT session_id, user_id, 'escalation' AS step, 'push' AS channel, segment, dispatched_at AS emailed_at,
       first_opened_at
FROM escalating JOIN emails USING (session_id, user_id) JOIN opens USING (session_id, user_id)
"""

NEXT_ACTIONS = f"""
WITH {_HISTORY_CTES}, {_ESCALATING_CTE}
SELECT session_id, user_id, cart_value, 'initial' AS step,
       CASE WHEN attempts > 0 THEN 'trouble' ELSE by_history END AS segment, {CHANNEL_EXPR} AS channel
FROM history ANTI JOIN recovery_ledger USING (session_id, user_id)
UNION ALL
SELECT session_id, user_id, cart_value, 'escalation', NULL, 'push'
FROM history JOIN escalating USING (session_id, user_id)
"""

FLAG_MISMATCHES = """
WITH sends AS (
    SELECT session_id, user_id, recovery_sent, count(DISTINCT run_id) AS dispatches,
           min(dispatched_at) AS first_sent_at, max(dispatched_at) AS last_sent_at
    FROM published_carts LEFT JOIN (FROM recovery_ledger WHERE step = 'initial') USING (session_id, user_id)
    GROUP BY ALL)
SELECT session_id, user_id, problem, dispatches, first_sent_at, last_sent_at FROM (
    SELECT *, 'marked_not_sent' AS problem FROM sends WHERE recovery_sent AND dispatches = 0
    UNION ALL SELECT *, 'sent_not_marked' FROM sends WHERE recovery_sent IS NOT TRUE AND dispatches > 0
    UNION ALL SELECT *, 'sent_again' FROM sends WHERE dispatches > 1)
"""

FREQUENCY_CAPPED_CONTACTS = """
WITH RECURSIVE dated AS (
    SELECT session_id, user_id, abandoned_at FROM published_carts WHERE NOT recovery_sent AND abandoned_at IS NOT NULL),
sent AS (
    SELECT user_id, min(abandoned_at) AS sent_at FROM dated GROUP BY user_id
    UNION ALL
    SELECT user_id, min(abandoned_at) FROM sent JOIN dated USING (user_id)
    WHERE abandoned_at >= sent_at + INTERVAL 24 HOUR GROUP BY user_id),
senders AS (SELECT user_id, sent_at, min(session_id) AS sender FROM sent JOIN dated USING (user_id)
            WHERE abandoned_at = sent_at GROUP BY ALL)
SELECT session_id, d.user_id, abandoned_at, sender = session_id AS send, nullif(sender, session_id) AS held_by
FROM dated d ASOF JOIN senders s ON d.user_id = s.user_id AND abandoned_at >= sent_at
"""

TOP_CART_PER_ELIGIBLE_SHOPPER = f"""
WITH {_ACTIONS_CTE}
SELECT session_id, user_id, cart_value, segment, channel
FROM actions ANTI JOIN recovery_ledger USING (session_id, user_id)
WHERE user_id NOT IN (SELECT user_id FROM recovery_ledger WHERE dispatched_at > TIMESTAMPTZ '2025-04-13 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY CASE WHEN NOT isnan(cart_value) THEN cart_value END DESC NULLS LAST, session_id) = 1
"""

ALREADY_PURCHASED = f"""
WITH {SESSIONS_CTES}, {_ACTIONS_CTE},
checked AS (
    SELECT *, (SELECT min(event_timestamp) FROM ev
               WHERE ev.user_id = a.user_id AND step = 5 AND event_timestamp > abandoned_at) AS later
    FROM actions a)
SELECT session_id, user_id, checked.cart_value, segment,
       CASE WHEN purchased THEN 'same_session' ELSE 'later_session' END AS bought_in,
       CASE WHEN purchased THEN first_purchase ELSE later END AS purchased_at
FROM checked LEFT JOIN sessions USING (session_id, user_id) WHERE purchased OR later IS NOT NULL
"""

CARTS_WITH_RETRIES = f"""
WITH {SESSIONS_CTES},
marked AS (
    SELECT *, coalesce(epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER w < 1000000, false) AS retry
    FROM ev
    WINDOW w AS (PARTITION BY session_id, user_id, event_type, product_id, price, quantity ORDER BY event_timestamp)),
genuine AS (
    SELECT session_id, user_id, count(*) FILTER (retry) AS retries,
           round(sum(amount) FILTER (NOT retry), 2)::DOUBLE AS genuine_value
    FROM marked GROUP BY ALL)
SELECT session_id, user_id, retries, cart_value, genuine_value, {VALUE_SEGMENT_EXPR} AS segment,
       {VALUE_SEGMENT_EXPR.replace("cart_value", "genuine_value")} AS genuine_segment
FROM sessions JOIN genuine USING (session_id, user_id) WHERE abandoned AND retries > 0
"""

_OUTCOMES_CTES = """messages AS (
    FROM recovery_ledger WHERE step = 'initial'
    QUALIFY row_number() OVER (PARTITION BY session_id, user_id ORDER BY dispatched_at, segment, channel) = 1),
touched AS (SELECT session_id, user_id, bool_or(kind = 'open') AS opens, bool_or(kind = 'click') AS clicks
            FROM recovery_engagement GROUP BY ALL),
outcomes AS (
    SELECT m.*, opens, clicks,
           EXISTS (FROM cart_events e WHERE e.user_id = m.user_id AND event_type = 'checkout_complete'
                   AND event_timestamp > dispatched_at AND event_timestamp <= dispatched_at + INTERVAL 72 HOUR) AS buys
    FROM messages m LEFT JOIN touched USING (session_id, user_id))"""

_RESULT_AGGREGATES = """count(*) AS carts, count(*) FILTER (opens) AS opened, count(*) FILTER (clicks) AS clicked,
       count(*) FILTER (buys) AS purchased, opened / carts AS open_share, clicked / carts AS click_share,
       purchased / carts AS purchase_share"""

CAMPAIGN_RESULTS = f"WITH {_OUTCOMES_CTES} SELECT segment, channel, {_RESULT_AGGREGATES} FROM outcomes GROUP BY segment, channel"

RESULTS_BY_DELAY = f"""
WITH {_OUTCOMES_CTES},
silences AS (
    SELECT *, epoch_us(dispatched_at) - (SELECT epoch_us(max(event_timestamp)) FROM cart_events e
                                         WHERE e.session_id = o.session_id AND e.user_id = o.user_id
                                           AND event_timestamp <= dispatched_at) AS silence
    FROM outcomes o)
SELECT list_max([band FOR band IN [0, 30, 60, 120, 240, 480, 1440] IF silence >= band * 60000000::BIGINT])
           AS silent_minutes, {_RESULT_AGGREGATES}
FROM silences WHERE silence IS NOT NULL GROUP BY 1
"""

ATTRIBUTED_PURCHASES = f"""
WITH {SESSIONS_CTES}
SELECT s.session_id, s.user_id, first_purchase AS purchased_at, round(added, 2)::DOUBLE AS order_value,
       l.session_id AS action_session_id, step, segment, channel, dispatched_at
FROM sessions s LEFT JOIN recovery_ledger l
ON s.user_id = l.user_id AND dispatched_at < first_purchase AND dispatched_at >= first_purchase - INTERVAL 72 HOUR
WHERE first_purchase IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.session_id, s.user_id
                           ORDER BY dispatched_at DESC, l.session_id, step, segment, channel) = 1
"""

MESSAGING_EFFECT = f"""
WITH {EVENTS_CTE},
carts AS (SELECT session_id, user_id, min(utc) AS added, added + INTERVAL 6 HOUR AS judged
          FROM ev WHERE step = 2 GROUP BY session_id, user_id HAVING judged < TIMESTAMP '2025-04-11'),
judged AS (
    SELECT (SELECT round(sum(amount), 2) FROM ev e
            WHERE (e.session_id, e.user_id) = (c.session_id, c.user_id) AND step = 2 AND utc <= judged) AS value,
           EXISTS (FROM recovery_ledger l WHERE (l.session_id, l.user_id) = (c.session_id, c.user_id)
                   AND timezone('UTC', dispatched_at) <= judged) AS sent,
           EXISTS (FROM ev e WHERE e.user_id = c.user_id AND step = 5
                   AND utc BETWEEN judged AND judged + INTERVAL 72 HOUR) AS bought
    FROM carts c
    WHERE NOT EXISTS (FROM ev e WHERE e.user_id = c.user_id AND step = 5 AND utc BETWEEN added AND judged)),
counts AS (
    SELECT CASE WHEN value > 100 THEN 'high' WHEN value < 30 THEN 'low' ELSE 'middle' END AS value_band,
           count(*) FILTER (sent) AS messaged, count(*) FILTER (sent AND bought) AS messaged_bought,
           count(*) FILTER (NOT sent) AS controls, count(*) FILTER (NOT sent AND bought) AS controls_bought,
           messaged_bought / nullif(messaged, 0) AS p, controls_bought / nullif(controls, 0) AS q
    FROM judged GROUP BY value_band)
SELECT * EXCLUDE (p, q), p - q AS effect, sqrt(p * (1 - p) / messaged + q * (1 - q) / controls) AS std_error FROM counts
"""
