"""SQL equivalents of the product queries."""

from cartflow.plans.shared_sql import SESSIONS_CTES

_ADDS_CTES = f"""{SESSIONS_CTES},
adds AS (SELECT ev.*, abandoned FROM ev JOIN sessions USING (session_id, user_id) WHERE step = 2)"""

_ITEMS_CTES = f"""{_ADDS_CTES},
items AS (SELECT DISTINCT session_id, user_id, product_id, abandoned FROM adds WHERE product_id IS NOT NULL)"""

CART_CONTENTS = f"""
WITH {_ADDS_CTES},
lines AS (
    SELECT session_id, user_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(round(sum(amount), 2), 0)::DOUBLE AS amount
    FROM adds WHERE abandoned GROUP BY ALL)
SELECT session_id, user_id, count(product_id)::INTEGER AS product_count,
       coalesce(list(struct_pack(product_id, product_name, units, amount) ORDER BY amount DESC, product_id)
                FILTER (product_id IS NOT NULL), []) AS products
FROM lines LEFT JOIN product_catalog USING (product_id) GROUP BY session_id, user_id
"""

PRODUCT_LOSSES = f"""
WITH {SESSIONS_CTES},
judged AS (SELECT product_id, step, amount, abandoned, (session_id, user_id) AS cart
           FROM ev JOIN sessions USING (session_id, user_id) WHERE product_id IS NOT NULL)
SELECT product_id, product_name, category, count(DISTINCT cart) FILTER (step = 1) AS viewed_sessions,
       count(DISTINCT cart) FILTER (step = 2) AS carted_sessions,
       count(DISTINCT cart) FILTER (step = 2 AND abandoned) AS abandoned_sessions,
       coalesce(round(sum(amount) FILTER (step = 2 AND abandoned), 2), 0)::DOUBLE AS lost_value,
       abandoned_sessions / nullif(carted_sessions, 0) AS abandoned_share
FROM judged FULL JOIN product_catalog USING (product_id) GROUP BY 1, 2, 3
"""

TOP_LOST_PRODUCTS = f"""
WITH {_ADDS_CTES},
losses AS (
    SELECT date_trunc('week', utc)::DATE AS week_start, listed.category, product_id,
           coalesce(round(sum(amount), 2), 0)::DOUBLE AS lost_value, count(DISTINCT (session_id, user_id)) AS carts
    FROM adds JOIN product_catalog listed USING (product_id) WHERE abandoned AND utc IS NOT NULL GROUP BY ALL)
SELECT week_start, category,
       (row_number() OVER (PARTITION BY week_start, category ORDER BY lost_value DESC, product_id))::INTEGER
           AS product_rank,
       product_id, lost_value, carts
FROM losses QUALIFY product_rank <= 3
"""

LOST_VALUE_CUBE = f"""
WITH {_ADDS_CTES},
exits AS (
    SELECT session_id, user_id, CASE WHEN bool_or(step = 4) THEN 'checkout_start'
                                     WHEN bool_or(step = 3) THEN 'cart_view' ELSE 'add_to_cart' END AS exit_stage
    FROM ev GROUP BY session_id, user_id),
lost AS (SELECT *, date_trunc('week', utc)::DATE AS week_start
         FROM adds JOIN exits USING (session_id, user_id) WHERE abandoned)
SELECT grouping(category, week_start, exit_stage)::INTEGER AS summed_over, category, week_start, exit_stage,
       count(DISTINCT (session_id, user_id)) AS carts, coalesce(round(sum(amount), 2), 0)::DOUBLE AS lost_value
FROM lost GROUP BY CUBE (category, week_start, exit_stage) HAVING count(*) > 0
"""

PRICE_OFFSET_OUTCOMES = f"""
WITH {_ADDS_CTES},
priced AS (
    SELECT listed.category, abandoned, round(try_cast(price AS DECIMAL(27, 8)) * 100)::BIGINT AS offered,
           round(try_cast(list_price AS DECIMAL(27, 8)) * 100)::BIGINT AS asked
    FROM adds JOIN product_catalog listed USING (product_id))
SELECT category, 100 * offered // asked - 100 AS offset_percent, count(*) AS adds,
       count(*) FILTER (abandoned) AS abandoned_adds, abandoned_adds / count(*) AS abandoned_share
FROM priced WHERE offered > 0 AND asked > 0 GROUP BY 1, 2
"""

NAME_HISTORY = """
WITH shown AS (
    FROM cart_events WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY product_name = min(product_name) OVER (PARTITION BY product_id, event_timestamp)),
changes AS (SELECT *, product_name IS DISTINCT FROM lag(product_name) OVER (PARTITION BY product_id
                                                                           ORDER BY event_timestamp) AS renamed
            FROM shown),
runs AS (SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY product_id ORDER BY event_timestamp) AS version_number
         FROM changes)
SELECT product_id, version_number, product_name, min(event_timestamp) AS valid_from,
       lead(min(event_timestamp)) OVER (PARTITION BY product_id ORDER BY version_number) AS valid_to,
       count(*) AS event_count
FROM runs GROUP BY 1, 2, 3
"""

PRODUCT_PAIRS = f"""
WITH {_ITEMS_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) FILTER (a.abandoned) AS abandoned_baskets, count(*) / a.support AS confidence_a,
       count(*) / b.support AS confidence_b,
       count(*) * (SELECT count(DISTINCT (session_id, user_id)) FROM items) / (a.support * b.support) AS lift
FROM counted a JOIN counted b USING (session_id, user_id) WHERE a.product_id < b.product_id
GROUP BY 1, 2, a.support, b.support HAVING count(*) >= 3
"""

ABANDONED_ITEMSETS = f"""
WITH RECURSIVE {_ITEMS_CTES},
total AS (SELECT count(DISTINCT (session_id, user_id)) AS n FROM items WHERE abandoned),
held AS (
    SELECT session_id, user_id, [product_id] AS product_ids FROM items WHERE abandoned
    UNION ALL
    SELECT session_id, user_id, list_append(product_ids, product_id)
    FROM held JOIN items USING (session_id, user_id) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= greatest(3, (FROM total) / 5000))
SELECT product_ids, len(product_ids)::INTEGER AS bundle_size, count(*) AS baskets, count(*) / (FROM total) AS share
FROM held WHERE len(product_ids) > 1 GROUP BY product_ids
"""
