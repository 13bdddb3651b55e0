"""Common table expressions (CTEs) shared by the SQL queries.

The queries run in DuckDB against views named after the tables. They favour readability over performance and serve
as an independent check of the Spark code.
"""

# ``ev`` extends each event with an exact ``amount``, its UTC timestamp and its 1-based funnel ``step``.
_EVENTS_CTE_TEMPLATE = """ev AS (
    SELECT *, CASE WHEN isfinite(price) THEN price::DECIMAL(27, 8) * quantity END AS amount,
           timezone('UTC', event_timestamp) AS utc,
           list_position(['page_view', 'add_to_cart', 'cart_view', 'checkout_start', 'checkout_complete'],
                         event_type) AS step
    FROM {source})"""

_EVENTS_TO_SESSIONS_CTE = """sessions AS (
    SELECT session_id, user_id, count(*) AS item_count,
           round(sum(amount), 2)::DOUBLE AS cart_value,
           sum(amount) FILTER (event_type = 'add_to_cart') AS added,
           min(event_timestamp) AS first_time, max(event_timestamp) AS last_time,
           min(event_timestamp) FILTER (event_type = 'add_to_cart') AS first_add,
           min(event_timestamp) FILTER (event_type = 'checkout_complete') AS first_purchase,
           count(*) FILTER (event_type = 'add_to_cart') AS add_count,
           count(*) FILTER (event_type = 'checkout_start') AS attempts,
           count(*) FILTER (event_type = 'checkout_complete') AS checkout_count,
           checkout_count > 0 AS purchased, add_count > 0 AND checkout_count = 0 AS abandoned
    FROM ev GROUP BY session_id, user_id)"""


def build_events_cte(source: str) -> str:
    return _EVENTS_CTE_TEMPLATE.format(source=source)


def build_sessions_ctes(source: str) -> str:
    return f"{build_events_cte(source)},\n{_EVENTS_TO_SESSIONS_CTE}"


def build_cleaning_ctes(source: str) -> str:
    """Build the ``parsed``, ``keyed`` and ``cleaned`` CTEs that parse, validate and deduplicate ``raw_event`` values."""
    return rf"""objects AS (
    SELECT *, CASE WHEN json_valid(raw_event) AND regexp_matches(raw_event, '^\s*\{{') THEN raw_event END AS body
    FROM {source}),
parsed AS (
    SELECT *, body ->> 'user_id' AS user_id, body ->> 'session_id' AS session_id,
           body ->> 'product_id' AS product_id, body ->> 'product_name' AS product_name,
           body ->> 'category' AS category,
           CASE WHEN json_type(body, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR (body ->> 'price') IN ('NaN', 'Infinity', '-Infinity')
                THEN (body ->> 'price')::DOUBLE END AS price,
           CASE WHEN json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity,
           body ->> 'event_type' AS event_type,
           CASE WHEN json_type(body, 'timestamp') IN ('BIGINT', 'UBIGINT')
                THEN to_timestamp((body ->> 'timestamp')::BIGINT)
                WHEN regexp_matches(body ->> 'timestamp', 'T.*(Z|[+-]\d\d:\d\d)$')
                THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)
                ELSE timezone('UTC', try_cast(body ->> 'timestamp' AS TIMESTAMP)) END AS event_timestamp
    FROM objects),
keyed AS (FROM parsed WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL),
cleaned AS (
    SELECT {EVENT_COLUMNS} FROM keyed
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, event_type, event_timestamp
                               ORDER BY product_id, product_name, category, price, quantity) = 1)"""


EVENT_COLUMNS = "user_id, session_id, product_id, product_name, category, price, quantity, event_type, event_timestamp"
EVENTS_CTE = build_events_cte("cart_events")
SESSIONS_CTES = build_sessions_ctes("cart_events")
CLEANED_RAW_CTES = build_cleaning_ctes("cart_raw")
CLEANED_LOG_CTES = build_cleaning_ctes(
    "(SELECT decode(record_value) AS raw_event, record_timestamp FROM cart_topic)"
)

# Cleaned raw events whose key is not yet in the clean table.
NEW_EVENTS_CTES = f"""{CLEANED_RAW_CTES},
new_events AS (
    FROM cleaned n ANTI JOIN cart_events o
    ON (n.user_id, n.session_id, n.event_type) = (o.user_id, o.session_id, o.event_type)
       AND n.event_timestamp IS NOT DISTINCT FROM o.event_timestamp)"""

VALUE_SEGMENT_EXPR = """CASE WHEN cart_value > 100 AND NOT isnan(cart_value) THEN 'discount'
                   WHEN cart_value < 30 THEN 'urgency' ELSE 'standard' END"""
CHANNEL_EXPR = "CASE segment WHEN 'urgency' THEN 'push' ELSE 'email' END"
