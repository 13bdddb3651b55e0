"""SQL equivalents of the data quality checks."""

from cartflow.plans.shared_sql import CLEANED_RAW_CTES

STAGE_ROW_COUNTS = """
SELECT 'cart_topic' AS table_name, count(*) AS row_count, max(record_timestamp) AS latest_time FROM cart_topic
UNION ALL SELECT 'cart_raw', count(*), max(ingestion_timestamp) FROM cart_raw
UNION ALL SELECT 'cart_events', count(*), max(processed_at) FROM cart_events
UNION ALL SELECT 'published_carts', count(*), max(abandoned_at) FROM published_carts
UNION ALL SELECT 'recovery_ledger', count(*), max(dispatched_at) FROM recovery_ledger
"""

MISSING_OFFSET_RANGES = """
WITH landed AS (SELECT record_partition, record_offset, min(kafka_timestamp) AS taken FROM cart_raw GROUP BY ALL)
SELECT record_partition, lag(record_offset) OVER w + 1 AS first_missing, record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER w - 1 AS missing, lag(taken) OVER w AS time_before, taken AS time_after
FROM landed WINDOW w AS (PARTITION BY record_partition ORDER BY record_offset) QUALIFY missing > 0
"""

ARRIVAL_DELAYS = f"""
WITH {CLEANED_RAW_CTES},
delays AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', kafka_timestamp))) AS hour_start,
           (epoch_us(kafka_timestamp) - epoch_us(event_timestamp)) / 1e6 AS delay,
           (epoch_us(ingestion_timestamp) - epoch_us(kafka_timestamp)) / 1e6 AS landing
    FROM parsed)
SELECT hour_start, count(*) AS records, count(delay) AS timed, count(*) FILTER (delay > 600) AS late,
       list(delay ORDER BY delay)[(count(delay) * 50 + 99) // 100] AS median_delay,
       list(delay ORDER BY delay)[(count(delay) * 95 + 99) // 100] AS p95_delay, max(landing) AS max_landing_delay
FROM delays GROUP BY hour_start
"""

CLOCK_SKEW = f"""
WITH {CLEANED_RAW_CTES},
delays AS (SELECT session_id, user_id, kafka_timestamp, epoch_us(kafka_timestamp) - epoch_us(event_timestamp) AS delay
           FROM parsed WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT session_id, user_id, count(*) AS records, min(kafka_timestamp) AS first_seen, -min(delay) / 1e6 AS seconds_ahead
FROM delays GROUP BY session_id, user_id
HAVING seconds_ahead > 600 OR seconds_ahead < -600
       AND 2 * (max(delay) - min(delay)) < epoch_us(max(kafka_timestamp)) - epoch_us(min(kafka_timestamp))
"""

PAYLOAD_FIELDS = f"""
WITH {CLEANED_RAW_CTES},
members AS (SELECT kafka_timestamp, member.key AS member_name, member.type AS kind FROM objects, json_each(body) member)
SELECT member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS records, count(*) / (SELECT count(body) FROM objects) AS share,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       member_name IN ('user_id', 'session_id', 'product_id', 'product_name', 'category', 'price', 'quantity',
                       'event_type', 'timestamp') AS in_schema
FROM members GROUP BY 1, 2
"""

EVENT_CHECKS = """
WITH counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (user_id = '' OR session_id = '') AS empty_id,
           count(*) FILTER (event_type NOT IN ('page_view', 'add_to_cart', 'cart_view', 'checkout_start',
                                               'checkout_complete')) AS unknown_type,
           count(*) FILTER (event_timestamp IS NULL) AS no_time,
           count(*) FILTER (event_timestamp > processed_at) AS future_time,
           count(*) FILTER (price IS NULL OR NOT isfinite(price) OR price <= 0) AS bad_price,
           count(*) FILTER (quantity IS NULL OR quantity < 1) AS bad_quantity,
           count(*) FILTER (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_catalog))
               AS unlisted_product,
           count(*) FILTER (session_id IN (SELECT session_id FROM cart_events GROUP BY 1
                                           HAVING count(DISTINCT user_id) > 1)) AS shared_session
    FROM cart_events)
SELECT check_name, failed, CASE WHEN total > 0 THEN failed / total ELSE 0 END AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total) INTO NAME check_name VALUE failed)
"""

PRODUCT_COLLISIONS = f"""
WITH {CLEANED_RAW_CTES}
SELECT user_id, session_id, event_type, event_timestamp, list_sort(list_distinct(list(product_id))) AS product_ids,
       count(*) AS records
FROM keyed GROUP BY ALL HAVING count(DISTINCT product_id) > 1
"""

ROWS_PER_ID = """
SELECT name, value, count(*), (SELECT count(*) FROM cart_events) AS total
FROM (UNPIVOT cart_events ON user_id, session_id, product_id) GROUP BY 1, 2
"""
