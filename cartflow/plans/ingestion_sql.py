"""SQL equivalents of the ingestion queries. Columns derived from wall-clock time are omitted."""

from cartflow.plans.shared_sql import (
    CLEANED_RAW_CTES,
    EVENT_COLUMNS,
    NEW_EVENTS_CTES,
    build_cleaning_ctes,
)

LANDED_RECORDS = """
SELECT record_offset, record_partition, decode(record_value) AS raw_event, record_timestamp AS kafka_timestamp,
       'bronze' AS layer
FROM cart_topic
"""

BACKFILLED_RECORDS = """
SELECT record_offset, record_partition, decode(record_value) AS raw_event, record_timestamp AS kafka_timestamp,
       TIMESTAMPTZ '2025-04-24 06:00:00+00' AS ingestion_timestamp, 'bronze' AS layer,
       DATE '2025-04-24' AS ingestion_date
FROM cart_topic ANTI JOIN cart_raw USING (record_partition, record_offset)
"""

REPLAYED_EVENTS = f"SELECT {EVENT_COLUMNS} FROM cart_events"

PARSED_EVENTS = f"WITH {CLEANED_RAW_CTES} SELECT record_partition, record_offset, {EVENT_COLUMNS} FROM parsed"

CLEANING_AUDIT = f"""
WITH {CLEANED_RAW_CTES},
counts AS (SELECT (SELECT count(*) FROM cart_raw) AS rows_read, (SELECT count(*) FROM parsed) AS rows_parsed,
                  (SELECT count(*) FROM keyed) AS rows_with_keys, (SELECT count(*) FROM cleaned) AS rows_after_dedup)
SELECT *, rows_parsed - rows_with_keys AS dropped_null_keys, rows_with_keys - rows_after_dedup AS dropped_duplicates
FROM counts
"""

REBUILT_EVENTS = f"WITH {CLEANED_RAW_CTES} SELECT *, 'silver' AS layer FROM cleaned"

MERGED_EVENTS = f"""
WITH {NEW_EVENTS_CTES}
FROM cart_events UNION ALL SELECT *, 'silver', TIMESTAMPTZ '2025-04-19 06:00:00+00' FROM new_events
"""

REJECTED_RECORDS = rf"""
WITH {CLEANED_RAW_CTES}
SELECT record_partition, record_offset, raw_event,
       CASE WHEN raw_event IS NULL OR regexp_full_match(raw_event, '[ \t\r\n]*') THEN 'empty'
            WHEN body IS NULL THEN 'not_an_object' WHEN user_id IS NULL THEN 'no_user_id'
            WHEN session_id IS NULL THEN 'no_session_id' ELSE 'no_event_type' END AS reason
FROM parsed WHERE user_id IS NULL OR session_id IS NULL OR event_type IS NULL
"""

REPAIRED_EVENTS = rf"""
WITH rejected AS (SELECT raw_event FROM ({REJECTED_RECORDS}) WHERE json_valid(raw_event)),
elements AS (
    SELECT unnest(CASE WHEN regexp_matches(raw_event, '^\s*\[') THEN raw_event ->> '$[*]' ELSE [raw_event] END)
           AS raw_event
    FROM rejected),
{build_cleaning_ctes("elements")},
mended AS (
    SELECT * REPLACE (coalesce(user_id, body ->> 'userId') AS user_id,
                      coalesce(session_id, body ->> 'sid') AS session_id,
                      coalesce(quantity, CASE WHEN json_type(body, 'qty') IN ('BIGINT', 'UBIGINT')
                                              THEN try_cast(body ->> 'qty' AS INTEGER) END) AS quantity)
    FROM parsed)
SELECT {EVENT_COLUMNS} FROM mended n ANTI JOIN cart_events o
ON (n.user_id, n.session_id, n.event_type) = (o.user_id, o.session_id, o.event_type)
   AND n.event_timestamp IS NOT DISTINCT FROM o.event_timestamp
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, session_id, event_type, event_timestamp
                           ORDER BY product_id, product_name, category, price, quantity) = 1
"""
