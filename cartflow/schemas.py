"""Explicit schemas and key columns. No job infers a schema from its input."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()
_DATE = DateType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# An unrounded monetary amount; see ``functions.money``.
AMOUNT = _build_schema(exact=DecimalType(38, 0), huge=_DOUBLE)

# A session id can be shared by several users, so sessions and their carts use a composite key.
CART_KEY = ["session_id", "user_id"]
EVENT_KEY = ["user_id", "session_id", "event_type", "event_timestamp"]
POSITION_KEY = ["record_partition", "record_offset"]

LOG_RECORD = _build_schema(
    record_offset=_LONG,
    record_partition=_INT,
    record_value=BinaryType(),
    record_timestamp=_TIMESTAMP,
)

RAW_RECORD = _build_schema(
    record_offset=_LONG,
    record_partition=_INT,
    raw_event=_STRING,
    kafka_timestamp=_TIMESTAMP,
    ingestion_timestamp=_TIMESTAMP,
    layer=_STRING,
    ingestion_date=_DATE,
)

REJECTED_RECORD = _build_schema(
    record_partition=_INT, record_offset=_LONG, raw_event=_STRING, reason=_STRING
)

EVENT = _build_schema(
    user_id=_STRING,
    session_id=_STRING,
    product_id=_STRING,
    product_name=_STRING,
    category=_STRING,
    price=_DOUBLE,
    quantity=_INT,
    event_type=_STRING,
    event_timestamp=_TIMESTAMP,
)

CLEAN_EVENT = _build_schema(*EVENT, layer=_STRING, processed_at=_TIMESTAMP)

STORED_EVENT = _build_schema(*CLEAN_EVENT, unfiled_type=_STRING)

_CART_TOTALS = _build_schema(
    session_id=_STRING,
    user_id=_STRING,
    cart_value=_DOUBLE,
    item_count=_LONG,
    first_add_time=_TIMESTAMP,
    last_event_time=_TIMESTAMP,
)

CART = _build_schema(
    *_CART_TOTALS,
    minutes_inactive=_DOUBLE,
    recovery_sent=BooleanType(),
    abandoned_at=_TIMESTAMP,
)

HOURLY_STATS = _build_schema(
    hour=_INT,
    total_sessions=_LONG,
    abandoned_sessions=_LONG,
    converted_sessions=_LONG,
    abandonment_rate=_DOUBLE,
    revenue_lost=_DOUBLE,
)

# Fields a sender needs to render a message. Each action type populates only those that apply to it.
ACTION_DETAILS = _build_schema(
    message=_STRING,
    cart_value=_DOUBLE,
    minutes_inactive=_DOUBLE,
    abandoned_at=_TIMESTAMP,
    emailed_at=_TIMESTAMP,
    first_opened_at=_TIMESTAMP,
)

ACTION = _build_schema(
    *_build_schema(
        session_id=_STRING,
        user_id=_STRING,
        step=_STRING,
        segment=_STRING,
        channel=_STRING,
        dispatched_at=_TIMESTAMP,
        run_id=_STRING,
    ),
    *ACTION_DETAILS,
)

ENGAGEMENT = _build_schema(
    session_id=_STRING, user_id=_STRING, kind=_STRING, engaged_at=_TIMESTAMP
)

PRODUCT = _build_schema(
    product_id=_STRING, product_name=_STRING, category=_STRING, list_price=_DOUBLE
)

DAILY_AUDIENCE = _build_schema(
    abandoned_date=_DATE, carts=_LONG, users_sketch=BinaryType()
)

BURST = _build_schema(
    session_id=_STRING,
    user_id=_STRING,
    first_event_time=_TIMESTAMP,
    last_event_time=_TIMESTAMP,
    item_count=_LONG,
    cart_value=_DOUBLE,
)

SUPERSEDED_BURST = _build_schema(
    *BURST[:-1], still_abandoned=BooleanType(), late_events=_LONG
)

PROCESSED_EVENT = _build_schema(*(EVENT[name] for name in EVENT_KEY), batch_id=_LONG)

CART_CHANGE = _build_schema(
    session_id=_STRING,
    user_id=_STRING,
    changed_at=_TIMESTAMP,
    state=_STRING,
    item_count=_LONG,
)

LIVE_CART = _CART_TOTALS

SESSION_HOUR = _build_schema(
    session_id=_STRING,
    hour=_INT,
    amount=AMOUNT,
    item_count=_LONG,
    add_count=_LONG,
    checkout_count=_LONG,
    counted=_TIMESTAMP,
)

HOUR_OUTCOME = _build_schema(
    hour_start=_TIMESTAMP,
    total_sessions=_LONG,
    abandoned_sessions=_LONG,
    converted_sessions=_LONG,
    revenue_lost=_DOUBLE,
    lost_amount=AMOUNT,
    batch_id=_LONG,
)

CATEGORY_WINDOW = _build_schema(
    window_start=_TIMESTAMP,
    category=_STRING,
    adds=_LONG,
    checkout_starts=_LONG,
    checkouts=_LONG,
    added_value=_DOUBLE,
)

CONTACT = _build_schema(
    session_id=_STRING, user_id=_STRING, kind=_STRING, at=_TIMESTAMP, week_start=_DATE
)

DUE_PUSH = _build_schema(
    session_id=_STRING,
    user_id=_STRING,
    dispatched_at=_TIMESTAMP,
    first_opened_at=_TIMESTAMP,
    push_due_at=_TIMESTAMP,
)

ERASURE_REQUEST = _build_schema(
    request_id=_LONG, user_id=_STRING, requested_at=_TIMESTAMP
)
