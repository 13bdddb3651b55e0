"""Schema, key and layout definitions for the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow import schemas
from cartflow.functions.funnel import FUNNEL_STEPS, is_event_type
from cartflow.session import TIMESTAMP_STATS_CONFIG, configured
from cartflow.sources import files
from cartflow.sources.keyed_table import KeyedTable
from cartflow.sources.table import Table


class RawTable(Table):
    """Unmodified event log records, with their position in the log."""

    schema = schemas.RAW_RECORD
    key = schemas.POSITION_KEY
    partition_by = "ingestion_date"
    sort_by = "record_offset"


class QuarantineTable(Table):
    """Raw records rejected during cleaning, with the rejection reason."""

    schema = schemas.REJECTED_RECORD


class CleanTable(Table):
    """Typed, deduplicated events. Files are sorted by event time so that merges scan only the relevant days.

    Producers control the event type, and a value that isn't a valid directory name would fail every write. Such
    events go to the null partition, with their type saved in the extra ``unfiled_type`` column and restored on read.
    """

    schema = schemas.CLEAN_EVENT
    key = schemas.EVENT_KEY
    partition_by = "event_type"
    sort_by = "event_timestamp"

    _stored_schema = schemas.STORED_EVENT

    def _as_stored(self, df: DataFrame) -> DataFrame:
        event_type = F.col("event_type")
        is_path_safe = is_event_type(*FUNNEL_STEPS) | event_type.rlike(
            r"\A[A-Za-z0-9][\w-]{0,63}\z"
        )
        return df.withColumns(
            {
                "event_type": F.when(is_path_safe, event_type),
                "unfiled_type": F.when(~is_path_safe, event_type),
            }
        )

    def _as_read(self, df: DataFrame) -> DataFrame:
        null_partition_path = f"{self.location}/event_type=__HIVE_DEFAULT_PARTITION__"
        if "unfiled_type" not in df.columns:
            return self._conform(df)
        if df.isStreaming:
            return self._conform(
                df.withColumn("event_type", F.coalesce("event_type", "unfiled_type"))
            )
        if self.is_folder and not files.exists(df.sparkSession, null_partition_path):
            return self._conform(df.drop("unfiled_type"))
        # Union two scans, because filtering on a coalesced event type would prevent partition pruning.
        null_partition_df = df.filter(F.isnull("event_type")).withColumn(
            "event_type", F.col("unfiled_type")
        )
        return self._conform(
            df.filter(F.isnotnull("event_type")).union(null_partition_df)
        )

    def _write(
        self, df: DataFrame, mode: str, options: Mapping[str, str] | None = None
    ) -> None:
        """Write with timestamp statistics for data skipping in merges and refreshes. Session config takes precedence."""
        spark = df.sparkSession
        with configured(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in TIMESTAMP_STATS_CONFIG.items()
            },
        ):
            super()._write(df, mode, options)


class CartsTable(KeyedTable):
    """Abandoned carts, with a flag for those already processed by recovery."""

    schema = schemas.CART
    key = schemas.CART_KEY


class HourlyTable(Table):
    """Outcomes by hour of day."""

    schema = schemas.HOURLY_STATS


class SessionHoursTable(KeyedTable):
    """Per-session totals feeding the hourly table. ``counted`` is the processing time of the last event included."""

    schema = schemas.SESSION_HOUR
    key = ["session_id", "hour"]


class RecoveryLedger(Table):
    """Append-only log of dispatched recovery actions, which also serves as the outbox for message senders.

    Files are sorted by session so that looking up a few carts reads one page each instead of scanning the table.
    """

    schema = schemas.ACTION
    key = schemas.CART_KEY
    optional = schemas.ACTION_DETAILS.names
    sort_by = "session_id"


class EngagementTable(Table):
    """Open and click events reported by the message provider."""

    schema = schemas.ENGAGEMENT


class ProductCatalog(Table):
    """Current snapshot of the product catalog."""

    schema = schemas.PRODUCT


class ErasureRequests(Table):
    """Users who have requested erasure of their data."""

    schema = schemas.ERASURE_REQUEST


class DailyAudienceTable(Table):
    """One compact sketch per day of the users who abandoned a cart."""

    schema = schemas.DAILY_AUDIENCE


class BurstsTable(Table):
    """Activity bursts that ended with an abandoned cart."""

    schema = schemas.BURST
    key = [*schemas.CART_KEY, "first_event_time"]
    sort_by = "first_event_time"


class LateBurstsTable(Table):
    """Emitted bursts that received more events after the allowed lateness."""

    schema = schemas.SUPERSEDED_BURST


class ProcessedEventsTable(Table):
    """Keys of the events processed by real-time dispatch, with the ID of the micro-batch that processed them."""

    schema = schemas.PROCESSED_EVENT
    key = schemas.EVENT_KEY
    sort_by = "event_timestamp"


class CartChangesTable(Table):
    """Cart state transitions: opened, abandoned, resumed or purchased."""

    schema = schemas.CART_CHANGE
    key = [*schemas.CART_KEY, "changed_at"]
    sort_by = "changed_at"


class LiveCartsTable(KeyedTable):
    """Abandoned carts as of the latest micro-batch."""

    schema = schemas.LIVE_CART
    key = schemas.CART_KEY


class HourOutcomesTable(KeyedTable):
    """Outcomes per hourly window, with the unrounded ``lost_amount`` and the last ``batch_id`` included."""

    schema = schemas.HOUR_OUTCOME
    key = ["hour_start"]


class CategoryFunnelTable(KeyedTable):
    """Funnel counts per category and sliding window."""

    schema = schemas.CATEGORY_WINDOW
    key = ["window_start", "category"]


class ContactJournal(Table):
    """Email, open and click events ingested by the escalation stream."""

    schema = schemas.CONTACT
    partition_by = "week_start"
    sort_by = "at"


class DuePushesTable(Table):
    """Emails that were opened but not clicked before the deadline."""

    schema = schemas.DUE_PUSH
    key = [*schemas.CART_KEY, "dispatched_at"]
    sort_by = "dispatched_at"
