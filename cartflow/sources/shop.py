"""Registry of a shop's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from cartflow.sources import tables as kinds
from cartflow.sources.event_log import EventLog, FileLog, KafkaLog
from cartflow.sources.scratch import new_scratch_path
from cartflow.sources.table import Table


@dataclass(frozen=True)
class _TableDescriptor:
    """Descriptor that builds a table of the given class and name from the shop's configuration."""

    kind: type[Table]
    name: str

    def __get__(self, shop: Shop | None, owner: type | None = None):
        if shop is None:
            return self
        return self.kind(
            **{
                "location": shop.path(f"{self.name}.parquet"),
                **shop.tables.get(self.name, {}),
            }
        )


@dataclass(frozen=True)
class Shop:
    """A shop's tables, stored as Parquet at ``<root>/<name>.parquet`` by default.

    Set ``tables[name]`` to override a table's location, format or options.
    """

    root: str
    tables: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)
    kafka: KafkaLog | None = None

    log_files = _TableDescriptor(FileLog, "cart_topic")
    raw = _TableDescriptor(kinds.RawTable, "cart_raw")
    quarantine = _TableDescriptor(kinds.QuarantineTable, "rejected_records")
    events = _TableDescriptor(kinds.CleanTable, "cart_events")
    catalog = _TableDescriptor(kinds.ProductCatalog, "product_catalog")

    lake_carts = _TableDescriptor(kinds.CartsTable, "abandoned_carts")
    lake_hourly = _TableDescriptor(kinds.HourlyTable, "hourly_stats")
    carts = _TableDescriptor(kinds.CartsTable, "published_carts")
    hourly = _TableDescriptor(kinds.HourlyTable, "published_hourly_stats")
    session_hours = _TableDescriptor(kinds.SessionHoursTable, "session_hours")
    daily_audience = _TableDescriptor(kinds.DailyAudienceTable, "daily_audience")

    ledger = _TableDescriptor(kinds.RecoveryLedger, "recovery_ledger")
    engagement = _TableDescriptor(kinds.EngagementTable, "recovery_engagement")
    erasure_requests = _TableDescriptor(kinds.ErasureRequests, "erasure_requests")

    bursts = _TableDescriptor(kinds.BurstsTable, "abandoned_bursts")
    overtaken_bursts = _TableDescriptor(kinds.LateBurstsTable, "overtaken_bursts")
    cart_changes = _TableDescriptor(kinds.CartChangesTable, "cart_changes")
    live_carts = _TableDescriptor(kinds.LiveCartsTable, "live_carts")
    hour_outcomes = _TableDescriptor(kinds.HourOutcomesTable, "hour_outcomes")
    category_funnel = _TableDescriptor(kinds.CategoryFunnelTable, "category_funnel")
    due_pushes = _TableDescriptor(kinds.DuePushesTable, "due_pushes")

    def __post_init__(self) -> None:
        # Reject unknown names so that a typo can't silently fall back to the table's default location.
        table_names = sorted(
            attr.name
            for attr in vars(Shop).values()
            if isinstance(attr, _TableDescriptor)
        )
        if unknown_names := set(self.tables) - set(table_names):
            raise ValueError(
                f"unknown tables {sorted(unknown_names)}; choose from {table_names}"
            )

    @classmethod
    def of(cls, source: ShopSource) -> Shop:
        """Return ``source`` if it is already a shop, or create a shop rooted at that path."""
        return source if isinstance(source, Shop) else cls(str(source))

    @classmethod
    def sandbox(cls, spark: SparkSession, prefix: str) -> Shop:
        """Create an empty shop rooted at a unique scratch path."""
        return cls(new_scratch_path(spark, prefix))

    @property
    def log(self) -> EventLog:
        return self.kafka or self.log_files

    @property
    def personal_tables(self) -> dict[str, Table]:
        """Tables containing user IDs or raw payloads, keyed by name. Excludes the event log and erasure requests."""
        tables_by_name = {
            attr.name: getattr(self, name)
            for name, attr in vars(Shop).items()
            if isinstance(attr, _TableDescriptor)
        }
        del tables_by_name["erasure_requests"]
        return {
            name: table
            for name, table in tables_by_name.items()
            if {"user_id", "raw_event"} & set(table.schema.names)
        }

    def reading_from(self, event_log: EventLog) -> Shop:
        """Return a copy of this shop that reads from the given event log."""
        if isinstance(event_log, KafkaLog):
            return replace(self, kafka=event_log)
        return replace(
            self, kafka=None, tables={**self.tables, "cart_topic": asdict(event_log)}
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, colocated with the tables so that they are retained or lost together."""
        return self.path(f"checkpoints/{stream_name}")


ShopSource = Shop | str
