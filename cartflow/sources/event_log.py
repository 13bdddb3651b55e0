"""The event log that producers write to, backed by a Kafka topic or by files containing the same records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow import schemas
from cartflow.algorithms.joins import broadcast_if_small
from cartflow.sources.scratch import materialize
from cartflow.sources.table import Table

# ``monotonically_increasing_id`` stores the row index within each partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class FileLog(Table):
    """A file-backed event log, such as an export of a Kafka topic."""

    schema = schemas.LOG_RECORD
    key = schemas.POSITION_KEY

    def publish(self, payloads: DataFrame) -> None:
        """Append each ``record_value`` as a record.

        Each task writes to the log partition matching its Spark partition id and continues from that partition's
        last offset. This gives unique, contiguous offsets per partition without a global sort.
        """
        records = payloads.select(
            "record_value",
            F.spark_partition_id().alias("record_partition"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias("record_offset"),
            F.current_timestamp().alias("record_timestamp"),
        )
        if self.exists(payloads.sparkSession):
            offset = F.col("record_offset") + F.coalesce(
                F.col("last_offset") + 1, F.lit(0)
            )
            last_offsets = get_last_offsets(self.read(payloads.sparkSession))
            records = records.join(last_offsets, "record_partition", "left").withColumn(
                "record_offset", offset
            )
        self.append(records)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic. ``options``, such as ``maxOffsetsPerTrigger`` and ``minPartitions``, are passed to the connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return reader options that start at the earliest offset and skip offsets already removed by retention.

        A backlog is split into tasks by record count, so the topic's partition count doesn't limit parallelism.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_columns(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, payloads: DataFrame) -> None:
        """Publish each ``record_value`` without a key. Kafka assigns partitions, offsets and timestamps."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        payloads.select(F.col("record_value").alias("value")).write.format(
            "kafka"
        ).options(**options).save()


EventLog = FileLog | KafkaLog


def get_last_offsets(records: DataFrame) -> DataFrame:
    """Materialize each log partition's current ``last_offset``, broadcasting if small to avoid a shuffle on join."""
    return broadcast_if_small(
        materialize(
            records.groupBy("record_partition").agg(
                F.max("record_offset").alias("last_offset")
            )
        )
    )


def get_first_offsets(records: DataFrame) -> dict[int, int]:
    """Return the lowest offset of each log partition."""
    return dict(
        records.groupBy("record_partition").min("record_offset").dropna().collect()
    )


def find_next_offsets(
    records: DataFrame, start_offsets: Mapping[int, int]
) -> dict[int, int]:
    """Return each given partition's last offset plus one, or its start offset if no record is at or after it."""
    predicates = (
        f"(record_partition = {partition} AND record_offset >= {start})"
        for partition, start in start_offsets.items()
    )
    last_offsets = (
        records.filter(" OR ".join(predicates))
        .groupBy("record_partition")
        .max("record_offset")
    )
    return {
        **start_offsets,
        **{
            partition: last_offset + 1
            for partition, last_offset in last_offsets.collect()
        },
    }


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the log record schema, dropping key, topic and headers."""
    return records.select(
        *(
            F.col(name.removeprefix("record_")).alias(name)
            for name in schemas.LOG_RECORD.names
        )
    )
