"""Base class for reading and writing tables with a declared schema, in any format with a Spark connector."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from secrets import randbits
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartflow.algorithms.joins import (
    covering_ids,
    covering_ranges,
    skew_safe_join,
    filter_seen,
    unseen,
)
from cartflow.sources import files
from cartflow.sources.scratch import materialize, get_scratch_root

CATALOG = "catalog"

# Connectors that address a table by name, mapped to their table name option.
_TABLE_NAME_OPTIONS = {"jdbc": "dbtable", "bigquery": "table"}

# Formats that support atomic overwrites natively.
_TRANSACTIONAL_FORMATS = {"delta", "bigquery"}

# Marker files in a staging directory. The first two commit the staged data as a full-table or per-partition
# overwrite; the third records that a later run has already applied it.
_WHOLE = "replaces-table"
_PARTITIONS = "replaces-partitions"
_APPLIED = "applied"

# Task output goes to a temporary directory named after this attempt ID, which defaults to 0. Without a unique ID,
# a job would also commit the files left there by a killed job, duplicating those rows.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"

Transform = Callable[[DataFrame], DataFrame]


def _may_have_hidden_rows(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory may contain superseded or uncommitted rows that are invisible to readers."""
    names = (path.rpartition("/")[2] for path in files.list_children(spark, directory))
    return any(
        name.startswith(("_changes", "_temporary", ".spark-staging")) for name in names
    )


@dataclass(frozen=True)
class Table:
    """A table's storage location and format. Subclasses declare its schema, key and layout.

    ``location`` is a URI for file formats such as ``parquet`` and ``delta``, and a table name for ``catalog``,
    ``jdbc`` and ``bigquery``. ``options`` are passed to the connector. Assumes a single writer at a time.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    schema: ClassVar[StructType]
    key: ClassVar[list[str]] = []
    optional: ClassVar[list[str]] = []
    partition_by: ClassVar[str | None] = None
    sort_by: ClassVar[str | None] = None

    @property
    def is_folder(self) -> bool:
        return self.format != CATALOG and self.format not in _TABLE_NAME_OPTIONS

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists. Tables in an external database are assumed to be provisioned."""
        if self.format in _TABLE_NAME_OPTIONS:
            return True
        table_exists = (
            files.exists(spark, self.location)
            if self.is_folder
            else spark.catalog.tableExists(self.location)
        )
        return table_exists or self._unfinished_rewrite(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its declared schema. After an interrupted rewrite, return the rewritten rows."""
        pending_rewrite = self._unfinished_rewrite(spark)
        if pending_rewrite is None:
            return self._stored(spark)
        staging_dir, scope = pending_rewrite
        staged_df = self._staged(spark, staging_dir)
        if scope == _WHOLE:
            return staged_df
        return staged_df.unionByName(
            self._by_staged_partition(self._stored(spark), staging_dir, "anti")
        )

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        if self.exists(spark):
            return self.read(spark)
        return spark.range(0).limit(0).to(self.schema)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the table from the beginning. Options such as ``maxFilesPerTrigger`` limit the input rate."""
        reader = spark.readStream.options(**self.options)
        if self.format == CATALOG:
            return self._as_read(reader.table(self.location))
        location = self.location
        if files.is_file(spark, location):
            # The file stream source rejects a single-file path, so use a glob that matches only that file.
            parent_dir, separator, filename = location.rpartition("/")
            location = f"{parent_dir}{separator}{{{filename}}}"
        return self._as_read(self._declare(reader).load(location))

    def append(self, df: DataFrame) -> None:
        """Append rows without interfering with an in-progress rewrite of other partitions."""
        spark = df.sparkSession
        if self.is_folder and files.is_file(spark, self.location):
            raise ValueError(
                f"{self.location} is a single file, but a table that is appended to must be a folder"
            )
        staging_dir, scope = self._unfinished_rewrite(spark) or (None, None)
        if scope == _WHOLE or (
            scope == _PARTITIONS
            and not self._by_staged_partition(df, staging_dir, "semi").isEmpty()
        ):
            self.finish_rewrite(spark)
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. If this fails before committing, readers still see the old rows."""
        spark = df.sparkSession
        self.finish_rewrite(spark)
        if self.format not in _TRANSACTIONAL_FORMATS and self.exists(spark):
            self._stage_and_overwrite(df, _WHOLE)
        else:
            self._overwrite(df, _WHOLE)

    def missing(self, df: DataFrame, among: Column | None = None) -> DataFrame:
        """Return the rows whose key isn't in the table. ``among`` filters the existing rows to compare against.

        This stays cheap for a small batch against a large table: the scan is pruned to the sort column ranges that
        the batch covers, and the batch's keys are broadcast if they fit, to avoid shuffling the table.
        """
        if not self.exists(df.sparkSession):
            return df
        df = materialize(df)
        return unseen(
            df,
            self._stored_near(df).filter(F.lit(True) if among is None else among),
            self.key,
        )

    def present(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is already in the table, with the same optimizations as ``missing``."""
        df = materialize(df)
        return filter_seen(df, self._stored_near(df), self.key)

    def insert_missing(self, df: DataFrame) -> None:
        """Append the rows whose key isn't in the table. Idempotent, even after an interrupted run."""
        self.append(self.missing(df))

    def rewrite(
        self,
        spark: SparkSession,
        transform: Transform,
        partitions: list | None = None,
        arrange: Transform | None = None,
    ) -> None:
        """Overwrite the table with ``transform`` applied to its rows, without data loss if interrupted.

        The new rows are fully staged before they overwrite the old ones. If the overwrite is interrupted, ``read``
        uses the staged data and the next write completes it. For path-based tables, ``partitions`` limits which
        partitions are read and written. ``arrange`` controls the output file layout.
        """
        self.finish_rewrite(spark)
        existing_df = self.read_or_empty(spark)
        scope = _WHOLE
        if partitions is not None and self.is_folder:
            existing_df = existing_df.filter(F.col(self.partition_by).isin(partitions))
            scope = _PARTITIONS
        self._stage_and_overwrite(transform(existing_df), scope, arrange)

    def purge(
        self,
        spark: SparkSession,
        filter_rows: Callable[..., DataFrame],
        is_affected: Callable[[DataFrame], bool],
    ) -> int:
        """Physically delete the rows that ``filter_rows`` drops, and return the number deleted.

        This also covers data invisible to readers: superseded rows, uncommitted files from killed writes, and staged
        data from interrupted runs. Staged data gets the same filter and retains all other rows.

        Counting needs no extra pass. ``is_affected(df)`` checks whether any row must be deleted, and
        ``filter_rows(df, report=...)`` observes the ``removed`` metric while the remaining rows are staged.
        """
        self.finish_rewrite(spark)
        removed_count = 0
        if is_affected(self.read(spark)):
            observation = Observation()
            self.rewrite(spark, lambda df: filter_rows(df, report=observation))
            removed_count = observation.get["removed"]
        elif self.is_folder and _may_have_hidden_rows(spark, self.location):
            self.rewrite(spark, filter_rows)
        for staging_dir in files.list_children(spark, self._staging_area(spark)):
            data_dir = f"{staging_dir}/rows"
            if files.exists(spark, data_dir) and (
                _may_have_hidden_rows(spark, data_dir)
                or is_affected(self._staged(spark, staging_dir))
            ):
                materialize(filter_rows(self._staged(spark, staging_dir))).write.mode(
                    "overwrite"
                ).parquet(data_dir)
        return removed_count

    def finish_rewrite(self, spark: SparkSession) -> None:
        """Complete an interrupted rewrite, if any. Its staging directory is marked as applied and retained."""
        pending_rewrite = self._unfinished_rewrite(spark)
        if pending_rewrite is not None:
            staging_dir, scope = pending_rewrite
            self._overwrite(self._staged(spark, staging_dir), scope)
            files.touch(spark, f"{staging_dir}/{_APPLIED}")

    def _stored_near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the existing rows that share a key with ``df``, which must be materialized."""
        existing_df = self.read_or_empty(df.sparkSession)
        if self.sort_by not in self.key:
            return existing_df
        build_predicate = (
            covering_ids
            if isinstance(self.schema[self.sort_by].dataType, StringType)
            else covering_ranges
        )
        return existing_df.filter(build_predicate(df, self.sort_by))

    def _stage_and_overwrite(
        self, df: DataFrame, scope: str, arrange: Transform | None = None
    ) -> None:
        spark = df.sparkSession
        with files.working_folder(spark, self._staging_area(spark)) as staging_dir:
            self._conform(df).write.parquet(f"{staging_dir}/rows")
            files.touch(spark, f"{staging_dir}/{scope}")
            staged_df = self._staged(spark, staging_dir)
            self._overwrite(arrange(staged_df) if arrange else staged_df, scope)

    def _staging_area(self, spark: SparkSession) -> str:
        if self.is_folder:
            return f"{self.location.rstrip('/')}.staging"
        table_id = f"{self.format} {self.options.get('url', '')} {self.location}"
        return f"{get_scratch_root(spark)}/cartflow/staging-{sha256(table_id.encode()).hexdigest()}"

    def _unfinished_rewrite(self, spark: SparkSession) -> tuple[str, str] | None:
        for staging_dir in files.list_children(spark, self._staging_area(spark)):
            markers = {
                path.rpartition("/")[2]
                for path in files.list_children(spark, staging_dir)
            }
            scopes = markers & {_WHOLE, _PARTITIONS}
            if scopes and _APPLIED not in markers:
                return staging_dir, scopes.pop()
        return None

    def _staged(self, spark: SparkSession, staging_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")

    def _by_staged_partition(
        self, df: DataFrame, staging_dir: str, how: str
    ) -> DataFrame:
        """Return the rows inside ("semi") or outside ("anti") the staged partitions."""
        partitions_df = materialize(
            self._staged(df.sparkSession, staging_dir)
            .select(self.partition_by)
            .distinct()
        )
        return skew_safe_join(df, partitions_df, [self.partition_by], how)

    def _stored(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(**self._connector_options())
        if self.format == CATALOG:
            return self._as_read(reader.table(self.location))
        return self._as_read(
            self._declare(reader).load(self.location if self.is_folder else None)
        )

    def _declare(self, reader):
        """Set the reader's format, plus an explicit schema for plain file sources, which have no table schema.

        Spark moves the partition column last once it discovers a partition. Declaring it last keeps the column order
        stable for a stream that starts on an empty table.
        """
        if not self.is_folder or self.format == "delta":
            return reader.format(self.format)
        columns = sorted(
            self._stored_schema, key=lambda column: column.name == self.partition_by
        )
        return reader.format(self.format).schema(StructType(columns))

    def _connector_options(self) -> dict[str, str]:
        table_name_option = (
            {_TABLE_NAME_OPTIONS[self.format]: self.location}
            if self.format in _TABLE_NAME_OPTIONS
            else {}
        )
        return {**self.options, **table_name_option}

    @property
    def _stored_schema(self) -> StructType:
        """The physical schema. Partitioned tables can override it together with ``_as_stored`` and ``_as_read``."""
        return self.schema

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _as_read(self, df: DataFrame) -> DataFrame:
        return self._conform(df)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the declared schema. Raise if a required column is missing."""
        if (
            missing_columns := set(self.schema.names)
            - set(self.optional)
            - set(df.columns)
        ):
            raise ValueError(
                f"rows of {self.location} lack the columns {sorted(missing_columns)}"
            )
        return df.to(self.schema)

    def _overwrite(self, df: DataFrame, scope: str) -> None:
        options = {}
        if self.partition_by and self.format not in _TABLE_NAME_OPTIONS:
            options["partitionOverwriteMode"] = (
                "static" if scope == _WHOLE else "dynamic"
            )
        if self.format == "delta" and scope == _WHOLE:
            options["overwriteSchema"] = "true"
        if self.format == "jdbc" and "truncate" not in self.options:
            # Spark would otherwise drop the provisioned table, losing its column types, indexes and grants.
            options["truncate"] = "true"
        self._write(df, "overwrite", options)

    def _write(
        self, df: DataFrame, mode: str, options: Mapping[str, str] | None = None
    ) -> None:
        partition_columns = (
            [self.partition_by]
            if self.partition_by and self.format not in _TABLE_NAME_OPTIONS
            else []
        )
        df = (
            self._as_stored(self._conform(df))
            if partition_columns
            else self._conform(df)
        )
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, self.sort_by)
        writer = df.write.mode(mode).options(
            **{**self._connector_options(), **(options or {})}
        )
        if partition_columns:
            writer = writer.partitionBy(*partition_columns)
        if self.format == CATALOG:
            writer.saveAsTable(self.location)
        elif self.is_folder:
            writer.option(_ATTEMPT_OPTION, randbits(31)).format(self.format).save(
                self.location
            )
        else:
            writer.format(self.format).save(None)
