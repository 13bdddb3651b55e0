"""Tables with row-level upserts and deletes whose cost scales with the change set, not the table size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.algorithms.joins import null_safe_anti_join
from cartflow.sources import files
from cartflow.sources.table import Table

_COMMIT_MARKER = ".done"

# Compact at the lower threshold if the change log is at least a quarter of the table's size, and always at the upper.
_FEW_CHANGE_SETS, _MANY_CHANGE_SETS = 16, 1000


class KeyedTable(Table):
    """A table with one row per ``key``.

    Delta tables use a native MERGE. Plain files are immutable, so they use merge-on-read: updated rows and tombstones
    are appended to ``<table>/_changes`` as numbered change sets. Spark's built-in reader ignores that directory, so
    external readers see the table as of its last replace or compaction. Tables addressed by name have no change log
    and are rewritten in full.
    """

    def amend(self, changes_df: DataFrame, delete: Column | None = None) -> None:
        """Upsert rows by key, or delete the matching row where ``delete`` is true.

        ``changes_df`` must have at most one row per key. The changes are applied atomically.
        """
        spark = changes_df.sparkSession
        changes_df = changes_df.withColumn(
            "_deleted", F.lit(False) if delete is None else delete
        )
        changes_df = changes_df.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema),
            "_deleted",
        )
        self.finish_rewrite(spark)
        if not self.exists(spark):
            self.replace(changes_df.filter("not _deleted"))
        elif self.format == "delta":
            spark.sql(self._merge_statement(), changes=changes_df)
        elif not self.is_folder or files.is_file(spark, self.location):
            self.rewrite(
                spark, lambda existing_df: self._changed(existing_df, changes_df)
            )
        else:
            used_versions = (
                int(path.rpartition("/")[2].removesuffix(_COMMIT_MARKER))
                for path in files.list_children(spark, self._log)
            )
            version = max(used_versions, default=0) + 1
            changes_df.withColumn("_number", F.lit(version)).write.parquet(
                f"{self._log}/{version}"
            )
            files.touch(spark, f"{self._log}/{version}{_COMMIT_MARKER}")

    def upsert(self, changes_df: DataFrame, delete: Column | None = None) -> None:
        """Apply changes and compact the table when needed. Intended for long-running writers such as streams."""
        spark = changes_df.sparkSession
        self.amend(changes_df.hint("rebalance"), delete)
        num_change_sets = len(self._change_sets(spark))
        if num_change_sets >= _FEW_CHANGE_SETS:
            if num_change_sets >= _MANY_CHANGE_SETS or 4 * files.size(
                spark, self._log
            ) >= files.size(spark, self.location):
                self.compact(spark)

    def compact(self, spark: SparkSession) -> None:
        """Merge the change log into the table's base files."""
        self.finish_rewrite(spark)
        if self._change_sets(spark):
            self.rewrite(spark, lambda df: df.hint("rebalance"))

    def append(self, df: DataFrame) -> None:
        """Append rows with new keys, via the change log if there is one so that old tombstones can't mask them."""
        if self._change_sets(df.sparkSession):
            self.amend(df)
        else:
            super().append(df)

    @property
    def _log(self) -> str:
        return f"{self.location.rstrip('/')}/_changes"

    def _change_sets(self, spark: SparkSession) -> list[str]:
        paths = files.list_children(spark, self._log) if self.is_folder else []
        return [
            path.removesuffix(_COMMIT_MARKER)
            for path in paths
            if path.endswith(_COMMIT_MARKER)
        ]

    def _stored(self, spark: SparkSession) -> DataFrame:
        base_df = super()._stored(spark)
        change_set_paths = self._change_sets(spark)
        if not change_set_paths:
            return base_df
        changes_df = spark.read.schema(
            f"{self.schema.toDDL()}, _deleted boolean, _number int"
        ).parquet(*change_set_paths)
        if len(change_set_paths) > 1:
            changes_df = (
                changes_df.groupBy(*self.key)
                .agg(F.max_by(F.struct("*"), "_number").alias("last"))
                .select("last.*")
            )
        return self._changed(base_df, changes_df)

    def _changed(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return null_safe_anti_join(base_df, changes_df, self.key).unionByName(
            self._conform(changes_df.filter("not _deleted"))
        )

    def _merge_statement(self) -> str:
        merge_condition = " AND ".join(
            f"stored.{name} <=> change.{name}" for name in self.key
        )
        return (
            f"MERGE INTO delta.`{self.location}` stored USING {{changes}} change ON {merge_condition} "
            "WHEN MATCHED AND change._deleted THEN DELETE WHEN MATCHED THEN UPDATE SET * "
            "WHEN NOT MATCHED AND NOT change._deleted THEN INSERT *"
        )
