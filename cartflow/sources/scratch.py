"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="cartflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/cartflow/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute rows once and checkpoint them, so that later passes, and lost executors, don't redo the work."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get
