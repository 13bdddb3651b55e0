"""Apply user erasure requests to the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from cartflow.algorithms.joins import estimated_bytes
from cartflow.operators.erasure import (
    holds_shoppers,
    get_requested_ids,
    without_shoppers,
)
from cartflow.sources.table import Table

log = logging.getLogger(__name__)


def erase_users(requests_df: DataFrame, tables: Mapping[str, Table]) -> dict[str, int]:
    """Delete all rows for each requested ``user_id``, and return the deleted row count for each table that exists.

    Tables are rewritten sequentially, each via a staging copy, so an interrupted run never loses or duplicates other
    rows and a rerun completes the erasure. Nothing is written if no rows match.
    """
    spark = requests_df.sparkSession
    ids_df = get_requested_ids(requests_df)
    deleted_counts = {}
    size_bytes = ids_df.agg(estimated_bytes(ids_df)).first()[0]
    drop_users = partial(without_shoppers, ids=ids_df, size=size_bytes)
    is_affected = partial(holds_shoppers, ids=ids_df, size=size_bytes)
    for name, table in tables.items():
        if table.exists(spark):
            deleted_counts[name] = table.purge(spark, drop_users, is_affected)
            log.info("erased %d rows from %s", deleted_counts[name], table.location)
    return deleted_counts
