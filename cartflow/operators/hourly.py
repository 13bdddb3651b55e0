"""Session outcomes by UTC hour of day, aggregated across all dates.

Each session id is classified separately in each hour, using only that hour's events. An add at 10:59 that is purchased
at 11:00 counts as abandoned in hour 10 and converted in hour 11, so these figures don't reconcile with the carts table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.funnel import is_abandoned, is_converted
from cartflow.functions.money import percent, sum_amounts, to_money_or_zero
from cartflow.functions.times import hour_of_day
from cartflow.operators.sessions import aggregate_sessions
from cartflow.schemas import HOURLY_STATS


def event_hour() -> Column:
    """Return the event's UTC ``hour`` of day, or null if it has no timestamp."""
    return hour_of_day("event_timestamp").alias("hour")


def session_hours(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate events by session id and ``hour``."""
    return aggregate_sessions(events, *extra_aggs, keys=["session_id", event_hour()])


def _count_outcomes(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("hour").agg(
        F.count("*").alias("total_sessions"),
        F.count_if(is_abandoned()).alias("abandoned_sessions"),
        F.count_if(is_converted()).alias("converted_sessions"),
        to_money_or_zero(sum_amounts(F.when(is_abandoned(), F.col("amount")))).alias(
            "revenue_lost"
        ),
    )


def count_sessions_by_hour(events: DataFrame) -> DataFrame:
    """Count distinct session ids for each hour that has events."""
    return _count_outcomes(session_hours(events)).select("hour", "total_sessions")


def aggregate_abandoned_by_hour(events: DataFrame) -> DataFrame:
    """Count abandoned sessions and sum their value by hour, omitting hours with none."""
    abandoned = session_hours(events).filter(is_abandoned())
    return _count_outcomes(abandoned).select(
        "hour", "abandoned_sessions", "revenue_lost"
    )


def count_converted_by_hour(events: DataFrame) -> DataFrame:
    """Count sessions with a purchase by hour, omitting hours with none."""
    return _count_outcomes(session_hours(events).filter(is_converted())).select(
        "hour", "converted_sessions"
    )


def hourly_stats(sessions: DataFrame) -> DataFrame:
    """Build the hourly table, sorted by hour, from ``session_hours`` output using one aggregation and no joins.

    Events without a timestamp are grouped under a null hour, which has a session count and zeroed outcome metrics.
    """
    outcome_columns = ("abandoned_sessions", "converted_sessions", "revenue_lost")
    return (
        _count_outcomes(sessions)
        .withColumns(
            {
                name: F.when(F.isnull("hour"), 0).otherwise(F.col(name))
                for name in outcome_columns
            }
        )
        .withColumn(
            "abandonment_rate",
            percent(F.col("abandoned_sessions"), F.col("total_sessions")),
        )
        .select(*HOURLY_STATS.names)
        # There are at most 25 rows. A global sort would compute them twice, once just to sample range boundaries.
        .repartition(1)
        .sortWithinPartitions("hour")
    )


def build_hourly_report(stats: DataFrame) -> DataFrame:
    """Build the abandonment-by-hour report from the published hourly table."""
    return stats.drop("converted_sessions").orderBy("hour")
