"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from cartflow.plans import quality, quality_sql, trends, trends_sql
from tests.support import run_sql, values


@pytest.fixture(params=["awkward_shop", "empty_shop", "large_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, statement):
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def with_estimate_tolerance(rows):
    """Allow estimates to differ by 5% or 2, whichever is larger. Keys, counts and zeros must match exactly."""
    return [
        (
            key,
            count,
            *(n and pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts),
        )
        for key, count, *distinct_counts in rows
    ]


def test_hourly_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(data_dir, trends_sql.EXACT_HOURLY_AUDIENCE)
    assert values(
        trends.approx_hourly_sessions(spark, data_dir)
    ) == with_estimate_tolerance(exact_rows)


def test_rolling_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(data_dir, trends_sql.EXACT_ROLLING_AUDIENCE)
    assert values(
        trends.approx_rolling_abandoners(spark, data_dir)
    ) == with_estimate_tolerance(exact_rows)


def test_weekly_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact_rows = query_exact_rows(data_dir, trends_sql.SORTED_WEEKLY_VALUES)
    values_by_week = dict(exact_rows)
    approx_rows = values(trends.approx_cart_value_percentiles(spark, data_dir))
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:3] for row in approx_rows] == [
        (week, pct, len(values_by_week[week]))
        for week in values_by_week
        for pct in percentiles
    ]
    for week, pct, count, value in approx_rows:
        ranks = range(
            bisect_left(values_by_week[week], value) + 1,
            bisect_right(values_by_week[week], value) + 1,
        )
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= 0.005 * count + 1


def test_heavy_hitters_are_detected_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(data_dir, quality_sql.ROWS_PER_ID)
    exact_counts = {
        (column, value): (count, total) for column, value, count, total in exact_rows
    }
    approx_rows = values(quality.approx_heavy_ids(spark, data_dir))
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.004 * total
    } <= {row[:2] for row in approx_rows}
    for column, value, estimate, total_rows in approx_rows:
        count, total = exact_counts[column, value]
        assert (
            total_rows == total
            and count >= 0.002 * total
            and abs(estimate - count) <= 0.001 * total + 1
        )
