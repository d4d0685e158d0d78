"""Tests comparing sketch-based estimates with exact results computed in pandas."""

import math
from datetime import date

import pytest

from stridelake.datasets import ACTIVITY, SLEEP
from stridelake.jobs import checks
from tests.comparing import run_reference_query, query_to_pandas, collect_sorted
from tests.odd_tables import SHARED_ID


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    """Assert that the estimate lies among the values ranked within `rank_error` of `quantile`."""
    sorted_values, n = sorted(values), len(values)
    low = math.floor((quantile - rank_error) * n)
    high = math.ceil((quantile + rank_error) * n) + 1
    assert sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, n) - 1]


def test_heavy_hitter_estimates_are_within_error_bounds(spark, larger_snapshot):
    exact_counts = query_to_pandas(
        "SELECT id FROM raw_activity", larger_snapshot
    ).id.value_counts()
    total = exact_counts.sum()
    heavy_hitters = checks.heavy_user_ids_approx(spark, larger_snapshot).collect()
    reported_ids = {row.user_id for row in heavy_hitters}
    assert SHARED_ID in reported_ids
    assert reported_ids >= set(exact_counts.index[exact_counts > total / 100])
    assert reported_ids <= set(exact_counts.index[exact_counts >= total / 200])
    for row in heavy_hitters:
        assert row.total_rows == total
        assert row.estimated_rows == pytest.approx(
            exact_counts[row.user_id], abs=total / 200
        )


def test_column_profiles_are_within_error_bounds(spark, larger_snapshot):
    staged_tables = {
        ACTIVITY.view: run_reference_query("stg_daily_activity", larger_snapshot),
        SLEEP.view: run_reference_query("stg_sleep", larger_snapshot),
    }
    profiles = checks.column_profile_approx(spark, larger_snapshot).collect()
    assert [
        row.column_name for row in profiles
    ] == ACTIVITY.measure_names + SLEEP.measure_names
    for row in profiles:
        column = staged_tables[row.model][row.column_name]
        values = [float(value) for value in column.drop_null().to_pylist()]
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert row.distinct_values == approx_count(len(set(values)))
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_quantile(estimate, values, quantile, 0.001)


def test_empty_column_profile_has_zero_counts_and_null_stats(spark, empty_snapshot):
    profiles_df = checks.column_profile_approx(spark, empty_snapshot).drop(
        "model", "column_name"
    )
    assert collect_sorted(profiles_df) == [(0, 0, None, None, 0, None, None, None)] * 10
