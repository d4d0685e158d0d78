"""Test the marts on small inputs with hand-calculated expected results."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stridelake.analytics.cohort import Cohort, daily_trend, latest_kpi
from stridelake.datasets import ACTIVITY
from stridelake.models import adhoc, incremental
from stridelake.models.baselines import compute_deviations, compute_user_baselines
from stridelake.models.build import (
    MARTS,
    build_models,
    describe_models,
    read_stored_models,
)
from stridelake.models.daily import (
    build_daily_summary,
    compute_health_metrics,
    union_activity_and_sleep,
    summarize_totals,
)
from stridelake.models.staging import log_parse_failures
from stridelake.models.volume import detect_calendar_anomalies, detect_volume_anomalies
from stridelake.session import create_dataframe
from stridelake.sources.tables import MissingTableError
from tests import odd_tables
from tests.comparing import assert_same_rows, collect_sorted
from tests.samples import (
    make_activity_row,
    march_timestamp,
    march_date,
    make_sleep_row,
    make_staged_activity,
    make_staged_sleep,
    table,
)


def make_daily_counts(spark, counts_by_day: dict[int, int]):
    rows = [("a", march_date(day), count) for day, count in counts_by_day.items()]
    return create_dataframe(
        spark, rows, "series string, metric_date date, row_count bigint"
    )


@pytest.fixture
def loads():
    """Split the edge-case activity and sleep rows into three batches that each span all dates."""
    tables = odd_tables.build_edge_case_tables()
    return [(tables["raw_activity"][n::3], tables["raw_sleep"][n::3]) for n in range(3)]


def test_health_metrics_include_same_day_sleep_and_efficiency(spark):
    activity_rows = [
        make_activity_row(1001, "01/20/2026", 8450, 6.2, (32, 18, 210, 610), 2350)
    ]
    sleep_rows = [
        make_sleep_row(1001, "01/20/2026 12:00:00 AM", 420, 465),
        make_sleep_row(1001, march_date(1), 1, 1),
    ]
    summary_df = build_daily_summary(
        make_staged_activity(spark, activity_rows), make_staged_sleep(spark, sleep_rows)
    )
    (row,) = collect_sorted(
        compute_health_metrics(summary_df).drop("user_id", "activity_date")
    )
    assert row[:7] == (8450, Decimal("6.20"), 32, 18, 210, 610, 2350)
    assert row[7:] == (1, 420, 465, 0.9032, "1001-2026-01-20")


def test_baseline_is_median_of_first_14_active_days(spark):
    rows = [
        make_activity_row(1, march_date(day), 100 * day if day % 2 else 0)
        for day in range(1, 41)
    ]
    activity_df = make_staged_activity(
        spark,
        [*rows, make_activity_row(1, None, 1), make_activity_row(2, march_date(1), 0)],
    )
    baselines_df = compute_user_baselines(activity_df)
    assert collect_sorted(baselines_df) == [
        (1, march_date(1), march_date(27), 14, 1400.0)
    ]

    deviations = {
        row[:2]: row[-3:]
        for row in collect_sorted(compute_deviations(activity_df, baselines_df))
    }
    assert deviations[1, march_date(26)] == (0.0, -1400.0, True)
    assert deviations[1, march_date(35)] == (2.5, 2100.0, False)
    assert deviations[2, march_date(1)] == (None, None, False)


@pytest.mark.parametrize(
    "count, flagged", [(13, False), (14, True), (7, False), (6, True)]
)
def test_volume_is_flagged_only_when_deviation_exceeds_30_percent(
    spark, count, flagged
):
    baseline_counts = dict.fromkeys(range(1, 8), 10)
    result = collect_sorted(
        detect_volume_anomalies(
            make_daily_counts(spark, {0: 999, **baseline_counts, 50: count})
        )
    )
    assert result[0] == (march_date(0), 999, None, False)
    assert result[-1] == (march_date(50), count, 10.0, flagged)


def test_calendar_anomaly_detection_flags_missing_day(spark):
    result_df = detect_calendar_anomalies(
        make_daily_counts(spark, {1: 10, 3: 10}), "series"
    )
    assert collect_sorted(
        result_df, "metric_date", "row_count", "row_count_anomaly_flag"
    ) == [
        (march_date(1), 10, False),
        (march_date(2), 0, True),
        (march_date(3), 10, False),
    ]


def test_parse_failure_counts_exclude_null_inputs(spark):
    rows = [
        make_activity_row(1, "soon", 1, float("nan")),
        make_activity_row(1, "", 1),
        make_activity_row(1, None, None, None),
    ]
    failure_counts = log_parse_failures(table(spark, "raw_activity", rows), ACTIVITY)
    assert failure_counts == {"activity_date": 2, "total_distance": 1}


def test_build_requires_both_landing_tables(spark, warehouse):
    warehouse["daily_activity"].replace(table(spark, "raw_activity", []))
    with pytest.raises(MissingTableError):
        build_models(warehouse)
    assert warehouse.names() == ["daily_activity"]


def test_rebuild_overwrites_models_and_is_visible_to_sql(spark, warehouse):
    warehouse["sleep"].replace(
        table(spark, "raw_sleep", [make_sleep_row(1, march_date(1), 400, 500)])
    )
    for day in (1, 2):
        landing_df = table(
            spark, "raw_activity", [make_activity_row(1, march_date(day), day)]
        )
        warehouse["daily_activity"].add(landing_df)
        build_models(warehouse)

    reopened_warehouse = warehouse.reopened()
    assert set(MARTS) < set(reopened_warehouse.names())
    step_stats_df = describe_models(read_stored_models(reopened_warehouse)).filter(
        "step_sum IS NOT NULL"
    )
    assert collect_sorted(step_stats_df, "row_count", "step_sum") == [(2, 3)] * 5
    sql = """SELECT baseline_steps FROM stg_daily_activity JOIN user_baseline_activity
             USING (user_id) WHERE activity_date = :day"""
    assert collect_sorted(adhoc.query(reopened_warehouse, sql, day=march_date(2))) == [
        (1.5,)
    ]


def test_build_writes_user_days_sorted_and_zstd_compressed(spark, warehouse):
    user_ids = random.Random(1).sample(range(10**9, 10**10), 50)
    rows = [
        make_activity_row(user_id, march_date(day), 100 * day)
        for day in range(1, 21)
        for user_id in user_ids
    ]
    warehouse["daily_activity"].replace(table(spark, "raw_activity", rows))
    models = build_models(warehouse, allow_missing=True)
    for name in (name for name in MARTS if "user_day_id" in models[name].columns):
        files = [
            pq.ParquetFile(path.removeprefix("file://"))
            for path in models[name].inputFiles()
        ]
        assert sum(file.metadata.num_rows for file in files) == len(rows)
        for file in files:
            keys = file.read()["user_day_id"].to_pylist()
            assert keys == sorted(keys)
            assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_cohort_filters_by_date_range_and_min_baseline_days(spark):
    rows = [
        make_activity_row(1, march_date(day), 1000 if day < 15 else 500)
        for day in range(1, 17)
    ]
    activity_df = make_staged_activity(
        spark, [*rows, make_activity_row(2, march_date(15), 70)]
    )
    deviations_df = compute_deviations(activity_df, compute_user_baselines(activity_df))
    trend_df = daily_trend(deviations_df, Cohort(start=march_date(15)))
    assert collect_sorted(trend_df) == [(march_date(15), 0.5, 0.5, 0.5, 1, 1.0)]
    kpi_df = latest_kpi(
        deviations_df, Cohort(march_date(1), march_date(15), min_baseline_days=1)
    )
    assert collect_sorted(kpi_df) == [(march_date(15), 2, Decimal("50.0"))]
    with pytest.raises(ValueError):
        Cohort(min_baseline_days=15)


def test_merged_totals_match_full_build_with_replayed_batches(spark, warehouse, loads):
    for batch_id in (0, 1, 1, 2, 0):
        activity_rows, sleep_rows = loads[batch_id]
        batch_df = union_activity_and_sleep(
            make_staged_activity(spark, activity_rows),
            make_staged_sleep(spark, sleep_rows),
        )
        incremental.merge_totals(warehouse.reopened(), batch_df, f"load{batch_id}")
    activity_rows, sleep_rows = (sum(batches, []) for batches in zip(*loads))
    expected_df = build_daily_summary(
        make_staged_activity(spark, activity_rows), make_staged_sleep(spark, sleep_rows)
    )
    assert_same_rows(summarize_totals(warehouse["user_day_totals"].read()), expected_df)


def test_refreshed_baselines_match_full_build(spark, warehouse, loads):
    for batch_id in (2, 0, 0, 1):
        batch_df = make_staged_activity(spark, loads[batch_id][0])
        incremental.refresh_baselines(warehouse.reopened(), batch_df, f"load{batch_id}")
    expected_df = compute_user_baselines(
        make_staged_activity(spark, [row for rows, _ in loads for row in rows])
    )
    assert_same_rows(incremental.read_current_baselines(warehouse), expected_df)


def test_upsert_keeps_entire_latest_row_and_quarantines_null_keys(spark, warehouse):
    first_batch = [
        make_activity_row(1, march_date(1), None, landed=march_timestamp(2)),
        make_activity_row(None, march_date(1), 7),
    ]
    second_batch = [
        make_activity_row(1, march_date(1), 9, landed=march_timestamp(1)),
        make_activity_row(1, march_date(2), 5),
        make_activity_row(1, "", 6),
    ]
    for batch_id, rows in (
        ("first", first_batch),
        ("second", second_batch),
        ("second", second_batch),
    ):
        incremental.upsert_latest(
            warehouse, make_staged_activity(spark, rows, "landed_at"), batch_id
        )
    latest_df = (
        warehouse["latest_activity"]
        .read()
        .select("activity_date", "total_steps", "versions")
    )
    assert collect_sorted(latest_df) == [
        (march_date(1), None, 2),
        (march_date(2), 5, 1),
    ]
    assert collect_sorted(warehouse["keyless_activity"].read(), "total_steps") == [
        (6,),
        (7,),
    ]
