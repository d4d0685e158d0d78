"""Jobs that run data quality checks and diagnose failures."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics import sketches
from stridelake.datasets import ACTIVITY, SLEEP
from stridelake.jobs.inputs import (
    activity_numbers,
    health_rows,
    staged_activity,
    staged_sleep,
)
from stridelake.models import volume
from stridelake.models.build import build_models, with_materialized_activity
from stridelake.models.staging import stage_numeric_columns
from stridelake.quality import diagnostics
from stridelake.quality.checks import AcceptedRange, RowCheckObserver
from stridelake.quality.publish import publish_deviations
from stridelake.quality.suite import EFFICIENCY_RANGE, STEPS_RANGE, SUITE, run_suite
from stridelake.sources.snapshot import Snapshot


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and report the result of each of the 35 declared checks."""
    warehouse = Snapshot(spark, data_dir).warehouse("raw_activity", "raw_sleep")
    observer = RowCheckObserver(SUITE)
    models = with_materialized_activity(build_models(warehouse, watch=observer.watch))
    return run_suite(
        models, warehouse["check_report"], counted=observer.counted()
    ).report


def check_not_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged rows with a null user or date, along with the raw values that caused it."""
    snapshot = Snapshot(spark, data_dir)
    return diagnostics.find_null_key_rows(
        snapshot["raw_activity"], ACTIVITY
    ).unionByName(diagnostics.find_null_key_rows(snapshot["raw_sleep"], SLEEP))


def check_unique_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user-days with multiple activity rows, separating exact duplicates from conflicts."""
    return diagnostics.find_duplicate_user_days(staged_activity(spark, data_dir))


def resend_inflation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate deliveries inflate each date's steps in the daily summary."""
    return diagnostics.measure_duplicate_inflation(
        staged_activity(spark, data_dir, "landed_at")
    )


def check_accepted_range_rows(
    spark: SparkSession,
    data_dir: str,
    steps_range: AcceptedRange = STEPS_RANGE,
    efficiency_range: AcceptedRange = EFFICIENCY_RANGE,
) -> DataFrame:
    """List mart rows whose steps or sleep efficiency fall outside the accepted range."""
    activity = staged_activity(spark, data_dir)
    health = health_rows(spark, data_dir)
    return diagnostics.find_out_of_range_rows(
        "user_daily_activity", activity, steps_range
    ).unionByName(
        diagnostics.find_out_of_range_rows(
            "mart_daily_health_metrics", health, efficiency_range
        )
    )


def quality_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid activity rows by load date, to identify the loads that introduced them."""
    return diagnostics.count_violations_by_load_day(
        staged_activity(spark, data_dir, "landed_at")
    )


def checked_mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deviation mart, excluding rows that would fail its quality checks."""
    activity = staged_activity(spark, data_dir, "landed_at")
    return publish_deviations(activity, Snapshot(spark, data_dir).warehouse()).select(
        "user_day_id",
        "user_id",
        "activity_date",
        "total_steps",
        "baseline_steps",
        "baseline_active_days",
        "steps_pct_of_baseline",
    )


def volume_anomaly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag volume anomalies in both datasets by calendar day, including days with no rows."""
    counts = volume.count_daily_rows(
        _read_load_times(spark, data_dir), "record_date", "table_name"
    )
    return volume.detect_calendar_anomalies(counts, "table_name")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of rows, to size the lookback window for incremental runs."""
    return diagnostics.compute_arrival_lags(_read_load_times(spark, data_dir))


def heavy_user_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs that account for over 1% of activity rows, such as the unpaired-device ID."""
    return sketches.heavy_users(activity_numbers(spark, data_dir))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staged measure, to set and review the bounds of the range checks."""
    sleep_measures = stage_numeric_columns(
        Snapshot(spark, data_dir)["raw_sleep"], SLEEP
    )
    return sketches.column_profile(
        activity_numbers(spark, data_dir), ACTIVITY
    ).unionByName(sketches.column_profile(sleep_measures, SLEEP))


def _read_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record date and load timestamp of every row in both datasets."""
    activity, sleep = (
        read_staged(spark, data_dir, "landed_at").selectExpr(
            f"'{dataset.table}' AS table_name",
            f"{dataset.date.name} AS record_date",
            "landed_at",
        )
        for read_staged, dataset in ((staged_activity, ACTIVITY), (staged_sleep, SLEEP))
    )
    return activity.unionByName(sleep)
