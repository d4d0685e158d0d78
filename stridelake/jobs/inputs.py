"""Shared job inputs: staged rows, the health and deviation marts, and default dates."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stridelake.datasets import ACTIVITY, SLEEP
from stridelake.models.baselines import compute_deviations, compute_user_baselines
from stridelake.models.daily import (
    build_daily_summary,
    compute_health_metrics,
    with_user_day_id,
)
from stridelake.models.staging import stage, stage_numeric_columns
from stridelake.session import checkpoint_rows
from stridelake.sources.snapshot import Snapshot

# Default reporting month for the date range jobs.
RANGE_START = date(2025, 3, 1)
RANGE_END = date(2025, 3, 31)

# End of the historical data: incremental jobs merge rows loaded later, and models train up to it.
CUTOFF_DAY = date(2025, 6, 1)
CUTOFF = datetime(
    CUTOFF_DAY.year, CUTOFF_DAY.month, CUTOFF_DAY.day, tzinfo=timezone.utc
)


def staged_activity(spark: SparkSession, data_dir: str, *carried: str) -> DataFrame:
    return stage(Snapshot(spark, data_dir)["raw_activity"], ACTIVITY, *carried)


def staged_sleep(spark: SparkSession, data_dir: str, *carried: str) -> DataFrame:
    return stage(Snapshot(spark, data_dir)["raw_sleep"], SLEEP, *carried)


def activity_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_numeric_columns(Snapshot(spark, data_dir)["raw_activity"], ACTIVITY)


def health_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health mart without materializing it."""
    activity = staged_activity(spark, data_dir)
    sleep = staged_sleep(spark, data_dir)
    return compute_health_metrics(build_daily_summary(activity, sleep))


def deviation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation mart, materializing only the baselines so that their size is known."""
    activity = with_user_day_id(staged_activity(spark, data_dir))
    return compute_deviations(
        activity, checkpoint_rows(compute_user_baselines(activity))
    )
