"""Streaming jobs that process all available rows of a snapshot table and return their output."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.datasets import ACTIVITY, SLEEP
from stridelake.ingest.landing import describe_files
from stridelake.jobs.inputs import staged_activity
from stridelake.models.baselines import compute_user_baselines
from stridelake.models.daily import summarize_totals
from stridelake.models.incremental import read_current_baselines
from stridelake.models.staging import stage
from stridelake.sources.snapshot import Snapshot
from stridelake.streaming import activity, operations


def stream_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file exactly once as it arrives, and summarize the data loaded per file."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("ingest_manifest")
    operations.ingest_drop_stream(
        snapshot.stream("drop_files"), warehouse
    ).awaitTermination()
    return describe_files(warehouse)


def stream_daily_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily user summary from the activity and sleep streams."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    sleep_stream = stage(snapshot.stream("raw_sleep"), SLEEP)
    activity.maintain_totals(
        _read_activity_stream(snapshot), sleep_stream, warehouse
    ).awaitTermination()
    return summarize_totals(warehouse["user_day_totals"].read())


def stream_user_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's baseline, including late-arriving data for earlier days."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    activity.maintain_baselines(
        _read_activity_stream(snapshot), warehouse
    ).awaitTermination()
    return read_current_baselines(warehouse)


def stream_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily row counts and their anomaly flags."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    activity.maintain_volume(
        _read_activity_stream(snapshot), warehouse
    ).awaitTermination()
    return warehouse["mart_data_volume_anomaly"].read()


def stream_activity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the activity stream so that replayed rows do not inflate daily totals."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    activity.deduplicate_activity(
        _read_activity_stream(snapshot), warehouse
    ).awaitTermination()
    return warehouse["distinct_activity"].read()


def stream_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write baselines, then emit an alert for each streamed day below 80% of its baseline."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    warehouse["user_baseline_activity"].replace(
        compute_user_baselines(staged_activity(spark, data_dir))
    )
    activity.maintain_deviation_alerts(
        _read_activity_stream(snapshot), warehouse
    ).awaitTermination()
    return warehouse["deviation_alerts"].read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid activity rows per hour of arrival."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    activity.maintain_hourly_quality(
        _read_activity_stream(snapshot, "landed_at"), warehouse
    ).awaitTermination()
    return warehouse["hourly_quality"].read()


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the step log and maintain the current status of every run."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    operations.maintain_run_status(
        snapshot.stream("step_log"), warehouse
    ).awaitTermination()
    return warehouse["run_status"].read()


def _read_activity_stream(snapshot: Snapshot, *passthrough_columns: str) -> DataFrame:
    return stage(snapshot.stream("raw_activity"), ACTIVITY, *passthrough_columns)
