"""Jobs that build the staging views and marts, in full or incrementally."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stridelake.datasets import ACTIVITY, SLEEP
from stridelake.jobs.inputs import (
    CUTOFF,
    deviation_rows,
    health_rows,
    staged_activity,
    staged_sleep,
)
from stridelake.models import baselines, catalog, daily, incremental, staging, volume
from stridelake.models.build import build_models, describe_models
from stridelake.models.loads import iter_pending_batches
from stridelake.session import create_dataframe
from stridelake.sources.snapshot import Snapshot


def stg_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view that renames and casts the raw activity columns, and log parse failures."""
    raw_activity = Snapshot(spark, data_dir)["raw_activity"]
    staging.log_parse_failures(raw_activity, ACTIVITY)
    return staging.create_staging_view(raw_activity, ACTIVITY)


def stg_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view that renames and casts the raw sleep columns, and log parse failures."""
    raw_sleep = Snapshot(spark, data_dir)["raw_sleep"]
    staging.log_parse_failures(raw_sleep, SLEEP)
    return staging.create_staging_view(raw_sleep, SLEEP)


def staging_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per staged column."""
    snapshot = Snapshot(spark, data_dir)
    return staging.build_parse_report(snapshot["raw_activity"], ACTIVITY).unionByName(
        staging.build_parse_report(snapshot["raw_sleep"], SLEEP)
    )


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity mart: every staged row with its user-day key."""
    rows = daily.with_user_day_id(staged_activity(spark, data_dir))
    return _store(spark, data_dir, "user_daily_activity", rows)


def daily_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per user and day, with summed activity and that day's sleep."""
    rows = daily.build_daily_summary(
        staged_activity(spark, data_dir), staged_sleep(spark, data_dir)
    )
    return _store(spark, data_dir, "daily_user_summary", rows)


def mart_daily_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary with sleep efficiency."""
    return _store(
        spark, data_dir, "mart_daily_health_metrics", health_rows(spark, data_dir)
    )


def baseline_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 14 active days used to compute each user's baseline, for auditing."""
    return baselines.select_baseline_window(staged_activity(spark, data_dir))


def user_baseline_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's baseline: the median steps of their first 14 active days."""
    rows = baselines.compute_user_baselines(staged_activity(spark, data_dir))
    return _store(spark, data_dir, "user_baseline_activity", rows)


def user_activity_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every activity row joined to its user's baseline, with the ratio and difference."""
    return _store(
        spark, data_dir, "user_activity_deviation", deviation_rows(spark, data_dir)
    )


def mart_data_volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily row counts, flagging days more than 30% off the trailing mean."""
    counts = volume.count_daily_rows(staged_activity(spark, data_dir), "activity_date")
    return _store(
        spark,
        data_dir,
        "mart_data_volume_anomaly",
        volume.detect_volume_anomalies(counts),
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both views and all six marts, and return control totals read back from them."""
    warehouse = Snapshot(spark, data_dir).warehouse("raw_activity", "raw_sleep")
    return describe_models(build_models(warehouse))


def summary_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary as of the cutoff, merge all later rows, and label the changes."""
    warehouse = Snapshot(spark, data_dir).warehouse()
    activity = staged_activity(spark, data_dir, "landed_at")
    sleep = staged_sleep(spark, data_dir, "landed_at")
    records = daily.union_activity_and_sleep(activity, sleep, "landed_at")

    def merge_pending_batches(before: datetime | None = None) -> None:
        for batch in iter_pending_batches(
            warehouse, "user_day_totals", records, before, per=["sleep_rows"]
        ):
            incremental.merge_totals(warehouse, *batch)

    merge_pending_batches(before=CUTOFF)
    cutoff_version = warehouse["user_day_totals"].version()
    merge_pending_batches()
    return incremental.get_summary_changes(
        warehouse["user_day_totals"].read(), since=cutoff_version
    )


def baseline_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write baselines as of the cutoff, refresh them with later rows, and list the changes."""
    warehouse = Snapshot(spark, data_dir).warehouse()
    activity = staged_activity(spark, data_dir, "landed_at").filter(
        "user_id IS NOT NULL"
    )

    def refresh(before: datetime | None = None) -> DataFrame:
        for batch in iter_pending_batches(
            warehouse, "baseline_state", activity, before
        ):
            incremental.refresh_baselines(warehouse, *batch)
        return incremental.read_current_baselines(warehouse)

    cutoff_baselines = refresh(before=CUTOFF)
    return incremental.get_baseline_changes(cutoff_baselines, refresh())


def deviation_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deviation mart as of the cutoff, then write only rows added or changed since."""
    warehouse = Snapshot(spark, data_dir).warehouse()
    activity = staged_activity(spark, data_dir, "landed_at")

    def refresh(before: datetime | None = None) -> list[str]:
        load_ids = []
        for batch, load_id in iter_pending_batches(
            warehouse, "baseline_state", activity, before
        ):
            incremental.refresh_deviations(warehouse, batch, load_id)
            load_ids.append(load_id)
        return load_ids

    refresh(before=CUTOFF)
    return incremental.get_deviation_changes(warehouse, refresh())


def activity_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert successive loads into a table that keeps the latest row for each user-day."""
    warehouse = Snapshot(spark, data_dir).warehouse()
    activity = staged_activity(spark, data_dir, "landed_at")
    for before in (CUTOFF, None):
        for batch in iter_pending_batches(
            warehouse, "latest_activity", activity, before
        ):
            incremental.upsert_latest(warehouse, *batch)
    return warehouse["latest_activity"].read()


def warehouse_republish(
    spark: SparkSession, data_dir: str, database: str = "stridelake"
) -> DataFrame:
    """Publish the tables as of the cutoff, then in full, and describe them from another session."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    reader_session = spark.newSession()
    full_data = {ACTIVITY: snapshot["raw_activity"], SLEEP: snapshot["raw_sleep"]}
    historical_data = {
        dataset: rows.filter(rows.landed_at < CUTOFF)
        for dataset, rows in full_data.items()
    }
    report_rows = []
    for publication_number, raw_tables in enumerate(
        (historical_data, full_data), start=1
    ):
        catalog.rebuild_and_publish(raw_tables, warehouse, database)
        # One row per table. Collect now, before the next publish removes the underlying data.
        table_stats = catalog.describe_published(reader_session, warehouse, database)
        report_rows += [(publication_number, *row) for row in table_stats.collect()]
    return create_dataframe(
        spark, report_rows, f"publication int, {table_stats.schema.toDDL()}"
    )


def _store(
    spark: SparkSession, data_dir: str, table_name: str, df: DataFrame
) -> DataFrame:
    return Snapshot(spark, data_dir).warehouse()[table_name].replace(df)
