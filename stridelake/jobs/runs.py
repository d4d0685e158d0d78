"""End-to-end pipeline jobs, and jobs that process their run ledger and step logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators.joins import label_changes
from stridelake.plans import drills
from stridelake.plans.direct import run_direct, build_trend_from_drops
from stridelake.plans.scheduled import run_scheduled
from stridelake.quality.checks import AcceptedValues
from stridelake.quality.diagnostics import find_unaccepted_values
from stridelake.runs import ledger, step_log
from stridelake.sources.snapshot import Snapshot


def scheduled_lake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and upload drop files, reload landing and build models; return the check report."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("upload_manifest", "ingest_manifest")
    return run_scheduled(
        snapshot["drop_files"], snapshot.lake(), warehouse
    ).checks.report


def scheduled_lake_run_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a scheduled run failing between its two loads; retry and return the health mart."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("upload_manifest", "ingest_manifest")
    result = drills.retry_scheduled(snapshot["drop_files"], snapshot.lake(), warehouse)
    return result.models["mart_daily_health_metrics"]


def tracked_direct_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop files and build the marts as a tracked run; return the deviation mart."""
    snapshot = Snapshot(spark, data_dir)
    result = run_direct(
        lambda: snapshot["drop_files"], snapshot.warehouse("run_ledger")
    )
    if result.run.error:
        raise result.run.error
    return result.models["user_activity_deviation"]


def tracked_run_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a tracked run failing after ingest, then recover without reloading any files."""
    snapshot = Snapshot(spark, data_dir)
    return drills.recover_direct(snapshot["drop_files"], snapshot.warehouse())


def drops_to_cohort_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily cohort trend from the activity drop files in a single job."""
    snapshot = Snapshot(spark, data_dir)
    return build_trend_from_drops(snapshot["drop_files"], snapshot.warehouse())


def step_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw run logs into a typed table of step events, separating out non-event lines."""
    snapshot = Snapshot(spark, data_dir)
    return step_log.store_events(snapshot["step_log"], snapshot.warehouse())


def step_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily failure counts and durations for each step of the tracked runs."""
    return step_log.compute_duration_stats(
        step_log.parse_step_events(Snapshot(spark, data_dir)["step_log"])
    )


def run_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the run ledger from the step log: close runs left open and insert missing runs."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.warehouse("run_ledger")["run_ledger"]
    previous_ledger = table.read()
    table.add(
        ledger.find_ledger_repairs(
            previous_ledger, step_log.parse_step_events(snapshot["step_log"])
        )
    )
    return label_changes(previous_ledger, table.read(), table.key, updated="closed")


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of consecutive failed runs and the run that ended it."""
    return ledger.find_failure_streaks(Snapshot(spark, data_dir)["run_ledger"])


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, AcceptedValues] = ledger.STATUS_RULES,
) -> DataFrame:
    """List run statuses outside the accepted values, for all runs and for finished runs."""
    return find_unaccepted_values(Snapshot(spark, data_dir)["run_ledger"], rules)
