"""Recovery drills: interrupt a run at a critical point, then restart from persisted state only.

Each drill verifies on real data that a retry causes no data loss or duplication.
"""

from pyspark.sql import DataFrame

from stridelake.datasets import ACTIVITY, DATASETS
from stridelake.ingest.detection import detect_changes
from stridelake.ingest.direct import IS_LOADED
from stridelake.ingest.lake_load import reload_landing
from stridelake.ingest.upload import store_pending, upload
from stridelake.models.build import Models
from stridelake.plans.direct import DirectOutcome, run_direct
from stridelake.plans.scheduled import ScheduledOutcome, run_scheduled
from stridelake.session import create_dataframe, run_concurrently
from stridelake.sources.lake import Lake
from stridelake.sources.warehouse import Warehouse

ATTEMPT_SCHEMA = (
    "attempt int, run_id string, exit_code int, files_loaded bigint, files_skipped bigint, "
    "activity_rows bigint, sleep_rows bigint, summary_rows bigint"
)


class InjectedFailure(RuntimeError):
    """Raised by a recovery drill to simulate a failure."""


def resume_upload(files: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Upload activity objects without recording them, retry, and return the redetected changes."""
    initial_changes = detect_changes(files, lake, warehouse)
    store_pending(
        files, initial_changes.filter(f"table_name = '{ACTIVITY.table}'"), lake
    )

    reopened_warehouse = warehouse.reopened()
    retry_changes = detect_changes(files, lake, reopened_warehouse)
    upload(files, retry_changes, lake, reopened_warehouse)
    return retry_changes


def retry_scheduled(
    files: DataFrame, lake: Lake, warehouse: Warehouse
) -> ScheduledOutcome:
    """Simulate a scheduled run that loaded activity but not sleep, then rerun it in full."""
    upload(files, detect_changes(files, lake, warehouse), lake, warehouse)
    reload_landing(lake, warehouse, [ACTIVITY])
    return run_scheduled(files, lake, warehouse.reopened())


def recover_direct(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Inject a model build failure into a direct run, retry, and return one row per attempt."""

    def fail_build(_: Warehouse) -> Models:
        raise InjectedFailure("The model build was stopped by a recovery drill")

    failed = run_direct(lambda: files, warehouse, use_manifest=True, build=fail_build)
    attempts = [_describe_attempt(1, failed, warehouse)]
    reopened_warehouse = warehouse.reopened()
    recovered = run_direct(lambda: files, reopened_warehouse, use_manifest=True)
    attempts.append(_describe_attempt(2, recovered, reopened_warehouse))

    ledger = reopened_warehouse["run_ledger"].read()
    attempts_df = create_dataframe(warehouse.spark, attempts, ATTEMPT_SCHEMA)
    return attempts_df.join(ledger, "run_id").selectExpr(
        "attempt",
        "run_id",
        "status AS run_status",
        "error_summary IS NOT NULL AS has_error",
        *attempts_df.columns[2:],
    )


def _describe_attempt(
    attempt: int, outcome: DirectOutcome, warehouse: Warehouse
) -> tuple:
    """Return an `ATTEMPT_SCHEMA` row with the attempt's file counts and resulting row counts."""
    if outcome.ingest_report is None:
        raise outcome.run.error
    action_counts = outcome.ingest_report.selectExpr(
        f"count_if({IS_LOADED})", "count_if(action = 'skipped')"
    )

    def make_row_counter(table_name: str, default: int | None):
        table = warehouse[table_name]
        return lambda: table.read().count() if table.exists() else default

    file_counts, *row_counts = run_concurrently(
        warehouse.spark,
        action_counts.first,
        *(make_row_counter(dataset.table, 0) for dataset in DATASETS),
        make_row_counter("daily_user_summary", None),
    )
    return attempt, outcome.run.run_id, outcome.run.exit_code, *file_counts, *row_counts
