"""Scheduled pipeline: drop folder to lake to landing tables to marts, then data quality checks."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stridelake.ingest.detection import detect_changes
from stridelake.ingest.lake_load import reload_landing
from stridelake.ingest.upload import upload
from stridelake.models.build import Models, build_models, with_materialized_activity
from stridelake.quality.suite import SuiteResult, run_suite
from stridelake.sources.lake import Lake
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScheduledOutcome:
    """The detected changes, built models and check results of a scheduled run."""

    detection: DataFrame
    models: Models
    checks: SuiteResult

    @property
    def exit_code(self) -> int:
        return self.checks.exit_code


def run_scheduled(
    files: DataFrame, lake: Lake, warehouse: Warehouse, incremental: bool = False
) -> ScheduledOutcome:
    """Detect changes, upload files, load the landing tables, build the models and run the checks.

    Each step starts from persisted state and publishes atomically, so a scheduler can retry the
    run after a failure at any point. Invalid files and failed checks do not abort it. An
    `incremental` run reads only the lake objects that no previous incremental run has loaded.
    """
    changes = detect_changes(files, lake, warehouse)
    upload(files, changes, lake, warehouse)
    reload_landing(lake, warehouse, incremental=incremental)
    models = build_models(warehouse, allow_missing=True)
    suite_result = run_suite(
        with_materialized_activity(models), warehouse["check_report"]
    )
    outcome = ScheduledOutcome(changes, models, suite_result)
    log.info("The scheduled run ended with exit code %d", outcome.exit_code)
    return outcome
