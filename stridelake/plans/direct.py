"""Direct pipeline: drop folder to landing tables to marts, tracked in the run ledger."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from stridelake.analytics.cohort import daily_trend
from stridelake.datasets import ACTIVITY
from stridelake.ingest.direct import ingest
from stridelake.ingest.drops import select_candidates
from stridelake.ingest.landing import staged_rows
from stridelake.models.baselines import compute_deviations, compute_user_baselines
from stridelake.models.build import Models, build_models
from stridelake.models.daily import with_user_day_id
from stridelake.runs.tracking import TrackedRun, print_line
from stridelake.sources.warehouse import Warehouse

# Step names that consumers of the step log depend on.
INGEST_STEP = "ingest"
BUILD_STEP = "dbt_run"


@dataclass(frozen=True)
class DirectOutcome:
    """A finished run and each step's result, which is None if the step did not succeed."""

    run: TrackedRun
    ingest_report: DataFrame | None
    models: Models | None


def run_direct(
    read_files: Callable[[], DataFrame],
    warehouse: Warehouse,
    use_manifest: bool = False,
    build: Callable[[Warehouse], Models] = partial(build_models, allow_missing=True),
    emit: Callable[[str], None] = print_line,
) -> DirectOutcome:
    """Overwrite the landing tables from the activity and sleep files, then build the models.

    Files are read inside the tracked run, so a missing drop folder is recorded like any other
    failure. A failed step aborts the run. This pipeline does not run data quality checks.
    """
    report = models = None
    with TrackedRun(warehouse, emit) as run:
        with run.step(INGEST_STEP):
            report = ingest(
                read_files(), warehouse, use_manifest=use_manifest, datasets_only=True
            )
        with run.step(BUILD_STEP):
            models = build(warehouse)
    return DirectOutcome(run, report, models)


def build_trend_from_drops(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the dashboard's daily cohort trend, building only the marts it depends on."""
    staged = staged_rows(select_candidates(files, ACTIVITY).select("body"), ACTIVITY)
    activity = warehouse["user_daily_activity"].replace(with_user_day_id(staged))
    mart = compute_deviations(activity, compute_user_baselines(activity))
    return daily_trend(warehouse["user_activity_deviation"].replace(mart))
