"""The suite of 35 data quality checks for the staging views and marts."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from stridelake.datasets import MAX_DAILY_STEPS
from stridelake.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    Check,
    NotNull,
    Unique,
    evaluate,
)
from stridelake.sources.tables import Table

log = logging.getLogger(__name__)

USER_DAY_KEY_CHECKS = (
    NotNull("user_id"),
    NotNull("activity_date"),
    NotNull("user_day_id"),
    Unique("user_day_id"),
)
STEPS_RANGE = AcceptedRange("total_steps", 0, MAX_DAILY_STEPS)
EFFICIENCY_RANGE = AcceptedRange("sleep_efficiency_ratio", 0, 1)
BASELINE_CHECKS = (
    NotNull("baseline_steps"),
    AcceptedRange("baseline_steps", minimum=1),
)

# Checks keyed by model name.
SUITE: Mapping[str, Sequence[Check]] = {
    "stg_daily_activity": (NotNull("user_id"), NotNull("activity_date")),
    "stg_sleep": (NotNull("user_id"), NotNull("sleep_date")),
    "user_daily_activity": (*USER_DAY_KEY_CHECKS, STEPS_RANGE),
    "daily_user_summary": USER_DAY_KEY_CHECKS,
    "user_baseline_activity": (
        NotNull("user_id"),
        NotNull("baseline_start_date"),
        NotNull("baseline_end_date"),
        *BASELINE_CHECKS,
    ),
    "user_activity_deviation": (
        *USER_DAY_KEY_CHECKS,
        STEPS_RANGE,
        *BASELINE_CHECKS,
        NotNull(
            "steps_pct_of_baseline",
            where="total_steps IS NOT NULL AND baseline_steps > 0",
        ),
    ),
    "mart_daily_health_metrics": (*USER_DAY_KEY_CHECKS, EFFICIENCY_RANGE),
    "mart_data_volume_anomaly": (
        NotNull("metric_date"),
        Unique("metric_date"),
        NotNull("row_count"),
        AcceptedValues("row_count_anomaly_flag", (True, False)),
    ),
}


@dataclass(frozen=True)
class SuiteResult:
    """The persisted report and the names of the failed checks."""

    report: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        return not self.failed

    @property
    def exit_code(self) -> int:
        return 0 if self.passed else 1


def run_suite(
    models: Mapping[str, DataFrame],
    report_table: Table,
    checks: Mapping[str, Sequence[Check]] = SUITE,
    counted: Mapping[str, Sequence[Row]] | None = None,
) -> SuiteResult:
    """Run all checks without stopping on failure, and write the report.

    `counted` holds precomputed counts from a `RowCheckObserver`; see `evaluate`.
    """
    report = report_table.replace(evaluate(models, checks, counted))
    failed = sorted(
        f"{row.model}.{row.column_name} {row.check_name}"
        for row in report.filter("NOT passed").collect()
    )
    if failed:
        log.error(
            "The suite failed: %d checks in %s did not pass",
            len(failed),
            report_table.path,
        )
    return SuiteResult(report, failed)
