"""Write-audit-publish for the deviation mart: data becomes visible only after its checks pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import ACTIVITY, USER_DAY
from stridelake.models.baselines import compute_deviations, compute_user_baselines
from stridelake.models.daily import with_user_day_id
from stridelake.models.incremental import latest_rows
from stridelake.operators.joins import lookup_join
from stridelake.quality.checks import Check
from stridelake.quality.suite import STEPS_RANGE, SUITE, run_suite
from stridelake.session import checkpoint_rows, run_concurrently
from stridelake.sources.warehouse import Warehouse

MODEL = "user_activity_deviation"

ROW_COLUMNS = (*USER_DAY, *ACTIVITY.measure_names, "landed_at")

REJECT_REASON_EXPR = f"""
    CASE WHEN user_id IS NULL THEN 'bad_user'
         WHEN activity_date IS NULL THEN 'bad_date'
         WHEN {STEPS_RANGE.violation()} THEN 'out_of_range'
    END"""


class ChecksFailedError(RuntimeError):
    """Raised when new data fails its checks. The published table is left unchanged."""


def publish_deviations(
    activity: DataFrame, warehouse: Warehouse, checks: Sequence[Check] = SUITE[MODEL]
) -> DataFrame:
    """Overwrite `published_deviation` with one valid row per user-day, if `checks` pass.

    `activity` must be staged and include `landed_at`. Unpublished rows are quarantined in
    `withheld_activity` with a `reason`; identical rows are deduplicated and counted in `copies`.
    """
    flagged = activity.withColumn("reason", F.expr(REJECT_REASON_EXPR))
    latest = checkpoint_rows(
        latest_rows(flagged.filter("reason IS NULL").withColumn("versions", F.lit(1)))
    )
    baselines = checkpoint_rows(compute_user_baselines(latest))
    missing_baseline = latest.join(baselines, "user_id", "left_anti").selectExpr(
        *ROW_COLUMNS, "'no_baseline' AS reason", "1L AS copies"
    )

    def write_rejected_rows() -> None:
        warehouse["withheld_activity"].replace(
            _get_rejected_rows(flagged, latest).unionByName(missing_baseline)
        )

    def audit(df: DataFrame) -> None:
        result = run_suite({MODEL: df}, warehouse["publish_report"], {MODEL: checks})
        if not result.passed:
            raise ChecksFailedError(
                f"Not published; failed: {', '.join(result.failed)}"
            )

    user_days = with_user_day_id(latest.drop("landed_at", "versions"))
    mart = compute_deviations(user_days, baselines).filter("baseline_steps IS NOT NULL")
    published, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse["published_deviation"].replace(mart, audit=audit),
        write_rejected_rows,
    )
    return published


def _get_rejected_rows(flagged: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the invalid rows and the rows superseded during user-day deduplication."""
    row_expr = f"struct({', '.join(ROW_COLUMNS)})"
    retained = checkpoint_rows(
        latest.filter("versions > 1").selectExpr(*USER_DAY, f"{row_expr} AS winner")
    )
    reason = F.expr("coalesce(reason, IF(winner IS NULL, NULL, 'superseded'))")
    candidates = (
        lookup_join(flagged, retained, USER_DAY)
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    rejected_count = F.expr(f"count(*) - max(IF({row_expr} = winner, 1, 0)) AS copies")
    return (
        candidates.groupBy(*ROW_COLUMNS, "reason")
        .agg(rejected_count)
        .filter("copies > 0")
    )
