"""Step log reconciliation and outage detection for the run ledger (one row per tracked run)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.ordering import with_running_total
from stridelake.quality.checks import AcceptedValues
from stridelake.runs.step_log import PIPELINE_STEP

TERMINAL_STATUSES = ("success", "failure")

STATUS_RULES = {
    "any_run": AcceptedValues("status", ("running", *TERMINAL_STATUSES)),
    "finished_run": AcceptedValues(
        "status", TERMINAL_STATUSES, where="finished_at IS NOT NULL"
    ),
}


def find_ledger_repairs(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return ledger upserts for logged runs that are missing, or finished but marked as running.

    A run ends at its first terminal event: any step failure, or success of the pipeline step.
    """
    is_terminal = (
        f"status = 'failure' OR (step = '{PIPELINE_STEP}' AND status = 'success')"
    )
    logged_runs = events.groupBy("run_id").agg(
        F.expr("min(logged_at) AS first_seen"),
        F.expr(
            f"min(struct(logged_at, log_id, status)) FILTER (WHERE {is_terminal}) AS ending"
        ),
    )
    return (
        logged_runs.join(ledger, "run_id", "left")
        .filter("status IS NULL OR (status = 'running' AND ending IS NOT NULL)")
        .selectExpr(
            "run_id",
            "coalesce(started_at, first_seen) AS started_at",
            "ending.logged_at AS finished_at",
            "coalesce(ending.status, 'running') AS status",
            "error_summary",
        )
    )


def find_failure_streaks(ledger: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed runs (by start time) and any recovery run."""
    finished_runs = ledger.filter(F.col("status").isin(*TERMINAL_STATUSES)).selectExpr(
        "started_at", "run_id", "IF(status = 'success', 1, 0) AS success"
    )
    running_totals = with_running_total(
        finished_runs, "successes", F.col("success"), ["started_at", "run_id"]
    )
    # Gaps and islands: a streak and its recovery run have the same number of preceding successes.
    streaks = running_totals.groupBy(F.expr("successes - success")).agg(
        F.expr("min(struct(started_at, run_id)) AS first"),
        F.expr("count_if(success = 0) AS failed_runs"),
        F.expr(
            "min(struct(started_at, run_id)) FILTER (WHERE success = 1) AS recovery"
        ),
    )
    return streaks.filter("failed_runs > 0").selectExpr(
        "first.run_id AS first_run_id",
        "first.started_at AS first_started_at",
        "failed_runs",
        "recovery.run_id AS recovery_run_id",
        "recovery.started_at AS recovered_at",
    )
