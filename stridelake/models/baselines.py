"""Per-user activity baselines and daily deviations from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.joins import lookup_join

# Number of initial active days used to compute a user's baseline.
BASELINE_DAYS = 14

BASELINE_COLUMNS = (
    "baseline_start_date",
    "baseline_end_date",
    "baseline_active_days",
    "baseline_steps",
)


def select_baseline_window(activity: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Return each user's first `days` rows with steps, ordered by date (nulls last), then steps.

    Spark applies the per-user limit within each input partition before the shuffle, so a heavily
    skewed user ID costs no more than any other.
    """
    user_window = Window.partitionBy("user_id").orderBy(
        F.asc_nulls_last("activity_date"), "total_steps"
    )
    rank = F.row_number().over(user_window).alias("active_day_rank")
    active = activity.filter("total_steps > 0")
    ranked = active.select("user_id", rank, "activity_date", "total_steps")
    return ranked.filter(f"active_day_rank <= {days}")


def baseline_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute a baseline from a user's window rows."""
    return [
        F.expr("min(activity_date) AS baseline_start_date"),
        F.expr("max(activity_date) AS baseline_end_date"),
        F.expr("count(*) AS baseline_active_days"),
        F.expr("median(total_steps) AS baseline_steps"),
    ]


def compute_user_baselines(activity: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Compute the baseline window's median steps and date range for each user with any steps."""
    return (
        select_baseline_window(activity, days)
        .groupBy("user_id")
        .agg(*baseline_aggregates())
    )


def compute_deviations(activity: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compare each activity row with its user's baseline. Null user IDs match no baseline."""
    return lookup_join(activity, baselines, ["user_id"]).selectExpr(
        *activity.columns,
        "baseline_steps",
        "baseline_start_date",
        "baseline_end_date",
        "baseline_active_days",
        "try_divide(total_steps, baseline_steps) AS steps_pct_of_baseline",
        "total_steps - baseline_steps AS steps_delta_from_baseline",
        "coalesce(activity_date >= baseline_start_date AND activity_date <= baseline_end_date,"
        " false) AS is_baseline_window",
    )
