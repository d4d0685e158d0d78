"""Predict the risk that a recently active user becomes inactive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.learning.regression import fit_logistic
from stridelake.models.daily import USER_DAY_NOT_NULL
from stridelake.session import checkpoint_rows

RECENT_DAYS = 14
INACTIVITY_DAYS = 28
TRAINING_WEEKS = 12

FEATURES = ("recent_active_days", "last_week_days", "earlier_days", "days_since_active")


def dropoff_risk(
    activity: DataFrame, as_of: date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Score the 28-day drop-off risk of each user who was active in the 14 days up to `as_of`.

    The model is trained on all users at the latest `training_weeks` weekly observation dates whose
    labels were known by `as_of`. Older history is excluded because user behaviour drifts.
    `dropped` is the actual outcome, returned for evaluation; it never affects the scores. If the
    training data lacks either class, falls back to assigning higher risk to fewer recent active days.
    """
    day_offsets = [0, *range(INACTIVITY_DAYS, INACTIVITY_DAYS + 7 * training_weeks, 7)]
    examples = checkpoint_rows(_build_examples(activity, as_of, day_offsets))
    risk = fit_logistic(examples.filter("setback > 0"), FEATURES, "dropped")
    if risk is None:
        risk = F.expr(f"1 - recent_active_days / {RECENT_DAYS + 1}")
    return examples.filter("setback = 0").select(
        "user_id", "recent_active_days", "dropped", risk.alias("risk")
    )


def _build_examples(
    activity: DataFrame, as_of: date, day_offsets: list[int]
) -> DataFrame:
    """Build one labelled example per user and observation date (`setback` days before `as_of`)."""
    # Days are relative to `as_of`. Filtering to a fixed range bounds the size of each user's set.
    active_days = (
        activity.filter(f"{USER_DAY_NOT_NULL} AND total_steps > 0")
        .select("user_id", F.datediff("activity_date", F.lit(as_of)).alias("day"))
        .filter(
            F.col("day").between(-max(day_offsets) - 2 * RECENT_DAYS, INACTIVITY_DAYS)
        )
    )
    users = active_days.groupBy("user_id").agg(F.collect_set("day").alias("days"))

    def active_days_sql(first: int, last: int) -> str:
        """Return SQL for the active days in an inclusive range relative to the observation date."""
        return f"array_intersect(days, sequence({first} - setback, {last} - setback))"

    observations = users.withColumn(
        "setback", F.explode(F.lit(day_offsets))
    ).selectExpr(
        "user_id",
        "setback",
        f"size({active_days_sql(1 - RECENT_DAYS, 0)}) AS recent_active_days",
        f"size({active_days_sql(-6, 0)}) AS last_week_days",
        f"size({active_days_sql(1 - 2 * RECENT_DAYS, -RECENT_DAYS)}) AS earlier_days",
        f"-setback - array_max({active_days_sql(1 - RECENT_DAYS, 0)}) AS days_since_active",
        f"size({active_days_sql(1, INACTIVITY_DAYS)}) = 0 AS dropped",
    )
    return observations.filter("recent_active_days > 0")
