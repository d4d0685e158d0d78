"""Forecast each user's steps on their next reported day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.analytics.users import daily_steps, user_history_window
from stridelake.datasets import MAX_DAILY_STEPS, USER_DAY
from stridelake.learning.regression import fit_linear
from stridelake.session import checkpoint_rows

FEATURES = (
    "previous_steps",
    "week_mean",
    "month_mean",
    "like_days_mean",
    "weekend_level",
)


def forecast_steps(activity: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict steps for each valid day on or after `cutoff_date`, using only the user's prior days.

    A single linear model, trained on the days before the cutoff, combines short- and long-term
    rolling means. Without training data, falls back to the four-week rolling mean.
    """
    days = daily_steps(activity).filter(f"total_steps BETWEEN 0 AND {MAX_DAILY_STEPS}")
    examples = checkpoint_rows(
        _with_features(days).filter("previous_steps IS NOT NULL")
    )
    is_scored = F.col("activity_date") >= cutoff_date
    prediction = fit_linear(examples.filter(~is_scored), FEATURES, "total_steps")
    if prediction is None:
        prediction = F.col("month_mean")
    return examples.filter(is_scored).select(
        *USER_DAY,
        "total_steps",
        "previous_steps",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_steps"),
    )


def _with_features(days: DataFrame) -> DataFrame:
    """Add lag and rolling features. Window frames exclude the current row to avoid target leakage."""

    def trailing_mean(window, num_rows: int):
        return F.avg("total_steps").over(window.rowsBetween(-num_rows, -1))

    day_type_window = Window.partitionBy("user_id", "is_weekend").orderBy(
        "activity_date"
    )
    base_features = days.repartition("user_id").withColumns(
        {
            "is_weekend": F.expr("weekday(activity_date) >= 5"),
            "previous_steps": F.lag("total_steps").over(user_history_window()),
            "week_mean": trailing_mean(user_history_window(), 7),
            "month_mean": trailing_mean(user_history_window(), 28),
        }
    )
    return base_features.withColumns(
        {
            "like_days_mean": F.coalesce(
                trailing_mean(day_type_window, 10), "month_mean"
            ),
            "weekend_level": F.expr("IF(is_weekend, month_mean, 0)"),
        }
    )
