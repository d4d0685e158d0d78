"""Predict calories from activity metrics to impute missing values and detect implausible ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import MAX_DAILY_STEPS, USER_DAY
from stridelake.learning.regression import fit_linear
from stridelake.session import checkpoint_rows

FEATURES = (
    "total_steps",
    "very_active_minutes",
    "fairly_active_minutes",
    "lightly_active_minutes",
)


def predict_calories(activity: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on the days before `cutoff_date` and score every valid row on or after it.

    Rows with zero calories are excluded from training, as zero means the tracker reported no value.
    """
    valid_days = checkpoint_rows(
        activity.select(*USER_DAY, *FEATURES, "calories")
        .dropna(subset=["activity_date", *FEATURES])
        .filter(f"total_steps BETWEEN 0 AND {MAX_DAILY_STEPS}")
    )
    is_scored = F.col("activity_date") >= cutoff_date
    prediction = fit_linear(
        valid_days.filter(~is_scored).filter("calories > 0"), FEATURES, "calories"
    )
    if prediction is None:
        prediction = F.lit(None).cast("double")
    return valid_days.filter(is_scored).select(
        *USER_DAY, "total_steps", "calories", prediction.alias("predicted_calories")
    )
