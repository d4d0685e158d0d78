"""Jobs that analyze per-user history and train machine learning models on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stridelake.analytics import users
from stridelake.jobs.inputs import (
    CUTOFF_DAY,
    activity_numbers,
    staged_activity,
    staged_sleep,
)
from stridelake.learning import calories, dropoff, faults, forecast, segments
from stridelake.models.baselines import compute_user_baselines
from stridelake.models.daily import summarize_totals, user_day_totals

# The latest date followed by four weeks of data, so that the risk scores can be evaluated.
RISK_AS_OF_DATE = date(2025, 6, 2)


def rolling_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user-day with the median of the user's previous 14 active days."""
    return users.rolling_deviations(staged_activity(spark, data_dir))


def below_baseline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more days on which a user stayed below 80% of their baseline."""
    activity = staged_activity(spark, data_dir)
    return users.low_streaks(activity, compute_user_baselines(activity))


def weekly_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and sleep to one row per user and week."""
    return users.weekly_rollup(summarize_totals(_load_user_day_totals(spark, data_dir)))


def steps_sleep_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user correlation between daily steps and same-day sleep efficiency."""
    return users.correlate_steps_and_sleep(
        summarize_totals(_load_user_day_totals(spark, data_dir))
    )


def activity_sleep_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each user's activity days with their sleep nights, and measure reporting gaps."""
    return users.reporting_coverage(_load_user_day_totals(spark, data_dir))


def outlier_clipped_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step statistics over each user's full history, clipping sensor spike outliers."""
    return users.clipped_step_stats(activity_numbers(spark, data_dir))


def calorie_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a calorie model on steps and active minutes, and predict from the cutoff onward."""
    return calories.predict_calories(staged_activity(spark, data_dir), CUTOFF_DAY)


def next_day_steps_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's steps for every reported day from the cutoff onward."""
    return forecast.forecast_steps(staged_activity(spark, data_dir), CUTOFF_DAY)


def dropoff_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RISK_AS_OF_DATE,
    training_weeks: int = dropoff.TRAINING_WEEKS,
) -> DataFrame:
    """Score each recently active user's churn risk: no reports for the next four weeks."""
    return dropoff.dropoff_risk(staged_activity(spark, data_dir), as_of, training_weeks)


def activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four activity segments so that similar users can be compared."""
    return segments.segment_users(activity_numbers(spark, data_dir))


def faulty_day_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank anomalous user-days that pass every rule-based check but suggest device faults."""
    return faults.rank_faulty_days(_load_user_day_totals(spark, data_dir))


def _load_user_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_day_totals(
        staged_activity(spark, data_dir), staged_sleep(spark, data_dir)
    )
