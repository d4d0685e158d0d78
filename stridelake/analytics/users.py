"""Per-user histories.

Rows are aggregated by user and day before any window function runs. This limits each window
partition to one row per calendar day, even for a placeholder id shared by many devices.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stridelake.analytics.cohort import IS_LOW_ACTIVITY, MIN_BASELINE_DAYS, RATIO
from stridelake.datasets import USER_DAY
from stridelake.functions.calendar import week_start
from stridelake.models.baselines import BASELINE_DAYS
from stridelake.models.daily import USER_DAY_NOT_NULL
from stridelake.operators.clipping import sigma_clip

HAS_SLEEP_DATA = "total_minutes_asleep IS NOT NULL AND total_time_in_bed > 0"


def user_history_window() -> WindowSpec:
    """Return a window partitioned by user and ordered by date."""
    return Window.partitionBy("user_id").orderBy("activity_date")


def daily_steps(activity_df: DataFrame) -> DataFrame:
    """Sum steps by user and day, excluding rows with a null user or date."""
    grouped = activity_df.filter(USER_DAY_NOT_NULL).groupBy(*USER_DAY)
    return grouped.agg(F.sum("total_steps").alias("total_steps"))


def rolling_deviations(
    activity_df: DataFrame, window_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare daily steps with the median of the user's previous `window_days` active days."""
    steps_df = daily_steps(activity_df).withColumn("active", F.expr("total_steps > 0"))
    # Compute a trailing baseline on each active day and forward-fill it until the next active day.
    active_days_window = (
        Window.partitionBy("user_id", "active")
        .orderBy("activity_date")
        .rowsBetween(1 - window_days, 0)
    )
    recent_steps = F.sort_array(F.collect_list("total_steps").over(active_days_window))
    windowed_df = steps_df.repartition("user_id").withColumn("recent", recent_steps)
    median_sql = "(get(recent, INT((size(recent) - 1) / 2)) + get(recent, INT(size(recent) / 2))) / 2"
    baseline = F.expr(
        f"IF(active, struct(size(recent) AS days, {median_sql} AS steps), NULL)"
    )
    preceding_window = user_history_window().rowsBetween(Window.unboundedPreceding, -1)
    filled_df = windowed_df.select(
        *USER_DAY, "total_steps", baseline.alias("closes")
    ).withColumn("baseline", F.last("closes", ignorenulls=True).over(preceding_window))
    return filled_df.selectExpr(
        *USER_DAY,
        "total_steps",
        "coalesce(baseline.days, 0) AS baseline_days",
        "baseline.steps AS rolling_baseline_steps",
        f"total_steps / baseline.steps AS {RATIO}",
    )


def low_streaks(
    activity_df: DataFrame,
    baselines_df: DataFrame,
    min_length: int = 3,
    min_baseline_days: int = MIN_BASELINE_DAYS,
) -> DataFrame:
    """Find streaks of at least `min_length` consecutive days with low steps versus baseline."""
    eligible_baselines_df = baselines_df.filter(
        f"baseline_active_days >= {min_baseline_days}"
    )
    low_days_df = (
        daily_steps(activity_df)
        .join(eligible_baselines_df.select("user_id", "baseline_steps"), "user_id")
        .withColumn(RATIO, F.expr("total_steps / baseline_steps"))
        .filter(IS_LOW_ACTIVITY)
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = F.unix_date("activity_date") - F.row_number().over(
        user_history_window()
    )
    grouped = low_days_df.withColumn("run", streak_id).groupBy("user_id", "run")
    streaks_df = grouped.agg(
        F.expr("min(activity_date) AS start_date"),
        F.expr("max(activity_date) AS end_date"),
        F.expr("CAST(count(*) AS INT) AS streak_days"),
        F.expr(f"avg({RATIO}) AS mean_pct"),
    )
    return streaks_df.filter(f"streak_days >= {min_length}").drop("run")


def weekly_rollup(summary_df: DataFrame) -> DataFrame:
    """Aggregate the daily summary by user and week. Sleep efficiency is weighted by time in bed."""
    user_days_df = summary_df.filter(USER_DAY_NOT_NULL)
    return user_days_df.groupBy(
        "user_id", week_start("activity_date").alias("week_start")
    ).agg(
        F.expr("CAST(count(*) AS INT) AS days_reported"),
        F.expr("CAST(count_if(total_steps > 0) AS INT) AS active_days"),
        F.expr("sum(total_steps) AS total_steps"),
        F.expr("CAST(sum(total_distance) AS DECIMAL(20, 2)) AS total_distance"),
        F.expr("sum(calories) AS calories"),
        F.expr(f"CAST(count_if({HAS_SLEEP_DATA}) AS INT) AS nights"),
        F.expr(
            f"""
            sum(total_minutes_asleep) FILTER (WHERE {HAS_SLEEP_DATA})
            / sum(total_time_in_bed) FILTER (WHERE {HAS_SLEEP_DATA}) AS sleep_efficiency_ratio"""
        ),
    )


def correlate_steps_and_sleep(summary_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute each user's Pearson correlation between daily steps and sleep efficiency."""
    user_days_df = summary_df.filter(
        f"{USER_DAY_NOT_NULL} AND total_steps IS NOT NULL AND {HAS_SLEEP_DATA}"
    )
    paired_df = user_days_df.selectExpr(
        "user_id",
        "total_steps AS steps",
        "total_minutes_asleep / total_time_in_bed AS efficiency",
    )
    # Use the explicit formula because Spark's corr raises on a constant column in ANSI mode.
    pearson_sql = (
        "covar_pop(steps, efficiency) / (stddev_pop(steps) * stddev_pop(efficiency))"
    )
    return paired_df.groupBy("user_id").agg(
        F.expr("CAST(count(*) AS INT) AS paired_days"),
        F.expr("avg(steps) AS mean_steps"),
        F.expr("avg(efficiency) AS mean_efficiency"),
        F.expr(f"""
            CASE WHEN count(*) >= {min_days}
                  AND min(steps) < max(steps) AND min(efficiency) < max(efficiency)
                 THEN greatest(-1, least(1, {pearson_sql}))
            END AS correlation"""),
    )


def reporting_coverage(totals_df: DataFrame) -> DataFrame:
    """Count each user's days with activity, sleep, both or neither, from the user-day totals."""
    gap_days = (
        F.datediff("activity_date", F.lag("activity_date").over(user_history_window()))
        - 1
    )
    user_days_df = totals_df.filter(USER_DAY_NOT_NULL).select(
        *USER_DAY,
        F.isnotnull("activity_rows").alias("moved"),
        F.isnotnull("sleep_rows").alias("slept"),
        F.coalesce(gap_days, F.lit(0)).alias("silence"),
    )
    return user_days_df.groupBy("user_id").agg(
        F.expr("min(activity_date) AS first_date"),
        F.expr("max(activity_date) AS last_date"),
        F.expr("CAST(count_if(moved AND slept) AS INT) AS days_both"),
        F.expr("CAST(count_if(NOT slept) AS INT) AS days_activity_only"),
        F.expr("CAST(count_if(NOT moved) AS INT) AS days_sleep_only"),
        F.expr("CAST(sum(silence) AS INT) AS days_silent"),
        F.expr("max(silence) AS longest_silence"),
    )


def clipped_step_stats(activity_df: DataFrame) -> DataFrame:
    """Compute each user's mean and maximum steps after sigma clipping to remove sensor spikes."""
    return sigma_clip(
        activity_df.filter("total_steps > 0"), "user_id", "total_steps"
    ).selectExpr(
        "user_id",
        "kept_rows",
        "removed_rows",
        "rounds",
        "mean AS mean_steps",
        "CAST(maximum AS INT) AS max_steps",
    )
