"""User-day marts: keyed activity, the daily activity and sleep summary, and sleep efficiency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import ACTIVITY, SLEEP, USER_DAY
from stridelake.functions.calendar import user_day_id

MEASURES = (*ACTIVITY.measure_names, *SLEEP.measure_names)

USER_DAY_NOT_NULL = "user_id IS NOT NULL AND activity_date IS NOT NULL"


def with_user_day_id(activity: DataFrame) -> DataFrame:
    """Add `user_day_id` to staged activity without deduplicating or filtering rows."""
    return activity.withColumn("user_day_id", user_day_id())


def union_activity_and_sleep(
    activity: DataFrame, sleep: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union both datasets into a common schema for aggregation. Supports streaming DataFrames.

    Sleep rows with a null user or date are dropped, as they can never match an activity day.
    """
    activity_rows = activity.selectExpr(
        *USER_DAY, *ACTIVITY.measure_names, "1L AS activity_rows", *extra_cols
    )
    sleep_rows = sleep.selectExpr(
        "user_id",
        "sleep_date AS activity_date",
        *SLEEP.measure_names,
        "1L AS sleep_rows",
        *extra_cols,
    )
    return activity_rows.unionByName(
        sleep_rows.filter(USER_DAY_NOT_NULL), allowMissingColumns=True
    )


def add_up_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum rows or partial totals per user and day. A sum is null if all its inputs are null.

    `extra_aggs` are additional aggregates computed over the same groups.
    """
    sum_exprs = {
        name: f"sum({name})" for name in (*MEASURES, "activity_rows", "sleep_rows")
    }
    # Summing integer hundredths is still exact and avoids a BigDecimal for every row.
    hundredths_sql = "sum(CAST(total_distance * 100 AS BIGINT))"
    sum_exprs["total_distance"] = f"CAST({hundredths_sql} * 0.01 AS DECIMAL(20, 2))"
    totals = (F.expr(sql).alias(name) for name, sql in sum_exprs.items())
    return df.groupBy(*USER_DAY).agg(*totals, *extra_aggs)


def user_day_totals(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """Sum both datasets per user and day, including the row count from each.

    A union and one aggregation need a single shuffle of partial sums, whereas a join would need
    two shuffles and a sort. Sleep-only days are retained because activity may arrive late.
    """
    return add_up_totals(union_activity_and_sleep(activity, sleep))


def summarize_totals(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the daily summary from the totals of user-days that have activity."""
    user_days = totals.filter("activity_rows > 0")
    return user_days.select(
        *USER_DAY, *MEASURES, user_day_id().alias("user_day_id"), *extra_cols
    )


def build_daily_summary(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """Return one row per user and activity date, including that day's sleep totals."""
    return summarize_totals(user_day_totals(activity, sleep))


def compute_health_metrics(summary: DataFrame) -> DataFrame:
    """Add sleep efficiency (minutes asleep / minutes in bed), rounded to four decimal places."""
    # Use decimal division so that exact ties round correctly.
    ratio_sql = (
        "round(CAST(total_minutes_asleep AS DECIMAL(19, 0)) / total_time_in_bed, 4)"
    )
    efficiency_sql = f"IF(total_time_in_bed > 0, DOUBLE({ratio_sql}), NULL) AS sleep_efficiency_ratio"
    return summary.selectExpr(*USER_DAY, *MEASURES, efficiency_sql, "user_day_id")
