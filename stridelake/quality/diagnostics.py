"""Diagnostics that trace failed checks to the rows and loads that caused them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.datasets import ACTIVITY, USER_DAY, Dataset
from stridelake.functions.calendar import user_day_id, utc_date
from stridelake.models.daily import USER_DAY_NOT_NULL
from stridelake.models.staging import stage
from stridelake.operators.joins import union_all
from stridelake.quality.checks import AcceptedRange, AcceptedValues
from stridelake.quality.suite import STEPS_RANGE

# Row-level violation predicates for staged activity, keyed by the name of their count column.
ROW_VIOLATIONS = {
    "null_users": "user_id IS NULL",
    "null_dates": "activity_date IS NULL",
    "steps_out_of_range": STEPS_RANGE.violation(),
}


def violation_aggregates() -> list[Column]:
    """Return aggregates that count all activity rows and the rows with each violation."""
    counts = (
        F.expr(f"count_if({expr}) AS {name}") for name, expr in ROW_VIOLATIONS.items()
    )
    return [F.expr("count(*) AS row_count"), *counts]


def find_null_key_rows(landing_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per null user or date in staging, with the cause and the raw date string."""
    keys = (dataset.user, dataset.date)
    missing_flags = (F.expr(f"{key.landed} IS NULL AS no_{key.name}") for key in keys)
    raw_date = F.col(dataset.date.landed).alias("raw_date")
    staged = stage(landing_df, dataset, raw_date, "landed_at", *missing_flags)
    stack_args = ", ".join(
        f"'{key.name}', {key.name} IS NULL, IF(no_{key.name}, 'missing', 'unreadable')"
        for key in keys
    )
    unpivoted = staged.selectExpr(
        "*", f"stack(2, {stack_args}) AS (column_name, failed, cause)"
    )
    return unpivoted.filter("failed").selectExpr(
        f"'{dataset.view}' AS model",
        "column_name",
        "user_id",
        "raw_date",
        "landed_at",
        "cause",
    )


def find_duplicate_user_days(activity: DataFrame) -> DataFrame:
    """Return duplicate user-days. `n_versions` is 1 for exact duplicates, higher for conflicts."""
    versions = (
        activity.filter(USER_DAY_NOT_NULL)
        .groupBy(*USER_DAY, *ACTIVITY.measure_names)
        .count()
    )
    user_day_counts = versions.groupBy(*USER_DAY).agg(
        F.expr("sum(count) AS n_records"), F.expr("count(*) AS n_versions")
    )
    return user_day_counts.filter("n_records > 1").select(
        user_day_id().alias("user_day_id"), "n_records", "n_versions"
    )


def measure_duplicate_inflation(activity: DataFrame) -> DataFrame:
    """Compare the daily summary's step total per date with the total of the latest rows only."""
    grouped = activity.filter(USER_DAY_NOT_NULL).groupBy(*USER_DAY)
    user_day_totals = grouped.agg(
        F.expr("count(*) AS versions"),
        F.expr("sum(total_steps) AS summed"),
        F.expr("max(struct(landed_at, total_steps)).total_steps AS latest"),
    )
    return user_day_totals.groupBy("activity_date").agg(
        F.expr("count(*) AS user_days"),
        F.expr("count_if(versions > 1) AS resent_user_days"),
        F.expr("sum(summed) AS summed_steps"),
        F.expr("sum(latest) AS latest_steps"),
        F.expr("try_divide(sum(summed), sum(latest)) AS inflation"),
    )


def find_out_of_range_rows(
    model: str, df: DataFrame, check: AcceptedRange
) -> DataFrame:
    """Return the user-days that fail a range check, labeled as below or above the range."""
    return check.failures(df).selectExpr(
        f"'{model}' AS model",
        f"'{check.column}' AS column_name",
        *USER_DAY,
        f"CAST({check.column} AS DOUBLE) AS bad_value",
        f"IF({check.below()}, 'below', 'above') AS side",
    )


def find_unaccepted_values(
    df: DataFrame, checks: Mapping[str, AcceptedValues]
) -> DataFrame:
    """Return the values rejected by each named check, with their row counts."""
    return union_all(
        check.failures(df).select(
            F.lit(name).alias("rule_name"), "bad_value", "n_records"
        )
        for name, check in checks.items()
    )


def count_violations_by_load_day(activity: DataFrame) -> DataFrame:
    """Count violations per load date. Duplicates are attributed to the later load."""
    loads = activity.withColumn("load_date", utc_date("landed_at"))
    violation_counts = loads.groupBy("load_date").agg(
        *violation_aggregates(), F.expr(f"count_if({USER_DAY_NOT_NULL}) AS keyed_rows")
    )
    new_user_day_counts = (
        loads.filter(USER_DAY_NOT_NULL)
        .groupBy(*USER_DAY)
        .agg(F.min("load_date").alias("load_date"))
        .groupBy("load_date")
        .agg(F.count("*").alias("new_user_days"))
    )
    return violation_counts.join(new_user_day_counts, "load_date", "left").selectExpr(
        "load_date",
        "row_count",
        *ROW_VIOLATIONS,
        "keyed_rows - coalesce(new_user_days, 0) AS repeated_user_days",
    )


def compute_arrival_lags(records: DataFrame) -> DataFrame:
    """Return the distribution of days from `record_date` to load date for each `table_name`.

    The cumulative share indicates the lookback window that an incremental run needs.
    """
    lag = F.datediff(utc_date("landed_at"), "record_date").alias("lag_days")
    counts = (
        records.filter("record_date IS NOT NULL")
        .groupBy("table_name", lag)
        .agg(F.count("*").alias("row_count"))
    )
    # There is one row per lag, so window partition size is bounded by the date range.
    window = Window.partitionBy("table_name")
    share = F.sum("row_count").over(window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(window)
    return counts.withColumn("cumulative_share", share)
