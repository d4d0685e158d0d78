"""Cohort trends that compare each user's steps with their own baseline.

`deviation_df` is the deviation mart, or any DataFrame with its `COHORT_COLUMNS`. A row's ratio is
its steps divided by the user's baseline. Shares are row-based, so a duplicated day counts twice.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.datasets import USER_DAY
from stridelake.functions.calendar import week_start, in_date_range
from stridelake.models.baselines import BASELINE_DAYS
from stridelake.models.daily import USER_DAY_NOT_NULL
from stridelake.operators.joins import null_safe_join, lookup_join
from stridelake.operators.quantiles import exact_quantiles, accumulate_over_levels
from stridelake.session import checkpoint_rows

# Default minimum number of active baseline days for a user to be included in the cohort.
MIN_BASELINE_DAYS = 10
# Thresholds for low activity (steps-to-baseline ratio) and poor sleep (efficiency).
LOW_RATIO = 0.8
POOR_EFFICIENCY = 0.85

RATIO = "steps_pct_of_baseline"
EFFICIENCY = "sleep_efficiency_ratio"
IS_LOW_ACTIVITY = f"{RATIO} < {LOW_RATIO}D"
QUARTILES = {"median_pct": 0.5, "p25": 0.25, "p75": 0.75}

COHORT_COLUMNS = (*USER_DAY, RATIO, "baseline_active_days", "baseline_end_date")


def date_bounds(df: DataFrame) -> DataFrame:
    """Return the earliest and latest dates, used as the dashboard's default range."""
    return df.selectExpr(
        "min(activity_date) AS min_date", "max(activity_date) AS max_date"
    )


@dataclass(frozen=True)
class Cohort:
    """Dashboard filters: an inclusive date range and a minimum number of baseline days.

    Setting only `start` selects that single day; omitting both bounds selects all dates.
    """

    start: date | None = None
    end: date | None = None
    min_baseline_days: int = MIN_BASELINE_DAYS

    def __post_init__(self):
        if not 1 <= self.min_baseline_days <= BASELINE_DAYS:
            raise ValueError(f"min_baseline_days must be from 1 to {BASELINE_DAYS}")

    def rows(self, deviation_df: DataFrame) -> DataFrame:
        """Return the rows that match the filters and have a non-null ratio."""
        return (
            deviation_df.select(*COHORT_COLUMNS)
            .filter(in_date_range("activity_date", self.start, self.end or self.start))
            .filter(
                f"{RATIO} IS NOT NULL AND baseline_active_days >= {self.min_baseline_days}"
            )
        )


DEFAULT_COHORT = Cohort()
UNFILTERED_COHORT = Cohort(min_baseline_days=1)


def daily_trend(deviation_df: DataFrame, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Compute daily exact ratio quartiles, user count and low-activity share, ordered by date."""
    return _trend(cohort.rows(deviation_df), ["activity_date"]).orderBy("activity_date")


def scale_to_percent(trend_df: DataFrame) -> DataFrame:
    """Convert a trend's low-activity share to a percentage (0 to 100) for charts."""
    scaled_df = trend_df.withColumn(
        "percent_below_0_8", F.expr("pct_users_below_0_8 * 100")
    )
    return scaled_df.drop("pct_users_below_0_8")


def trend_per_threshold(deviation_df: DataFrame) -> DataFrame:
    """Compute the daily trend for every `min_baseline_days` value, at about the cost of one."""
    cohort_df = UNFILTERED_COHORT.rows(deviation_df).withColumn(
        "min_baseline_days", F.col("baseline_active_days").cast("int")
    )
    return _trend(cohort_df, ["activity_date"], level="min_baseline_days")


def trend_by_tenure(
    deviation_df: DataFrame, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the trend by weeks since each user's baseline ended, to show engagement decay."""
    post_baseline_df = cohort.rows(deviation_df).filter(
        "activity_date > baseline_end_date"
    )
    weeks_after = F.expr(
        "CAST((datediff(activity_date, baseline_end_date) + 6) DIV 7 AS INT)"
    )
    return _trend(
        post_baseline_df.withColumn("weeks_after", weeks_after), ["weeks_after"]
    )


def trend_by_label(
    deviation_df: DataFrame,
    users_df: DataFrame,
    label_col: str,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Compute the daily trend by `label_col`, a column of `users_df` (one row per user)."""
    labelled_df = lookup_join(
        cohort.rows(deviation_df),
        users_df.select("user_id", label_col),
        ["user_id"],
        "inner",
    )
    return _trend(
        checkpoint_rows(labelled_df.select(label_col, *USER_DAY, RATIO)),
        [label_col, "activity_date"],
    )


def sleep_trend(health_df: DataFrame) -> DataFrame:
    """Compute exact sleep efficiency quartiles and the share of poor nights for each date.

    `health_df` is the health mart. Efficiencies outside 0 to 1 are excluded as device faults.
    """
    valid_df = health_df.filter(f"{EFFICIENCY} BETWEEN 0 AND 1").select(
        "activity_date", EFFICIENCY
    )
    nights_df = checkpoint_rows(valid_df)
    counts_df = nights_df.groupBy("activity_date").agg(
        F.expr("count(*) AS nights"),
        F.expr(f"count_if({EFFICIENCY} < {POOR_EFFICIENCY}D) / count(*) AS share_poor"),
    )
    probabilities = {"median_efficiency": 0.5, "p25": 0.25, "p75": 0.75}
    quartiles_df = exact_quantiles(
        nights_df, ["activity_date"], EFFICIENCY, probabilities
    )
    return quartiles_df.join(counts_df, "activity_date")


def latest_kpi(deviation_df: DataFrame, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Return the active user count and low-activity percentage for the trend's latest date."""
    cohort_df = cohort.rows(deviation_df)
    latest_df = cohort_df.filter(
        F.col("activity_date") == cohort_df.select(F.max("activity_date")).scalar()
    )
    percent_sql = "bround(CAST(low_rows AS DECIMAL(20, 0)) * 100 / row_count, 1)"
    return _aggregate_counts(latest_df, ["activity_date"]).selectExpr(
        "activity_date",
        "active_users",
        f"CAST({percent_sql} AS DECIMAL(4, 1)) AS percent_below_0_8",
    )


def weekly_retention(activity_df: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    active_df = activity_df.filter(f"{USER_DAY_NOT_NULL} AND total_steps > 0")
    # Each set holds at most one entry per calendar week and is pre-aggregated before the shuffle.
    users_df = active_df.groupBy("user_id").agg(
        F.collect_set(week_start("activity_date")).alias("weeks")
    )
    user_weeks_df = users_df.withColumn("cohort_week", F.array_min("weeks")).select(
        "cohort_week", F.explode("weeks").alias("week")
    )
    counts_df = user_weeks_df.groupBy(
        "cohort_week",
        F.expr("CAST(datediff(week, cohort_week) DIV 7 AS INT) AS week_no"),
    ).agg(F.count("*").alias("active_users"))
    # Every member is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts_df.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.expr("active_users / cohort_size")
    )


def _trend(
    df: DataFrame, group_cols: Sequence[str], level: str | None = None
) -> DataFrame:
    keys = [level, *group_cols] if level else list(group_cols)
    counts_df = _aggregate_counts(df, keys)
    if level:
        # Each user has one level, so distinct user counts are additive across levels.
        counts_df = accumulate_over_levels(
            counts_df, group_cols, level, ["active_users", "row_count", "low_rows"]
        )
    quartiles_df = exact_quantiles(df, group_cols, RATIO, QUARTILES, level)
    return null_safe_join(quartiles_df, counts_df, keys).selectExpr(
        *keys, *QUARTILES, "active_users", "low_rows / row_count AS pct_users_below_0_8"
    )


def _aggregate_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.expr("count(DISTINCT user_id) AS active_users"),
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({IS_LOW_ACTIVITY}) AS low_rows"),
    )
