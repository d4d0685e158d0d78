"""Volume anomaly detection: flag days whose row count is far from the trailing average."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Flag a day when its row count deviates by more than 30% from the mean of the previous 7 days.
TRAILING_DAYS = 7
TOLERANCE_PERCENT = 30


def count_daily_rows(df: DataFrame, date_col: str, *series_cols: str) -> DataFrame:
    """Count rows per `metric_date`, including null dates. Supports streaming DataFrames."""
    grouped = df.groupBy(*series_cols, F.col(date_col).alias("metric_date"))
    return grouped.agg(F.count("*").alias("row_count"))


def detect_volume_anomalies(
    counts: DataFrame,
    trailing_days: int = TRAILING_DAYS,
    tolerance_percent: int = TOLERANCE_PERCENT,
) -> DataFrame:
    """Compare each date's count with the mean of the previous `trailing_days` non-empty dates."""
    # An unpartitioned window is safe here because there is only one row per date.
    window = Window.orderBy(F.asc_nulls_last("metric_date")).rowsBetween(
        -trailing_days, -1
    )
    history = counts.withColumns(
        {
            "earlier_rows": F.sum("row_count").over(window),
            "earlier_days": F.count("*").over(window),
        }
    )
    return _flag_anomalies(history, tolerance_percent)


def detect_calendar_anomalies(
    counts: DataFrame,
    series_col: str,
    trailing_days: int = TRAILING_DAYS,
    tolerance_percent: int = TOLERANCE_PERCENT,
) -> DataFrame:
    """Like `detect_volume_anomalies`, but per series and calendar day, so empty days are flagged.

    An empty day is reported only while its trailing window contains rows. The gap after a clock
    reset to 1970 therefore produces a week of rows rather than decades.
    """
    dated = counts.dropna(subset="metric_date").withColumn(
        "day", F.unix_date("metric_date")
    )
    # Explode each count to its own day and to every day whose trailing window includes it.
    exploded = (
        dated.withColumn("last_day", F.max("day").over(Window.partitionBy(series_col)))
        .withColumn("age", F.explode(F.expr(f"sequence(0, {trailing_days})")))
        .filter("day + age <= last_day")
    )
    history = exploded.groupBy(
        series_col, F.expr("date_from_unix_date(day + age) AS metric_date")
    ).agg(
        F.expr("sum(IF(age = 0, row_count, 0)) AS row_count"),
        F.expr("sum(row_count) FILTER (WHERE age > 0) AS earlier_rows"),
        F.expr("count_if(age > 0) AS earlier_days"),
    )
    return _flag_anomalies(history, tolerance_percent, series_col)


def _flag_anomalies(
    history: DataFrame, tolerance_percent: int, *series_cols: str
) -> DataFrame:
    # Use integer arithmetic because counts often fall exactly on the threshold.
    is_anomaly = f"100 * abs(row_count * earlier_days - earlier_rows) > {tolerance_percent} * earlier_rows"
    return history.selectExpr(
        *series_cols,
        "metric_date",
        "row_count",
        "try_divide(earlier_rows, earlier_days) AS trailing_avg_row_count",
        f"coalesce({is_anomaly}, false) AS row_count_anomaly_flag",
    )
