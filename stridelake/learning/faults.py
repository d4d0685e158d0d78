"""Detect device faults that rule-based checks miss: days with mutually inconsistent metrics.

Tracker metrics are correlated: steps imply active minutes, distance and calories, and minutes sum
to a day. Each signal below captures one such relationship. Baselines are estimated per signal and
activity level from percentiles, which are robust to the rare faults in the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import MAX_DAILY_STEPS, USER_DAY
from stridelake.models.daily import USER_DAY_NOT_NULL
from stridelake.operators.ordering import with_running_total
from stridelake.session import checkpoint_rows

# Flag a day when a signal is more than this many robust standard deviations from its median.
ANOMALY_THRESHOLD = 6.0

# Days are bucketed by step count into equal-sized levels, so that faults cannot dominate a level.
NUM_ACTIVITY_LEVELS = 10

# Absolute z-score of the 5th and 95th percentiles of a normal distribution.
NORMAL_P95 = 1.645
# Lower bound on the standard deviation. Signals are log-scaled, so this is about 3%.
MIN_SPREAD = 0.03

ACTIVE_MINUTES = (
    "(BIGINT(very_active_minutes) + fairly_active_minutes + lightly_active_minutes)"
)
EFFORT_MINUTES = (
    "(3L * very_active_minutes + 2L * fairly_active_minutes + lightly_active_minutes)"
)

# The additive constants smooth the ratios on low-activity days, which are noisy but valid.
SIGNALS = {
    "stride": "(1000 * DOUBLE(total_distance) + 375) / (total_steps + 500)",
    "pace": f"({EFFORT_MINUTES} + 20) / (total_steps + 500)",
    "energy": "(calories + 100L) / (total_steps + 20000)",
    "day_length": f"{ACTIVE_MINUTES} + sedentary_minutes + 480",
    "sleep_length": "total_time_in_bed / sleep_rows + 240",
    "sleep_efficiency": "try_divide(total_minutes_asleep + 60L, total_time_in_bed + 60L)",
}

OUTPUT_COLUMNS = (
    *USER_DAY,
    "total_steps",
    "total_distance",
    "calories",
    "total_time_in_bed",
)


def rank_faulty_days(
    totals: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank anomalous user-days that pass all rule-based checks, highest score first.

    `totals` holds the user-day totals. The `signal` column names each day's most anomalous signal.
    """
    days = _with_levels(checkpoint_rows(_with_signals(_filter_valid_days(totals))))
    top_signal = F.greatest(*map(_anomaly_score, SIGNALS)).alias("worst")
    # Broadcast the percentiles, which have only one row per activity level.
    scored = days.join(F.broadcast(_signal_percentiles(days)), "level").select(
        *OUTPUT_COLUMNS, top_signal
    )
    anomalies = checkpoint_rows(
        scored.select(*OUTPUT_COLUMNS, "worst.*").filter(
            F.col("fault_score") > threshold
        )
    )
    sort_order = [F.desc("fault_score"), *USER_DAY]
    ranked = with_running_total(anomalies, "fault_rank", F.lit(1), sort_order)
    return ranked.select("fault_rank", *anomalies.columns).orderBy("fault_rank")


def _filter_valid_days(totals: DataFrame) -> DataFrame:
    return totals.filter(
        f"{USER_DAY_NOT_NULL} AND activity_rows = 1 AND total_steps BETWEEN 0 AND {MAX_DAILY_STEPS}"
        " AND coalesce(try_divide(total_minutes_asleep, total_time_in_bed) BETWEEN 0 AND 1, true)"
    )


def _with_signals(days: DataFrame) -> DataFrame:
    # The logarithm is undefined for non-positive values, so replace them with a small epsilon.
    log_signals = (
        f"ln(IF({value} <= 0, 1e-9, {value})) AS {name}"
        for name, value in SIGNALS.items()
    )
    return days.selectExpr(*OUTPUT_COLUMNS, *log_signals)


def _with_levels(days: DataFrame) -> DataFrame:
    boundaries = days.approxQuantile(
        "total_steps",
        [i / NUM_ACTIVITY_LEVELS for i in range(1, NUM_ACTIVITY_LEVELS)],
        0.002,
    )
    above_boundary = (
        (F.col("total_steps") > boundary).cast("int") for boundary in boundaries
    )
    return days.withColumn("level", sum(above_boundary, F.lit(0)))


def _signal_percentiles(days: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of each signal per activity level."""
    quantiles = [0.05, 0.5, 0.95]
    aggregates = (
        F.approx_percentile(name, quantiles, 500).alias(f"usual_{name}")
        for name in SIGNALS
    )
    return days.groupBy("level").agg(*aggregates)


def _anomaly_score(signal: str) -> Column:
    """Compute an absolute robust z-score. Signals are skewed, so each tail uses its own spread."""
    low, median, high = (F.col(f"usual_{signal}")[index] for index in range(3))
    deviation = F.col(signal) - median
    spread = F.when(deviation < 0, median - low).otherwise(high - median) / NORMAL_P95
    score = F.abs(deviation) / F.greatest(spread, F.lit(MIN_SPREAD))
    return F.struct(score.alias("fault_score"), F.lit(signal).alias("signal"))
