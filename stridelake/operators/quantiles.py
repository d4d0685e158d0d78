"""Exact quantiles for groups that are too large for one task.

Spark's built-in `percentile` collects all values of a group in one task's memory. This module
first builds a histogram to find the narrow buckets containing the target ranks, then shuffles and
sorts only the distinct values in those buckets. The input is scanned twice but stays in place.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.joins import null_safe_join
from stridelake.session import checkpoint_rows

# Buckets are 0.4% wide on a log scale, so 23,000 buckets cover all 64-bit integers.
BUCKET_EXPR = "CAST(signum(_value) * floor(log1p(abs(_value)) * 256) AS INT)"


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    level: str | None = None,
) -> DataFrame:
    """Return one row per group, with a linearly interpolated column for each of the `quantiles`.

    Values must be finite; nulls are ignored. If set, `level` names a column of small positive
    integers. Each group then gets one row per level, starting at 1, computed over its rows at or
    above that level without duplicating the input for each level.
    """
    keys = [*group_cols, level] if level else list(group_cols)
    values = (
        df.filter(F.isnotnull(value_col))
        .select(*keys, F.col(value_col).cast("double").alias("_value"))
        .withColumn("_bucket", F.expr(BUCKET_EXPR))
    )
    histogram = values.groupBy(*keys, "_bucket").agg(F.count("*").alias("_rows"))
    if level:
        # Repartition before exploding levels so the aggregation and the window share one shuffle.
        partitioned = histogram.repartition(*group_cols)
        histogram = accumulate_over_levels(
            partitioned, [*group_cols, "_bucket"], level, ["_rows"]
        )
        values = values.withColumnRenamed(level, "_own_level")

    # Zero-based, fractional positions of the quantiles among a group's sorted values.
    positions = {name: f"{float(q)!r}D * (_total - 1)" for name, q in quantiles.items()}
    # Checkpoint so Spark knows the size of the buckets and broadcasts them only if small enough.
    target_buckets = checkpoint_rows(
        _find_quantile_buckets(histogram, keys, list(positions.values()))
    )
    candidates = null_safe_join(values, target_buckets, [*group_cols, "_bucket"])
    if level:
        candidates = candidates.filter(f"_own_level >= {level}")
    counts = candidates.groupBy(*target_buckets.columns, "_value").agg(
        F.count("*").alias("_rows")
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    ranked = counts.withColumn(
        "_through", F.col("_before") + F.sum("_rows").over(bucket_window)
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.expr(_interpolation_expr(position)).alias(name)
            for name, position in positions.items()
        )
    )


def accumulate_over_levels(
    totals: DataFrame, group_cols: Sequence[str], level: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Convert per-level totals into cumulative totals over that level and all higher levels."""
    return (
        totals.withColumn(level, F.explode(F.sequence(F.lit(1), level)))
        .groupBy(*group_cols, level)
        .agg(*(F.sum(column).alias(column) for column in sum_cols))
    )


def _find_quantile_buckets(
    histogram: DataFrame, keys: list[str], positions: list[str]
) -> DataFrame:
    """Return the buckets bracketing each position, with their row offsets and group row counts."""
    group_window = Window.partitionBy(*keys)
    buckets = histogram.withColumns(
        {
            "_before": F.sum("_rows").over(group_window.orderBy("_bucket"))
            - F.col("_rows"),
            "_total": F.sum("_rows").over(group_window),
        }
    )
    filters = (
        f"(_before <= ceil({pos}) AND floor({pos}) < _before + _rows)"
        for pos in positions
    )
    return buckets.filter(" OR ".join(filters)).drop("_rows")


def _interpolation_expr(position: str) -> str:
    low = f"min(_value) FILTER (WHERE _through > floor({position}))"
    high = f"min(_value) FILTER (WHERE _through > ceil({position}))"
    return f"{low} + max({position} - floor({position})) * ({high} - {low})"
