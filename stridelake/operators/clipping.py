"""Iterative sigma clipping of integer values per key, using exact arithmetic.

Each iteration removes values strictly more than `sigmas` population standard deviations from the
mean, until none are removed. Floating point would misclassify values exactly on the threshold, so
it is used only to estimate the bounds, which are then determined with integer arithmetic.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import lookup_join, union_all
from stridelake.session import checkpoint_rows


def sigma_clip(
    df: DataFrame, key_col: str, value_col: str, sigmas: int = 3
) -> DataFrame:
    """Return `kept_rows`, `removed_rows`, `rounds` and the clipped `mean` and `maximum` per key.

    Each iteration is a single aggregation of partial sums over the keys that have not converged,
    so no task has to hold all of a key's values, regardless of skew.
    """
    values = df.select(key_col, F.col(value_col).cast("bigint").alias("value")).dropna()
    converged, initial_count = [], F.count("*")
    for iteration in count():
        moments = values.groupBy(key_col).agg(
            initial_count.alias("all_rows"),
            F.expr("count(*) AS n"),
            F.expr("sum(CAST(value AS DECIMAL(18))) AS total"),
            F.expr("sum(CAST(value * value AS DECIMAL(28))) AS squares"),
            F.expr("min(value) AS minimum"),
            F.expr("max(value) AS maximum"),
        )
        state = checkpoint_rows(_with_clip_bounds(moments, sigmas))
        has_converged = F.expr("low <= minimum AND maximum <= high")
        converged.append(
            state.filter(has_converged).selectExpr(
                key_col,
                "n AS kept_rows",
                "all_rows - n AS removed_rows",
                f"{iteration} AS rounds",
                "CAST(total AS DOUBLE) / n AS mean",
                "maximum",
            )
        )
        unconverged = state.filter(~has_converged).select(
            key_col, "all_rows", "low", "high"
        )
        if unconverged.isEmpty():
            return union_all(converged)
        with_bounds = lookup_join(
            values.drop("all_rows"), unconverged, [key_col], "inner"
        )
        values = checkpoint_rows(
            with_bounds.filter("value BETWEEN low AND high").drop("low", "high")
        )
        initial_count = F.max("all_rows")


def _with_clip_bounds(moments: DataFrame, sigmas: int) -> DataFrame:
    """Add `low` and `high`, the inclusive integer bounds of the values that an iteration retains.

    With the mean written as `whole + rest / n`, and `spread` the sum of squared deviations from
    `whole`, the value `whole + d` is retained if (n d - rest)^2 <= sigmas^2 (n spread - rest^2).
    Dividing both sides by n keeps every term within the 38-digit decimal precision limit.
    """
    centered = (
        moments.withColumn("whole", F.expr("total DIV n"))
        .withColumn("rest", F.expr("total % n"))
        .withColumn("spread", F.expr("squares - whole * (total + rest)"))
    )
    remainder_term = f"({sigmas**2 + 1} * rest * rest + n - 1) DIV n"
    is_inlier = f"CAST(n AS DECIMAL(19)) * d * d - 2 * d * rest + {remainder_term} <= {sigmas**2} * spread"
    max_deviation = (
        f"{sigmas} * sqrt(greatest(DOUBLE(spread) / n - pow(DOUBLE(rest) / n, 2), 0))"
    )

    def build_bound_candidates(sign: str) -> str:
        estimate = f"BIGINT(rint(DOUBLE(rest) / n {sign} {max_deviation}))"
        return f"filter(sequence({estimate} - 1, {estimate} + 1), d -> {is_inlier})"

    return centered.selectExpr(
        *moments.columns,
        f"whole + array_min({build_bound_candidates('-')}) AS low",
        f"whole + array_max({build_bound_candidates('+')}) AS high",
    )
