"""Per-day activity effects, controlling for which users reported on each day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.datasets import MAX_DAILY_STEPS, USER_DAY
from stridelake.models.daily import USER_DAY_NOT_NULL


def fit_day_factors(activity_df: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit log steps as a user effect plus a day effect, using alternating means.

    A `day_factor` of 1.1 means about 10% more steps than that day's users usually take. The
    user-days are repartitioned by user once and every iteration reuses that shuffle; only the day
    effects, one row per calendar day, are broadcast between iterations.
    """
    valid_df = activity_df.filter(
        f"{USER_DAY_NOT_NULL} AND total_steps BETWEEN 1 AND {MAX_DAILY_STEPS}"
    )
    log_steps_df = (
        valid_df.groupBy(*USER_DAY)
        .agg(F.expr("ln(avg(total_steps)) AS log_steps"))
        .repartition("user_id")
    )
    user_effect = F.avg(F.expr("log_steps - effect")).over(
        Window.partitionBy("user_id")
    )

    def update_effects(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("level", user_effect)
            .groupBy("activity_date")
            .agg(
                F.expr("count(*) AS user_count"),
                F.expr("avg(log_steps - level) AS effect"),
            )
        )

    effects_df = update_effects(log_steps_df.withColumn("effect", F.lit(0.0)))
    for _ in range(num_iterations - 1):
        effects_df = update_effects(
            log_steps_df.join(
                F.broadcast(effects_df.drop("user_count")), "activity_date"
            )
        )
    return effects_df.selectExpr(
        "activity_date", "user_count", "exp(effect) AS day_factor"
    )
