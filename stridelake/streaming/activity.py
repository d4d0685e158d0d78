"""Streaming queries over staged activity and sleep rows, invariant to batch size and order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.analytics.cohort import IS_LOW_ACTIVITY, MIN_BASELINE_DAYS, RATIO
from stridelake.datasets import USER_DAY
from stridelake.models.daily import union_activity_and_sleep
from stridelake.models.incremental import merge_totals, refresh_baselines
from stridelake.models.volume import count_daily_rows, detect_volume_anomalies
from stridelake.operators.joins import anti_join
from stridelake.quality.diagnostics import ROW_VIOLATIONS, violation_aggregates
from stridelake.sources.warehouse import Warehouse
from stridelake.streaming.sink import start


def maintain_totals(
    activity: DataFrame,
    sleep: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Update `user_day_totals`, which backs the daily summary. Either input may arrive first.

    The table is the only state. Without a watermark to evict state, a streaming aggregation
    would have to retain a second copy of every user-day indefinitely.
    """
    records = union_activity_and_sleep(activity, sleep)
    merge = partial(merge_totals, warehouse)
    return start(records, warehouse, "totals", ["user_day_totals"], merge, every=every)


def maintain_baselines(
    activity: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update `baseline_state`, recomputing a baseline when an earlier day arrives late."""
    steps = activity.select(*USER_DAY, "total_steps")
    refresh = partial(refresh_baselines, warehouse)
    return start(
        steps, warehouse, "baselines", ["baseline_state"], refresh, every=every
    )


def maintain_volume(
    activity: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the volume anomaly mart. Late rows also change the rolling means of later days."""

    def refresh_anomalies(daily_counts: DataFrame, _: str) -> None:
        warehouse["mart_data_volume_anomaly"].replace(
            detect_volume_anomalies(daily_counts)
        )

    # Complete output mode emits one row per calendar day.
    daily_counts = count_daily_rows(activity, "activity_date")
    output_tables = ["mart_data_volume_anomaly"]
    return start(
        daily_counts,
        warehouse,
        "volume",
        output_tables,
        refresh_anomalies,
        "complete",
        every,
    )


def maintain_hourly_quality(
    activity: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update `hourly_quality` with invalid row counts per UTC hour of `landed_at`."""
    any_violation = " OR ".join(ROW_VIOLATIONS.values())
    hourly_counts = activity.groupBy(
        F.window("landed_at", "1 hour").start.alias("window_start")
    ).agg(*violation_aggregates(), F.expr(f"count_if({any_violation}) AS bad_rows"))
    upsert = warehouse["hourly_quality"].add
    return start(
        hourly_counts, warehouse, "quality", ["hourly_quality"], upsert, "update", every
    )


def deduplicate_activity(
    activity: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each distinct row to `distinct_activity` once, however late its duplicates arrive.

    Batches are deduplicated against the target table, so there is no state to expire. Unlike
    streaming `dropDuplicates`, this also reduces heavily duplicated rows before they are shuffled
    to a single task.
    """
    table = warehouse["distinct_activity"]

    def append_new_rows(batch_df: DataFrame, _: str) -> None:
        new_rows = batch_df.distinct()
        if table.exists():
            new_rows = anti_join(new_rows, table.beside(batch_df), new_rows.columns)
        table.add(new_rows)

    return start(
        activity,
        warehouse,
        "distinct",
        ["distinct_activity"],
        append_new_rows,
        every=every,
    )


def maintain_deviation_alerts(
    activity: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert one row into `deviation_alerts` for each user-day far below the user's baseline.

    Each batch re-reads `user_baseline_activity`, so a rebuilt mart takes effect immediately.
    """
    alerts_table = warehouse["deviation_alerts"]

    def upsert_alerts(batch_df: DataFrame, _: str) -> None:
        baselines = warehouse["user_baseline_activity"].read()
        eligible_baselines = baselines.filter(
            f"baseline_active_days >= {MIN_BASELINE_DAYS}"
        )
        # Only a day's minimum determines its alert, and one row per user-day avoids join skew.
        daily_min_steps = batch_df.groupBy(*USER_DAY).agg(
            F.min("total_steps").alias("total_steps")
        )
        alerts = (
            daily_min_steps.join(eligible_baselines, "user_id")
            .withColumn(RATIO, F.expr("total_steps / baseline_steps"))
            .filter(f"activity_date > baseline_end_date AND {IS_LOW_ACTIVITY}")
            .select(*USER_DAY, "total_steps", "baseline_steps", RATIO)
        )
        if alerts_table.exists():
            existing_alerts = alerts_table.beside(batch_df).selectExpr(
                *USER_DAY, "total_steps AS known"
            )
            joined = alerts.join(existing_alerts, list(USER_DAY), "left")
            alerts = joined.filter("known IS NULL OR total_steps < known").drop("known")
        alerts_table.add(alerts)

    steps = activity.select(*USER_DAY, "total_steps")
    return start(
        steps, warehouse, "alerts", ["deviation_alerts"], upsert_alerts, every=every
    )
