"""Full build of the two staging views and six marts from the landing tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from stridelake.datasets import ACTIVITY, DATASETS, SLEEP, USER_DAY, Dataset
from stridelake.models.baselines import compute_deviations, compute_user_baselines
from stridelake.models.daily import (
    build_daily_summary,
    compute_health_metrics,
    with_user_day_id,
)
from stridelake.models.staging import create_staging_view, read_landing_or_empty
from stridelake.models.volume import count_daily_rows, detect_volume_anomalies
from stridelake.operators.joins import union_all
from stridelake.session import run_concurrently
from stridelake.sources.warehouse import Warehouse

VIEWS = tuple(dataset.view for dataset in DATASETS)
MARTS = (
    "user_daily_activity",
    "daily_user_summary",
    "user_baseline_activity",
    "user_activity_deviation",
    "mart_daily_health_metrics",
    "mart_data_volume_anomaly",
)

Models = Mapping[str, DataFrame]


def build_models(
    warehouse: Warehouse,
    allow_missing: bool = False,
    watch: Callable[[str, DataFrame], DataFrame] = lambda _, df: df,
) -> Models:
    """Overwrite every mart in dependency order and return all eight models as stored.

    A missing landing table raises an error, or is treated as empty if `allow_missing` is set.
    `watch` receives the name and DataFrame of each mart and of the activity view before writing.

    Sorting within partitions by user and day needs no shuffle and improves compression of IDs,
    keys and baselines. Marts derived from a sorted mart do not need to be sorted again.
    """
    models = _create_staging_views(warehouse, allow_missing)

    def write_mart(name: str, df: DataFrame) -> DataFrame:
        models[name] = warehouse[name].replace(watch(name, df))
        return models[name]

    # Downstream marts read this table rather than the view, so activity is parsed only once.
    staged = watch(ACTIVITY.view, models[ACTIVITY.view].sortWithinPartitions(*USER_DAY))
    activity = write_mart("user_daily_activity", with_user_day_id(staged))

    def build_deviation() -> None:
        baselines = write_mart(
            "user_baseline_activity", compute_user_baselines(activity)
        )
        # Recompute the string key after the join to avoid shuffling it.
        deviations = compute_deviations(activity.drop("user_day_id"), baselines)
        columns = [*activity.columns, *deviations.drop(*activity.columns).columns]
        write_mart(
            "user_activity_deviation", with_user_day_id(deviations).select(*columns)
        )

    def build_health() -> None:
        user_days = build_daily_summary(
            activity, models[SLEEP.view]
        ).sortWithinPartitions(*USER_DAY)
        summary = write_mart("daily_user_summary", user_days)
        write_mart("mart_daily_health_metrics", compute_health_metrics(summary))

    def build_volume() -> None:
        counts = count_daily_rows(activity, "activity_date")
        write_mart("mart_data_volume_anomaly", detect_volume_anomalies(counts))

    run_concurrently(warehouse.spark, build_deviation, build_health, build_volume)
    return {name: models[name] for name in (*VIEWS, *MARTS)}


def with_materialized_activity(models: Models) -> Models:
    """Return the models with the activity view read from its equivalent materialized mart.

    This avoids scanning and parsing the landing table, but is valid only until that table changes.
    """
    return {**models, ACTIVITY.view: models["user_daily_activity"].drop("user_day_id")}


def read_stored_models(warehouse: Warehouse, allow_missing: bool = False) -> Models:
    """Read the eight models from a previous build."""
    marts = {name: warehouse[name].read() for name in MARTS}
    return {**_create_staging_views(warehouse, allow_missing), **marts}


def describe_models(models: Models) -> DataFrame:
    """Return each model's row count, user count and step sum as reconciliation control totals."""

    def describe_model(name: str, df: DataFrame) -> DataFrame:
        user_count_sql = (
            "count(DISTINCT user_id)" if "user_id" in df.columns else "NULL"
        )
        step_sum_sql = "sum(total_steps)" if "total_steps" in df.columns else "NULL"
        return df.selectExpr(
            f"'{name}' AS model",
            f"'{'view' if name in VIEWS else 'table'}' AS stored_as",
            "count(*) AS row_count",
            f"CAST({user_count_sql} AS BIGINT) AS user_count",
            f"CAST({step_sum_sql} AS BIGINT) AS step_sum",
        )

    return union_all(describe_model(name, df) for name, df in models.items())


def _create_staging_views(
    warehouse: Warehouse, allow_missing: bool
) -> dict[str, DataFrame]:
    def read_landing(dataset: Dataset) -> DataFrame:
        if allow_missing:
            return read_landing_or_empty(warehouse, dataset)
        return warehouse[dataset.table].read()

    return {
        dataset.view: create_staging_view(read_landing(dataset), dataset)
        for dataset in DATASETS
    }
