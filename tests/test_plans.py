"""Test the physical plan properties required to run at scale."""

import re

from pyspark.sql import functions as F

from stridelake.analytics.cohort import latest_kpi
from stridelake.ingest.detection import detect_changes
from stridelake.jobs import drops, inputs, lake, marts, users
from stridelake.models.build import build_models, with_materialized_activity
from stridelake.operators.quantiles import exact_quantiles
from stridelake.quality.checks import evaluate
from stridelake.quality.suite import SUITE
from stridelake.sources.lake import Lake
from stridelake.sources.snapshot import Snapshot
from tests.comparing import get_final_plan, collect_sorted


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle, in reverse execution order."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\), [A-Z]", plan)
    return [re.findall(r"(\w+)#", keys) for keys in matches]


def test_health_mart_uses_partial_aggregation_with_one_shuffle_and_no_join(
    spark, odd_snapshot
):
    plan = get_final_plan(inputs.health_rows(spark, odd_snapshot))
    assert get_shuffle_keys(plan) == [["user_id", "activity_date"]]
    assert "partial_sum" in plan and "Join" not in plan and "Python" not in plan


def test_baseline_window_pushes_down_limit_and_filter_and_prunes_columns(
    spark, odd_snapshot
):
    plan = get_final_plan(marts.baseline_window_rows(spark, odd_snapshot))
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* 14, Partial", pre_shuffle_plan)
    assert "GreaterThan(totalsteps,0)" in pre_shuffle_plan
    assert "struct<id:bigint,activitydate:string,totalsteps:int>" in pre_shuffle_plan


def test_rolling_baseline_aggregates_by_day_before_shuffling_by_user(
    spark, odd_snapshot
):
    plan = get_final_plan(users.rolling_baseline_deviation(spark, odd_snapshot))
    assert get_shuffle_keys(plan) == [["user_id"], ["user_id", "activity_date"]]


def test_baselines_are_not_broadcast_above_threshold(spark, odd_snapshot, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    assert "Broadcast" not in get_final_plan(
        latest_kpi(inputs.deviation_rows(spark, odd_snapshot))
    )


def test_quantiles_shuffle_only_values_near_target_ranks(spark):
    df = spark.range(1000).selectExpr("id % 2 AS g", "id AS v")
    plan = get_final_plan(exact_quantiles(df, ["g"], "v", {"middle": 0.5}))
    _, pre_join_plan = plan.split("BroadcastHashJoin")
    assert get_shuffle_keys(pre_join_plan) == []


def test_quality_checks_on_new_build_do_not_reparse_activity(spark, odd_snapshot):
    models = build_models(
        Snapshot(spark, odd_snapshot).warehouse("raw_activity", "raw_sleep")
    )
    report_df = evaluate(with_materialized_activity(models), SUITE)
    assert not any("raw_activity" in path for path in report_df.inputFiles())
    assert collect_sorted(report_df) == collect_sorted(evaluate(models, SUITE))


def test_classification_does_not_read_file_contents(spark, odd_snapshot):
    assert "body" not in get_final_plan(
        drops.drop_file_classification(spark, odd_snapshot)
    )


def test_detection_does_not_read_lake_object_contents(
    spark, odd_snapshot, warehouse, tmp_path
):
    tables = Snapshot(spark, odd_snapshot)
    fail_on_read_df = tables["lake_objects"].withColumn(
        "body", F.expr("STRING(raise_error(object_key))")
    )
    changes_df = detect_changes(
        tables["drop_files"],
        Lake(spark, str(tmp_path / "lake"), fail_on_read_df),
        warehouse,
    )
    assert not changes_df.filter("upload_state = 'repair'").isEmpty()


def test_object_key_derivation_does_not_shuffle_file_contents(spark, odd_snapshot):
    plan = get_final_plan(lake.lake_object_keys(spark, odd_snapshot))
    _, pre_shuffle_plan = plan.split("Exchange ")
    assert "partial_min" in pre_shuffle_plan
