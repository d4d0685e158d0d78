"""Tests that each job's deterministic output matches its reference SQL query."""

import pytest
from pyspark.sql import functions as F

from stridelake.jobs import drops, lake, runs
from tests.comparing import assert_same_rows, run_reference_query


@pytest.fixture(params=["odd_snapshot", "small_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, time_column, statement",
    [
        (drops.ingest_manifest_upsert, "ingested_at", "ingest_manifest_after_load"),
        (lake.upload_manifest_upsert, "uploaded_at", "upload_manifest_after_upload"),
    ],
)
def test_merged_manifest_matches_sql_ignoring_write_time(
    spark, snapshot, job, time_column, statement
):
    merged_df = job(spark, snapshot)
    assert merged_df.filter(F.isnull(time_column)).isEmpty()
    normalized_df = merged_df.withColumn(
        time_column, F.expr(f"IF(change = 'kept', {time_column}, NULL)")
    )
    assert_same_rows(normalized_df, run_reference_query(statement, snapshot))


def test_failure_recovery_matches_sql_ignoring_run_ids(spark, snapshot):
    attempts = runs.tracked_run_failure_recovery(spark, snapshot).toArrow()
    assert len(set(attempts["run_id"].to_pylist())) == 2
    assert_same_rows(
        attempts.drop_columns("run_id"),
        run_reference_query("recovery_attempts", snapshot),
    )
