"""Tests that jobs are idempotent when rerun against their persisted state."""

import pytest

from stridelake.jobs import drops, lake, marts, runs
from stridelake.sources.snapshot import STATE_SETTING
from tests.comparing import assert_same_rows


@pytest.fixture
def twice(spark, odd_snapshot, configure, tmp_path):
    configure(STATE_SETTING, tmp_path)
    return lambda job: [job(spark, odd_snapshot).toArrow() for _ in range(2)]


@pytest.mark.parametrize(
    "job",
    [
        lake.upload_manifest_upsert,
        drops.ingest_manifest_upsert,
        runs.run_ledger_merge,
        marts.summary_incremental_merge,
    ],
)
def test_merge_is_idempotent(twice, job):
    first_run, second_run = twice(job)
    assert "inserted" in first_run["change"].to_pylist()
    assert set(second_run["change"].to_pylist()) == {"kept"}
    assert_same_rows(
        second_run.drop_columns("change"), first_run.drop_columns("change")
    )


@pytest.mark.parametrize(
    "job",
    [
        drops.direct_ingest_reload,
        drops.unclassed_file_tables,
        lake.detect_summary,
        lake.lake_compaction,
        lake.lake_load_incremental,
        marts.activity_upsert_latest,
        marts.warehouse_republish,
    ],
)
def test_load_is_idempotent(twice, job):
    assert_same_rows(*twice(job))


def test_second_refresh_reports_no_baseline_changes(twice):
    first_run, second_run = twice(marts.baseline_incremental_refresh)
    assert first_run.num_rows > 0 and second_run.num_rows == 0
