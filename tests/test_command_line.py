"""End-to-end CLI tests on real directories, from file ingestion to dashboard metrics."""

import json

import pytest

from stridelake.cli import main
from stridelake.sources.snapshot import STATE_SETTING
from tests.comparing import collect_sorted
from tests.samples import activity_csv, march_date, sleep_csv, write_files

DROP_FILES = {
    "daily_activity.csv": activity_csv(
        *((1001, march_date(day), 8450) for day in range(1, 13))
    ),
    "sleep.csv": sleep_csv((1001, march_date(1), 420)),
}


@pytest.fixture
def folders(tmp_path, warehouse):
    return [
        "--drops",
        write_files(tmp_path / "drops", DROP_FILES),
        "--warehouse",
        warehouse.root,
    ]


def parse_stdout_json(capsys) -> list[dict]:
    return [
        json.loads(line)
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == "{"
    ]


def test_run_succeeds_then_fails_on_duplicate_user_day(
    folders, lake, warehouse, tmp_path, capsys
):
    lake_args = [*folders, "--lake", lake.root]
    assert main(["run", *lake_args]) == 0
    health_df = warehouse["mart_daily_health_metrics"].read().dropna()
    assert collect_sorted(health_df, "user_day_id", "sleep_efficiency_ratio") == [
        ("1001-2025-03-01", 0.9032)
    ]

    write_files(
        tmp_path / "drops",
        {"daily_activity_2.csv": activity_csv((1001, march_date(12), 1))},
    )
    assert main(["detect", *lake_args]) == 0
    assert parse_stdout_json(capsys)[0]["pending_upload"] == 1
    assert main(["run", *lake_args]) == 1
    assert collect_sorted(
        warehouse["check_report"].read().filter("NOT passed"), "model", "check_name"
    ) == [
        ("user_activity_deviation", "unique"),
        ("user_daily_activity", "unique"),
    ]


def test_pipeline_steps_can_run_individually(folders, lake, warehouse, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    assert main(["upload", *folders, "--lake", lake.root]) == 0
    assert (
        main(
            [
                "load",
                *warehouse_args,
                "--lake",
                lake.root,
                "--incremental",
                "--no-manifest",
            ]
        )
        == 0
    )
    assert [main([step, *warehouse_args]) for step in ("build", "check", "kpi")] == [
        0,
        0,
        0,
    ]
    assert "|2025-03-12|1|0.0|" in capsys.readouterr().out.replace(" ", "")
    assert not warehouse["ingest_manifest"].exists()

    assert main(["compact", "upload_manifest", *warehouse_args]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1
    assert warehouse["upload_manifest"].read().count() == 2


def test_job_resumes_from_state_directory(spark, odd_snapshot, configure, tmp_path):
    configure(STATE_SETTING, "")
    command = [
        "job",
        "run_ledger_merge",
        "--data",
        odd_snapshot,
        "--state",
        str(tmp_path),
    ]
    for output, expected_changes in (
        ("first", {"inserted", "closed", "kept"}),
        ("second", {"kept"}),
    ):
        assert main([*command, "--output", str(tmp_path / output)]) == 0
        output_df = spark.read.parquet(str(tmp_path / output))
        assert {row.change for row in output_df.collect()} == expected_changes


def test_direct_run_is_tracked_and_marts_are_queryable(
    spark, folders, warehouse, tmp_path, capsys
):
    assert main(["run-direct", *folders]) == 0
    lines = parse_stdout_json(capsys)
    assert [
        (line["step"], line["status"], "duration_ms" in line) for line in lines
    ] == [
        ("pipeline", "started", False),
        ("ingest", "started", False),
        ("ingest", "success", True),
        ("dbt_run", "started", False),
        ("dbt_run", "success", True),
        ("pipeline", "success", False),
    ]
    (run,) = warehouse["run_ledger"].read().collect()
    assert {line["run_id"] for line in lines} == {run.run_id}
    assert (run.status, run.error_summary) == (
        "success",
        None,
    ) and run.started_at < run.finished_at
    assert warehouse["step_log"].read().count() == 6

    def run_and_collect(*command: str):
        output = str(tmp_path / command[0])
        assert main([*command, "--warehouse", warehouse.root, "--output", output]) == 0
        return collect_sorted(spark.read.parquet(output))

    assert run_and_collect("trend", "--start", "2025-03-02") == [
        (march_date(2), 1.0, 1.0, 1.0, 1, 0.0)
    ]
    sql = "SELECT count(*) AS days FROM daily_user_summary WHERE activity_date > :day"
    assert run_and_collect("sql", sql, "--set", "day", "2025-03-10") == [(2,)]
    assert run_and_collect("show", "user_baseline_activity") == [
        (1001, march_date(1), march_date(12), 12, 8450.0)
    ]


def test_step_failure_marks_run_failed_and_skips_remaining_steps(
    warehouse, tmp_path, capsys
):
    missing_dir = str(tmp_path / "missing")
    assert (
        main(["run-direct", "--drops", missing_dir, "--warehouse", warehouse.root]) == 1
    )
    events = [(line["step"], line["status"]) for line in parse_stdout_json(capsys)]
    assert events == [
        ("pipeline", "started"),
        ("ingest", "started"),
        ("ingest", "failure"),
    ]
    (run,) = warehouse["run_ledger"].read().collect()
    assert run.status == "failure" and "Drop folder not found" in run.error_summary
