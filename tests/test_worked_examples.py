"""Tests for jobs on small inputs, with results computed by hand independently of the jobs' SQL."""

import pytest

from stridelake.jobs import drops, lake, marts, runs, users
from stridelake.sources.snapshot import STATE_SETTING
from tests.comparing import collect_sorted
from tests.samples import (
    make_activity_row,
    activity_csv,
    march_timestamp,
    march_date,
    sleep_csv,
    step_line,
    write_snapshot,
)


@pytest.fixture
def run(spark, tmp_path, configure):
    """Return a function that runs a job on the given tables, writing to the `warehouse` fixture."""
    configure(STATE_SETTING, tmp_path)
    return lambda job, **tables: job(
        spark, write_snapshot(tmp_path / "snapshot", **tables)
    )


def days(user_id: int, steps_by_day: dict[int, int | None]) -> list[tuple]:
    return [
        make_activity_row(user_id, march_date(day), steps)
        for day, steps in steps_by_day.items()
    ]


def make_baseline_rows(user_id: int) -> list[tuple]:
    """Build activity rows for a 1,000-step baseline ending on 14 March."""
    return days(user_id, dict.fromkeys(range(1, 15), 1000))


def dropped(file_contents: dict[str, str]) -> list[tuple]:
    return [
        (name, content, march_timestamp(hour))
        for hour, (name, content) in enumerate(file_contents.items())
    ]


def test_streak_ends_on_date_gap_null_steps_or_exactly_80_percent_of_baseline(run):
    post_baseline_steps = {
        15: 100,
        16: 200,
        17: 300,
        18: 800,
        19: 0,
        20: 0,
        21: None,
        22: 0,
        23: 0,
        25: 0,
    }
    incomplete_baseline_rows = days(
        2, {**dict.fromkeys(range(1, 10), 1000), 10: 0, 11: 0, 12: 0}
    )
    rows = [
        *make_baseline_rows(1),
        *days(1, post_baseline_steps),
        *days(1, {17: 300}),
        *incomplete_baseline_rows,
    ]
    result_df = run(users.below_baseline_streaks, raw_activity=rows)
    assert collect_sorted(result_df) == [
        (1, march_date(15), march_date(17), 3, pytest.approx(0.3))
    ]


def test_rolling_baseline_is_median_of_previous_14_active_days(run):
    rows = days(1, {**{day: 100 * day for day in range(1, 16)}, 16: 0, 60: 1700})
    result_rows = collect_sorted(
        run(users.rolling_baseline_deviation, raw_activity=rows).drop("user_id")
    )
    assert result_rows[:3] + result_rows[-2:] == [
        (march_date(1), 100, 0, None, None),
        (march_date(2), 200, 1, 100, 2),
        (march_date(3), 300, 2, 150, 2),
        (march_date(16), 0, 14, 850, 0),
        (march_date(60), 1700, 14, 850, 2),
    ]


def test_failure_streak_ends_only_on_success(run):
    statuses = [
        "failure",
        "running",
        "Success",
        "failure",
        "success",
        "success",
        "failure",
    ]
    ledger = [
        (f"r{hour}", march_timestamp(hour), None, status, None)
        for hour, status in enumerate(statuses)
    ]
    result_df = run(runs.run_failure_streaks, run_ledger=ledger)
    streaks = collect_sorted(
        result_df, "first_run_id", "failed_runs", "recovery_run_id"
    )
    assert streaks == [("r0", 2, "r4"), ("r6", 1, None)]


def test_duration_stats_use_only_first_end_event_per_step(run):
    events = [
        ("a", "success", 100),
        ("b", "failure", 300),
        ("a", "success", 9),
        ("c", "started", 9),
    ]
    log = [
        (
            hour,
            march_timestamp(hour),
            step_line(run_id, "ingest", status, duration_ms=duration),
        )
        for hour, (run_id, status, duration) in enumerate(events)
    ]
    result_df = run(runs.step_duration_stats, step_log=log)
    assert collect_sorted(result_df) == [
        (march_date(1), "ingest", 2, 1, 200, pytest.approx(290), 300)
    ]


def test_non_step_log_lines_are_stored_separately_unchanged(run, warehouse):
    messages = [
        step_line("a", "ingest", "started"),
        " plain text ",
        '{"run_id": "a"}',
        None,
    ]
    log = [
        (log_id, march_timestamp(0), message) for log_id, message in enumerate(messages)
    ]
    assert collect_sorted(run(runs.step_log_parse, step_log=log), "log_id") == [(0,)]
    other_lines = collect_sorted(
        warehouse["other_log_lines"].read(), "log_id", "message"
    )
    assert other_lines == list(enumerate(messages))[1:]


def test_file_diff_reports_added_removed_and_revised_user_days(run):
    old_csv = activity_csv(*((user_id, march_date(1), 10) for user_id in (1, 2, 3, 4)))
    user_steps = [(5, 10), (4, 10), (4, 10), (2, 11), (1, "10.0")]
    new_csv = activity_csv(
        *((user_id, march_date(1), steps) for user_id, steps in user_steps)
    )
    result_df = run(
        lake.changed_file_row_diff,
        drop_files=dropped({"daily activity.csv": new_csv}),
        lake_objects=[
            (
                "raw/activity/date=2025-03-01/daily_activity.csv",
                old_csv,
                None,
                "",
                march_timestamp(0),
            )
        ],
    )
    assert collect_sorted(result_df, "user_id", "old_rows", "new_rows", "change") == [
        (2, 1, 1, "revised"),
        (3, 1, 0, "removed"),
        (4, 1, 2, "revised"),
        (5, 0, 1, "added"),
    ]


def test_schema_inference_widens_integers_to_double_on_null_decimal_or_overflow(run):
    content = f"Id,Gap,Point,Huge,Id\n1,,1.0,{2**63},3/4/2025\n -2 ,5,2,1,4\n"
    result_df = run(
        drops.drop_schema_inference, drop_files=dropped({"sleep.csv": content})
    )
    assert collect_sorted(result_df.drop("file_name")) == [
        (1, "Id", 0, "bigint"),
        (2, "Gap", 1, "double"),
        (3, "Point", 0, "double"),
        (4, "Huge", 0, "double"),
        (5, "Id", 0, "string"),
    ]


def test_file_with_no_new_user_days_is_redundant(run):
    days_by_file = {
        "sleep_c.csv": (1, 2, 2),
        "sleep_b.csv": (2, 3),
        "sleep_a.csv": (3,),
    }
    file_contents = {
        name: sleep_csv(*((1, march_date(day), 9) for day in file_days))
        for name, file_days in days_by_file.items()
    }
    result_df = run(drops.drop_file_overlaps, drop_files=dropped(file_contents))
    assert collect_sorted(result_df.drop("table_name")) == [
        ("sleep_a.csv", 1, 1, 0, True),
        ("sleep_b.csv", 2, 2, 1, False),
        ("sleep_c.csv", 2, 1, 2, False),
    ]


@pytest.mark.parametrize(
    "job, table, header, accepted, rejected",
    [
        (
            drops.drop_activity_validated,
            "daily_activity",
            "Id,ActivityDate,TotalSteps",
            ["1,3/4/2025,100000.4", "2,3/4/2025,"],
            {
                "bad_date": "3,2025-03-04,N/A",
                "bad_number": '4,3/4/2025,"1,234"',
                "bad_user": "x,never,-1",
                "out_of_range": " 5 ,3/4/2025,100001",
            },
        ),
        (
            drops.drop_sleep_validated,
            "sleep",
            "Id,SleepDay,TotalMinutesAsleep,TotalTimeInBed",
            ["1,3/4/2025 1:00:00 am,400,400", "2,3/4/2025 12:00:00 PM,400,0"],
            {
                "bad_date": "3,3/4/2025,1,2",
                "bad_number": "4,3/4/2025 1:00:00 AM,1e2,400",
                "bad_user": ",3/4/2025 1:00:00 AM,1,2",
                "out_of_range": "5,3/4/2025 1:00:00 AM,401,400",
            },
        ),
    ],
    ids=["activity", "sleep"],
)
def test_rejected_rows_are_quarantined_with_original_text(
    run, warehouse, job, table, header, accepted, rejected
):
    content = "\r\n".join([header, *accepted, *rejected.values()])
    assert run(job, drop_files=dropped({f"{table}.csv": content})).count() == 6
    assert collect_sorted(warehouse[f"accepted_{table}"].read(), "user_id") == [
        (1,),
        (2,),
    ]
    quarantined_df = warehouse[f"quarantined_{table}"].read()
    assert (
        dict(collect_sorted(quarantined_df, "reject_reason", "original_text"))
        == rejected
    )


def test_older_versions_of_a_file_are_listed_as_superseded(run, warehouse):
    keys = [f"raw/activity/{folder}/a.csv" for folder in ("z", "x", "y")]
    objects = [
        (key, activity_csv((1, march_date(1), i)), None, "", march_timestamp(min(i, 1)))
        for i, key in enumerate(keys)
    ]
    assert collect_sorted(
        run(lake.lake_load_current, lake_objects=objects), "total_steps"
    ) == [(2,)]
    superseded = collect_sorted(
        warehouse["superseded_daily_activity"].read(), "object_key", "current_key"
    )
    assert superseded == [(keys[1], keys[2]), (keys[0], keys[2])]


def test_published_marts_are_readable_by_name_from_new_session(spark, run, warehouse):
    run(marts.warehouse_republish, raw_activity=make_baseline_rows(1))
    baselines_df = spark.newSession().table("stridelake.user_baseline_activity")
    assert collect_sorted(baselines_df) == [
        (1, march_date(1), march_date(14), 14, 1000)
    ]
    assert warehouse.unused_folders() == []
