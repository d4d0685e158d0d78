"""Tests that incremental refreshes apply new loads and process only the affected data."""

import re
from datetime import datetime, timezone

import pytest

from stridelake.datasets import USER_DAY
from stridelake.jobs import marts
from stridelake.models import incremental
from stridelake.models.daily import union_activity_and_sleep
from stridelake.models.loads import ChangedLoadError
from stridelake.operators.joins import union_all
from stridelake.sources.sliced_tables import PartitionedTable
from stridelake.sources.snapshot import STATE_SETTING, Snapshot
from stridelake.sources.tables import Table
from tests.comparing import get_final_plan, collect_sorted
from tests.samples import (
    make_activity_row,
    march_date,
    make_sleep_row,
    make_staged_activity,
    make_staged_sleep,
    write_snapshot,
)

MAY, JUNE, JULY = (datetime(2025, month, 2, tzinfo=timezone.utc) for month in (5, 6, 7))

INITIAL_TABLES = {
    "raw_activity": [
        *(
            make_activity_row(user, march_date(day), day, landed=MAY)
            for user in (1, 2)
            for day in range(2, 18)
        ),
        make_activity_row(None, march_date(2), 5, landed=MAY),
        make_activity_row(2, march_date(20), 7, landed=JUNE),
    ],
    "raw_sleep": [make_sleep_row(1, march_date(2), 400, 420, landed=MAY)],
}
UPDATED_TABLES = {
    # A late row predates user 1's history and changes their baseline. User 2's is unchanged.
    "raw_activity": [
        *INITIAL_TABLES["raw_activity"],
        make_activity_row(1, march_date(1), 9, landed=JULY),
        make_activity_row(2, march_date(20), 8, landed=JULY),
        make_activity_row(3, "", 1, landed=JULY),
    ],
    # This sleep load has the same timestamp as an activity load that was already processed.
    "raw_sleep": [
        *INITIAL_TABLES["raw_sleep"],
        make_sleep_row(2, march_date(3), 300, 320, landed=JUNE),
    ],
}

# Maps each job to the last table it writes and the job whose full build that table must match.
INCREMENTAL_CASES = {
    "activity_upsert_latest": ("latest_activity", "activity_upsert_latest"),
    "summary_incremental_merge": ("user_day_totals", "daily_user_summary"),
    "baseline_incremental_refresh": ("baseline_state", "user_baseline_activity"),
    "deviation_incremental_refresh": ("baseline_state", "user_activity_deviation"),
}


@pytest.fixture
def snapshots(tmp_path, configure):
    configure(STATE_SETTING, tmp_path / "state")
    initial_snapshot = write_snapshot(tmp_path / "earlier", **INITIAL_TABLES)
    return initial_snapshot, write_snapshot(tmp_path / "grown", **UPDATED_TABLES)


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a function in `incremental`, recording arguments and results."""

    def spy_on(name: str) -> list[tuple]:
        calls, original = [], getattr(incremental, name)

        def wrapper(*args):
            calls.append((args, result := original(*args)))
            return result

        monkeypatch.setattr(incremental, name, wrapper)
        return calls

    return spy_on


def test_merge_classifies_changes_without_shuffle(spark, odd_snapshot):
    assert "Exchange" not in get_final_plan(
        marts.summary_incremental_merge(spark, odd_snapshot)
    )


def test_merge_classifies_changes_with_null_keys_duplicates_and_unmatched_sleep(
    spark, tmp_path
):
    activity_rows = [
        *(
            make_activity_row(user, march_date(1), 10, landed=MAY)
            for user in (None, 1, 2, 3)
        ),
        make_activity_row(1, None, 10, landed=MAY),
        make_activity_row(None, march_date(1), 10, landed=JUNE),
        *[make_activity_row(None, None, 5, landed=JUNE)] * 2,
        make_activity_row(2, march_date(1), None, landed=JUNE),
        *(make_activity_row(4, march_date(day), 7, landed=JUNE) for day in (1, 2, 2)),
    ]
    sleep_rows = [
        make_sleep_row(3, march_date(1), 300, 320, landed=JUNE),
        make_sleep_row(4, march_date(1), 400, 420, landed=MAY),
        make_sleep_row(5, march_date(3), 500, 520, landed=JUNE),
        make_sleep_row(1, None, 100, 120, landed=JUNE),
    ]
    snapshot = write_snapshot(
        tmp_path, raw_activity=activity_rows, raw_sleep=sleep_rows
    )
    merged_df = marts.summary_incremental_merge(spark, snapshot)
    assert collect_sorted(
        merged_df, *USER_DAY, "total_steps", "total_minutes_asleep", "change"
    ) == [
        (None, None, 10, None, "inserted"),
        (None, march_date(1), 20, None, "updated"),
        (1, None, 10, None, "kept"),
        (1, march_date(1), 10, None, "kept"),
        (2, march_date(1), 10, None, "updated"),
        (3, march_date(1), 10, 300, "updated"),
        (4, march_date(1), 7, 400, "inserted"),
        (4, march_date(2), 14, None, "inserted"),
    ]


@pytest.mark.parametrize(
    "landings, changes", [([], []), ([MAY], [("kept",)]), ([JUNE], [("inserted",)])]
)
def test_merge_handles_empty_source_or_target(spark, tmp_path, landings, changes):
    activity_rows = [
        make_activity_row(1, march_date(1), 10, landed=landed_at)
        for landed_at in landings
    ]
    merged_df = marts.summary_incremental_merge(
        spark, write_snapshot(tmp_path, raw_activity=activity_rows)
    )
    assert collect_sorted(merged_df, "change") == changes


def test_merge_classifies_changes_across_multiple_loads(spark, warehouse):
    for load_index, (activity_users, sleep_users) in enumerate(
        [([1, 2], []), ([2, 3], [4]), ([3, 4], [])]
    ):
        activity_df = make_staged_activity(
            spark,
            [make_activity_row(user, march_date(1), 10) for user in activity_users],
        )
        sleep_df = make_staged_sleep(
            spark,
            [make_sleep_row(user, march_date(1), 400, 420) for user in sleep_users],
        )
        incremental.merge_totals(
            warehouse,
            union_activity_and_sleep(activity_df, sleep_df),
            f"load{load_index}",
        )

    def get_changes(since: int) -> list[str]:
        summary_df = incremental.get_summary_changes(
            warehouse["user_day_totals"].read(), since
        )
        return [change for _, change in collect_sorted(summary_df, "user_id", "change")]

    assert get_changes(0) == ["inserted"] * 4
    assert get_changes(1) == ["kept", "updated", "inserted", "inserted"]
    assert get_changes(2) == ["kept", "kept", "updated", "inserted"]
    assert get_changes(3) == ["kept"] * 4


def test_totals_for_new_date_are_not_reaggregated(spark, warehouse, calls_of):
    def merge(load_id: str, *dates) -> None:
        activity_df = make_staged_activity(
            spark, [make_activity_row(1, date, 10) for date in dates]
        )
        incremental.merge_totals(
            warehouse,
            union_activity_and_sleep(activity_df, make_staged_sleep(spark, [])),
            load_id,
        )

    merge("first", None, march_date(1))
    aggregation_calls = calls_of("add_up_totals")
    merge("second", None, march_date(1), march_date(2), march_date(2))
    reaggregated_df = union_all(
        partial_totals_df for (partial_totals_df, *_), _ in aggregation_calls[1:]
    )
    assert collect_sorted(reaggregated_df.select("activity_date").distinct()) == [
        (None,),
        (march_date(1),),
    ]
    stored_rows = collect_sorted(
        warehouse["user_day_totals"].read(), "activity_date", "total_steps"
    )
    assert stored_rows == [(None, 20), (march_date(1), 20), (march_date(2), 20)]


def test_late_rows_on_all_dates_are_reaggregated_in_two_batches(
    spark, warehouse, calls_of
):
    activity_df = make_staged_activity(
        spark, [make_activity_row(1, march_date(day), 10) for day in range(20)]
    )
    records_df = union_activity_and_sleep(activity_df, make_staged_sleep(spark, []))
    incremental.merge_totals(warehouse, records_df, "first")
    aggregation_calls = calls_of("add_up_totals")
    incremental.merge_totals(warehouse, records_df, "second")
    row_counts = [totals_df.count() for _, totals_df in aggregation_calls[1:]]
    assert max(row_counts) < sum(row_counts) == 20


def test_refresh_writes_only_new_rows_and_rows_with_changed_baselines(spark, snapshots):
    for snapshot in snapshots:
        mart_df = marts.deviation_incremental_refresh(spark, snapshot)
    latest_dir = (
        Snapshot(spark, snapshot).warehouse()["deviation_state"].stored_folders()[-1]
    )
    expected = [
        (1, "inserted", 1),
        (1, "updated", 16),
        (2, "inserted", 1),
        (3, "inserted", 1),
    ]
    for df in (spark.read.parquet(latest_dir), mart_df.filter("change != 'kept'")):
        assert collect_sorted(df.groupBy("user_id", "change").count()) == expected


def test_rows_with_changed_baseline_are_recomputed_without_sort(
    spark, warehouse, configure, calls_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    incremental.refresh_deviations(
        warehouse, make_staged_activity(spark, INITIAL_TABLES["raw_activity"]), "a"
    )
    calls = calls_of("deviations")
    late_df = make_staged_activity(spark, [make_activity_row(1, march_date(1), 9)])
    incremental.refresh_deviations(warehouse, late_df, "b")
    ((_, deviations_df),) = calls
    assert re.findall(r"(\w+Join).*LeftOuter", get_final_plan(deviations_df)) == [
        "ShuffledHashJoin"
    ]
    assert collect_sorted(deviations_df.groupBy("change").count()) == [
        ("inserted", 1),
        ("updated", 16),
    ]


def test_refresh_looks_up_each_user_once_without_broadcasting_window_rows(
    spark, warehouse, calls_of
):
    activity_df = make_staged_activity(spark, INITIAL_TABLES["raw_activity"]).filter(
        "user_id IS NOT NULL"
    )
    incremental.refresh_baselines(warehouse, activity_df, "a")
    lookup_calls = calls_of("matching")
    revision_calls = calls_of("_revised_baselines")
    incremental.refresh_baselines(warehouse, activity_df, "b")
    assert [
        collect_sorted(users_df, "user_id") for (_, users_df, _), _ in lookup_calls
    ] == [[(1,), (2,)]]
    ((_, revised_df),) = revision_calls
    assert not re.search("BroadcastExchange.*window_rows", get_final_plan(revised_df))


def test_upsert_raises_when_processed_load_has_changed(spark, snapshots, tmp_path):
    marts.activity_upsert_latest(spark, snapshots[0])
    rows = [
        *INITIAL_TABLES["raw_activity"],
        make_activity_row(9, march_date(1), 1, landed=JUNE),
    ]
    with pytest.raises(ChangedLoadError):
        marts.activity_upsert_latest(
            spark, write_snapshot(tmp_path / "changed", raw_activity=rows)
        )


def test_upsert_reads_and_rewrites_only_affected_partition(
    spark, warehouse, monkeypatch
):
    def get_partition_dates(paths) -> set[str]:
        return {date for path in paths for date in re.findall("by=([^/]+)", path)}

    def upsert(rows: list[tuple], load_id: str) -> set[str]:
        incremental.upsert_latest(
            warehouse, make_staged_activity(spark, rows, "landed_at"), load_id
        )
        return set(warehouse["latest_activity"].read().inputFiles())

    files_read = []
    original_rewrite = PartitionedTable.rewrite

    def rewrite_spy(table, rows, load):
        files_read.extend(rows.inputFiles())
        return original_rewrite(table, rows, load)

    files_before = upsert(INITIAL_TABLES["raw_activity"], "first")
    monkeypatch.setattr(PartitionedTable, "rewrite", rewrite_spy)
    files_after = upsert(
        [make_activity_row(1, march_date(5), 1, landed=JULY)], "second"
    )
    assert len(get_partition_dates(files_before)) == 17 and get_partition_dates(
        files_read
    ) == get_partition_dates(files_before ^ files_after) == {"2025-03-05"}

    assert get_partition_dates(warehouse["latest_activity"].unused_folders()) == {
        "2025-03-05"
    }
    assert (
        warehouse.free_replaced("latest_activity") == warehouse.unused_folders() == []
    )
    assert warehouse["latest_activity"].read().count() == 33
