"""Tests that streams match batch results regardless of micro-batch boundaries, order, or crashes."""

import pytest
from stridelake.sources.tables import Table
from stridelake.streaming.operations import watch_folder
from tests.comparing import collect_sorted
from tests.samples import march_date, sleep_csv, write_files

# Maps each streaming job to a table. A crash is injected after the second write to that table.
CRASH_AFTER = {
    "stream_drop_ingest": "sleep",
    "stream_daily_user_summary": "user_day_totals",
    "stream_user_baseline": "baseline_state",
    "stream_volume_anomaly": "mart_data_volume_anomaly",
    "stream_activity_dedup": "distinct_activity",
    "stream_deviation_alerts": "deviation_alerts",
    "stream_quality_windows": "hourly_quality",
    "stream_run_status": "run_steps",
}


def test_watch_folder_ingests_new_and_modified_files_exactly_once(warehouse, tmp_path):
    def write_and_ingest(minutes_by_file: dict[str, int]) -> list[tuple]:
        file_contents = {
            name: sleep_csv((1, march_date(1), minutes))
            for name, minutes in minutes_by_file.items()
        }
        folder = write_files(tmp_path / "drops", file_contents)
        watch_folder(folder, warehouse.reopened()).awaitTermination()
        ingested_df = warehouse["sleep"].read()
        return collect_sorted(
            ingested_df.selectExpr("INT(totalminutesasleep)", "source_file")
        )

    file_names = ["sleep 1+1 é 5%.csv", "_sleep.csv", ".sleep.csv"]
    assert write_and_ingest({file_names[0]: 0}) == [(0, file_names[0])]
    assert write_and_ingest({name: i for i, name in enumerate(file_names)}) == list(
        enumerate(file_names)
    )
    assert (
        write_and_ingest({"_sleep.csv": 3})
        == write_and_ingest({})
        == [*enumerate(file_names), (3, "_sleep.csv")]
    )
