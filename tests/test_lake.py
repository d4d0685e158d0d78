"""Integration tests for ingestion from an on-disk drop folder through the lake to landing tables."""

import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from stridelake.datasets import ACTIVITY, SLEEP
from stridelake.ingest import audits, direct, lake_load, upload
from stridelake.ingest.detection import (
    detect_changes,
    get_file_states,
    summarize,
    write_file_report,
)
from stridelake.ingest.erasure import erase_from_lake, erase_users
from stridelake.ingest.restore import restore
from stridelake.jobs.lake import detect_summary, upload_manifest_upsert
from stridelake.plans.drills import resume_upload
from stridelake.session import create_dataframe
from stridelake.sources.folders import read_drop_folder
from stridelake.sources.lake import Lake
from tests.comparing import collect_sorted
from tests.samples import (
    activity_csv,
    march_timestamp,
    march_date,
    sha256,
    sleep_csv,
    table,
    write_files,
    write_table,
)

ACTIVITY_FILE = "\ufeff" + activity_csv(
    (1, march_date(5), 10), (1, march_date(4), 20)
).replace("\n", "\r\n")
SLEEP_FILE = sleep_csv((1, march_date(4), 420))

ACTIVITY_KEY = "raw/activity/date=2025-03-04/Daily_activity___50_.csv"
SLEEP_KEY = "raw/sleep/date=2025-03-04/_sleep.csv"

DROP_FILES = {
    "Daily activity é 50%.csv": ACTIVITY_FILE,
    "_sleep.csv": SLEEP_FILE,
    "sleep_empty.csv": "",
    "notes.txt": "not a drop",
}


@pytest.fixture
def drop(spark, tmp_path):
    """Return a function that writes files to the drop folder and reads back the whole folder."""
    return lambda contents: read_drop_folder(
        spark, write_files(tmp_path / "my drops", contents)
    )


def run_upload(files_df, lake, warehouse) -> list[str]:
    changes_df = detect_changes(files_df, lake, warehouse)
    upload.upload(files_df, changes_df, lake, warehouse)
    return [
        action
        for _, action in collect_sorted(
            upload.get_upload_actions(changes_df), "file_name", "action"
        )
    ]


def test_missing_drop_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_drop_folder(spark, str(tmp_path / "nowhere"))


def test_upload_preserves_bytes_and_skips_unchanged_files(drop, lake, warehouse):
    assert run_upload(drop(DROP_FILES), lake, warehouse) == [
        "uploaded",
        "uploaded",
        "rejected",
    ]
    assert Path(lake.root, ACTIVITY_KEY).read_bytes() == ACTIVITY_FILE.encode()

    updated_csv = SLEEP_FILE.replace("420", "421")
    rerun_actions = run_upload(
        drop({"_sleep.csv": updated_csv}), lake, warehouse.reopened()
    )
    assert rerun_actions == ["skipped", "uploaded", "rejected"]
    checksums = [
        (ACTIVITY_KEY, sha256(ACTIVITY_FILE)),
        (SLEEP_KEY, sha256(updated_csv)),
    ]
    objects_df = lake.objects()
    assert collect_sorted(objects_df, "object_key", "sha256_meta") == checksums
    assert (
        collect_sorted(warehouse["upload_manifest"].read(), "object_key", "checksum")
        == checksums
    )
    assert collect_sorted(audits.fetch(objects_df, "_sleep.csv")) == [
        (SLEEP_KEY, updated_csv)
    ]


def test_resumed_upload_repairs_manifest_without_reuploading(drop, lake, warehouse):
    resumed_df = resume_upload(drop(DROP_FILES), lake, warehouse).filter(
        "error IS NULL"
    )
    states = collect_sorted(resumed_df, "object_key", "upload_state")
    assert states == [(ACTIVITY_KEY, "repair"), (SLEEP_KEY, "pending")]
    manifest_rows = collect_sorted(
        warehouse["upload_manifest"].read(), "object_key", "byte_size"
    )
    assert manifest_rows == [
        (ACTIVITY_KEY, len(ACTIVITY_FILE.encode())),
        (SLEEP_KEY, len(SLEEP_FILE)),
    ]


def test_audit_detects_corruption_missed_by_upload(drop, lake, warehouse):
    files_df = drop(DROP_FILES)
    run_upload(files_df, lake, warehouse)
    Path(lake.root, SLEEP_KEY).write_text(SLEEP_FILE[:20])
    audit_df = audits.reconcile(
        lake.objects(), warehouse["upload_manifest"].read(), files_df
    )
    states = collect_sorted(audit_df, "object_key", "state")
    assert states == [(ACTIVITY_KEY, "ok"), (SLEEP_KEY, "content_differs")]


def test_candidates_are_pending_upload_only_when_manifests_are_missing(spark, tmp_path):
    file_rows = [(name, body, march_timestamp(0)) for name, body in DROP_FILES.items()]
    write_table(tmp_path / "drop_files.parquet", "drop_files", file_rows)
    write_table(tmp_path / "lake_objects.parquet", "lake_objects", [])
    assert collect_sorted(detect_summary(spark, str(tmp_path))) == [
        (3, 0, 3, 0, True, False, 0)
    ]
    upserted_df = upload_manifest_upsert(spark, str(tmp_path))
    assert collect_sorted(upserted_df, "change") == [("inserted",), ("inserted",)]


def test_detection_reports_file_names_and_errors_as_json(
    drop, lake, warehouse, tmp_path
):
    changes_df = detect_changes(drop(DROP_FILES), lake, warehouse)
    assert collect_sorted(summarize(changes_df)) == [(3, 1, 2, 2, True, True, 1)]

    write_file_report(changes_df, str(tmp_path / "names"))
    part_files = (tmp_path / "names").glob("*.json")
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    errors = {record["file_name"]: record.get("error") for record in records}
    assert errors == {
        **dict.fromkeys(list(DROP_FILES)[:2]),
        "sleep_empty.csv": "no_header",
    }


def test_empty_drop_folder_has_no_pending_files(drop, lake, warehouse):
    assert collect_sorted(summarize(detect_changes(drop({}), lake, warehouse))) == [
        (0, 0, 0, 0, False, False, 0)
    ]


def test_ingested_file_is_pending_reload_only_when_manifest_is_disabled(
    spark, drop, lake, warehouse
):
    files_df = drop({"sleep.csv": SLEEP_FILE})
    manifest_rows = [
        ("sleep.csv", sha256(SLEEP_FILE), march_timestamp(0), 1, "success")
    ]
    warehouse["ingest_manifest"].add(table(spark, "ingest_manifest", manifest_rows))
    for use_manifest in (True, False):
        assert (
            detect_changes(files_df, lake, warehouse, use_manifest)
            .first()
            .reload_pending
            is not use_manifest
        )


def test_reload_preserves_extra_columns_and_drops_table_without_objects(
    spark, lake, warehouse
):
    keys = ["raw/activity/b.CSV", "raw/activity/x/a.csv"]
    contents = ["Floors,Id\n3,1\n", ""]
    objects_df = table(
        spark,
        "lake_objects",
        [(*pair, None, "", march_timestamp(0)) for pair in zip(keys, contents)],
    )
    warehouse[SLEEP.table].replace(spark.range(1))

    lake_load.reload_landing(Lake(spark, lake.root, objects_df), warehouse)
    landing_rows = collect_sorted(
        warehouse[ACTIVITY.table].read(), "id", "totalsteps", "extra_columns"
    )
    assert landing_rows == [("1", None, {"Floors": "3"})]
    assert not warehouse[SLEEP.table].exists()
    manifest_rows = collect_sorted(
        warehouse["ingest_manifest"].read(), "source_filename", "checksum"
    )
    assert manifest_rows == [
        ("s3_bulk::daily_activity", sha256("|".join([*keys, "1"])))
    ]


def test_signature_from_distributed_sort_matches_sorted_key_list(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [
        f"raw/sleep/{'zé😀ａ'[number % 4]}{number * 7 % 5000}.csv"
        for number in range(5000)
    ]
    keys += keys[:1] * 700
    keys_df = create_dataframe(
        spark, [(key,) for key in keys], "object_key string"
    ).repartition(5)
    blocks = (
        lake_load._key_blocks(keys_df)
        .selectExpr("size", "spark_partition_id() task")
        .collect()
    )
    assert len({block.task for block in blocks}) > 1 and len(blocks) < 50
    assert max(block.size for block in blocks) <= lake_load.KEYS_PER_BLOCK
    assert collect_sorted(lake_load._compute_signature(keys_df, 9)) == [
        (5700, sha256("|".join([*sorted(keys), "9"])))
    ]


def test_incremental_reload_reads_only_changed_objects(spark, lake, warehouse):
    def run_reload(**versions: tuple[str, int]) -> list[str]:
        rows = [
            (f"raw/sleep/{name}.csv", body, None, "", march_timestamp(hour))
            for name, (body, hour) in versions.items()
        ]
        current_lake = Lake(spark, lake.root, table(spark, "lake_objects", rows))
        lake_load.reload_landing(
            current_lake, warehouse.reopened(), [SLEEP], incremental=True
        )
        return [
            user_id
            for (user_id,) in collect_sorted(warehouse[SLEEP.table].read(), "id")
        ]

    initial_versions = {
        name: (f"Id\n{name}\n", 0) for name in ("kept", "edited", "emptied", "removed")
    }
    assert run_reload(**initial_versions) == sorted(initial_versions)
    # Change the body of "kept" but not its timestamp, so rereading it would alter the result.
    reloaded_ids = run_reload(
        kept=("", 0), edited=("Id\nrevised", 1), emptied=("", 1), new=("Id\nnew", 1)
    )
    assert reloaded_ids == ["kept", "new", "revised"]


def test_date_range_read_prunes_later_partitions(spark, drop, warehouse, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), prefix="/team/exports/")
    contents = {
        f"daily_activity_{day}.csv": activity_csv((1, march_date(day), day))
        for day in (1, 9)
    }
    run_upload(drop(contents), lake, warehouse)
    objects_df = lake.objects()
    # Delete the later object after listing it, so any attempt to open it fails the read.
    Path(
        lake.root, "team/exports/activity/date=2025-03-09/daily_activity_9.csv"
    ).unlink()
    result_df = lake_load.read_date_range(
        objects_df, ACTIVITY, march_date(1), march_date(8), lake.prefix
    )
    assert collect_sorted(result_df, "total_steps") == [(1,)]


def test_incremental_reload_does_not_refetch_loaded_files(
    drop, lake, warehouse, monkeypatch
):
    run_upload(drop({"_sleep.csv": SLEEP_FILE}), lake, warehouse)
    lake_load.reload_landing(lake, warehouse, [SLEEP], incremental=True)

    # Delete the file but keep it in the listing, so any attempt to reopen it fails the reload.
    objects_df = lake.objects()
    monkeypatch.setattr(lake, "objects", lambda: objects_df)
    Path(lake.root, SLEEP_KEY).unlink()
    lake_load.reload_landing(lake, warehouse, [SLEEP], incremental=True)
    assert collect_sorted(warehouse[SLEEP.table].read(), "source_file") == [
        (SLEEP_KEY,)
    ]


def test_incremental_reload_writes_only_rows_from_changed_files(drop, lake, warehouse):
    def upload_and_reload(contents: dict[str, str]) -> set[str]:
        run_upload(drop(contents), lake, warehouse)
        lake_load.reload_landing(lake, warehouse, [SLEEP], incremental=True)
        return set(warehouse[SLEEP.table].stored_folders())

    folders_before = upload_and_reload(
        {"sleep_1.csv": SLEEP_FILE, "sleep_2.csv": SLEEP_FILE}
    )
    folders_after = upload_and_reload({"sleep_2.csv": SLEEP_FILE.replace("420", "421")})
    written_df = warehouse.spark.read.parquet(*folders_after - folders_before)
    assert (
        collect_sorted(written_df, "totalminutesasleep") == [("421",)]
        and upload_and_reload({}) == folders_after
    )
    assert collect_sorted(warehouse[SLEEP.table].read(), "totalminutesasleep") == [
        ("420",),
        ("421",),
    ]


def test_upload_reads_tags_and_contents_only_for_new_files(
    drop, lake, warehouse, tmp_path
):
    run_upload(drop(DROP_FILES), lake, warehouse)
    # Corrupt the tag so that any lookup of it reports an error.
    Path(lake.root, "_tags", SLEEP_KEY).write_text("{")
    files_df = drop({"sleep_new.csv": SLEEP_FILE})
    changes_df = detect_changes(files_df, lake, warehouse)
    assert changes_df.filter("lookup_error IS NOT NULL").isEmpty()

    # Delete the file after listing it, so any attempt to reopen it fails the upload.
    (tmp_path / "my drops" / "_sleep.csv").unlink()
    uploaded_df = upload.upload(files_df, changes_df, lake, warehouse)
    assert collect_sorted(uploaded_df, "source_filename") == [("sleep_new.csv",)]


def test_detection_tolerates_unreadable_file_and_failed_lookup(
    drop, lake, warehouse, tmp_path
):
    files_df = drop(DROP_FILES)
    upload.store_pending(files_df, detect_changes(files_df, lake, warehouse), lake)
    # Corrupt the tag to force a lookup failure.
    Path(lake.root, "_tags", ACTIVITY_KEY).write_text("{")
    (tmp_path / "my drops" / "_sleep.csv").unlink()

    def detect_states(target: str, lake: Lake | None) -> list[str]:
        states_df = get_file_states(
            detect_changes(files_df, lake, warehouse, targets=[target]), target
        )
        return [state for _, state in collect_sorted(states_df, "file_name", "state")]

    assert detect_states("reload", None) == ["pending", "unreadable", "pending"]
    assert detect_states("upload", lake) == ["pending", "unreadable", "no_date"]
    detection_df = warehouse["detection"].read()
    failed_lookup_row, deleted_file_row, _ = collect_sorted(
        detection_df, "file_name", "error", "lookup_error"
    )
    assert failed_lookup_row[2] and deleted_file_row[1].startswith("unreadable: ")
    with pytest.raises(SparkRuntimeException, match="_sleep.csv"):
        direct.ingest(files_df, warehouse)


def test_restore_recovers_missing_and_corrupt_objects_idempotently(
    drop, lake, warehouse
):
    files_df = drop(DROP_FILES)
    run_upload(files_df, lake, warehouse)
    Path(lake.root, ACTIVITY_KEY).unlink()
    Path(lake.root, SLEEP_KEY).write_text(SLEEP_FILE[:20])
    manifest_df = warehouse["upload_manifest"].read()
    faults = collect_sorted(
        restore(files_df, lake, manifest_df), "object_key", "fault", "restored"
    )
    assert faults == [(ACTIVITY_KEY, "lost", True), (SLEEP_KEY, "damaged", True)]
    assert Path(lake.root, ACTIVITY_KEY).read_bytes() == ACTIVITY_FILE.encode()
    assert restore(files_df, lake, manifest_df).isEmpty()


def test_erasure_removes_only_requested_users_and_leaves_no_copies(
    spark, drop, lake, warehouse
):
    expected_csv = '\ufeff \r\nActivityDate,"Id"\r\n\n3/4/2025,70\r\n3/4/2025,\n'
    input_csv = (
        expected_csv.replace("\n\n", '\n3/4/2025," 7 "\r\n\n')
        + "3/5/2025,8\n3/6/2025,+07.4"
    )
    run_upload(drop({"daily_activity.csv": input_csv}), lake, warehouse)
    lake_load.reload_landing(lake, warehouse)
    users_df = create_dataframe(spark, [(7,), (8,), (8,), (None,)], "user_id bigint")

    report_df = erase_users(users_df, lake, warehouse).drop("object_key")
    assert collect_sorted(report_df) == [
        ("rewritten", 3, 2, sha256(expected_csv), len(expected_csv.encode()))
    ]
    assert collect_sorted(lake.objects(), "body", "sha256_meta") == [
        (expected_csv, sha256(expected_csv))
    ]
    assert collect_sorted(warehouse["user_daily_activity"].read(), "user_id") == [
        (None,),
        (70,),
    ]
    assert warehouse[ACTIVITY.table].unused_folders() == []
    assert collect_sorted(erase_from_lake(users_df, lake), "state") == [("clean",)]
