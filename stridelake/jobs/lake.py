"""Jobs that populate, read and audit the lake."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stridelake.datasets import ACTIVITY, SLEEP, Dataset
from stridelake.functions.file_names import checksum
from stridelake.ingest import (
    audits,
    detection,
    drops,
    erasure,
    lake_load,
    restore,
    upload,
)
from stridelake.jobs.inputs import RANGE_END, RANGE_START
from stridelake.models.staging import read_landing_or_empty
from stridelake.operators.joins import label_changes
from stridelake.plans.drills import resume_upload
from stridelake.session import create_dataframe
from stridelake.sources.snapshot import Snapshot
from stridelake.sources.warehouse import Warehouse

MANIFESTS = ("upload_manifest", "ingest_manifest")

# Sentinel user ID that devices report before they are paired with an account.
UNPAIRED_DEVICE_USER_ID = 9_999_999_999


def lake_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each drop file's partition date from its rows, and return its lake key or an error."""
    return drops.resolve_lake_keys(Snapshot(spark, data_dir)["drop_files"]).drop(
        "checksum", "byte_size"
    )


def detect_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new and changed drop files, and repair manifest rows for those already uploaded."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    warehouse = snapshot.warehouse(*MANIFESTS)
    detected_files = detection.detect_changes(snapshot["drop_files"], lake, warehouse)
    upload.record_repairs(detected_files, lake, warehouse)
    return detected_files.select(
        "file_name",
        "table_name",
        "checksum",
        "object_key",
        "upload_state",
        "reload_pending",
    )


def detect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize change detection for a scheduler, and write the detected file names as JSON."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse(*MANIFESTS)
    manifests = warehouse if warehouse.names() else None
    detected_files = detection.detect_changes(
        snapshot["drop_files"], snapshot.lake(), manifests
    )
    run_timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    detection.write_file_report(
        detected_files, f"{warehouse.root}/detected_files/{run_timestamp}"
    )
    return detection.summarize(detected_files)


def lake_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload new and changed drop files to the lake, and report the action per file."""
    snapshot = Snapshot(spark, data_dir)
    files = snapshot["drop_files"]
    lake = snapshot.lake()
    warehouse = snapshot.warehouse("upload_manifest")
    detected_files = detection.detect_changes(files, lake, warehouse)
    upload.upload(files, detected_files, lake, warehouse)
    return upload.get_upload_actions(detected_files)


def upload_manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the drop files and return the upload manifest with each row's change type."""
    snapshot = Snapshot(spark, data_dir)
    files = snapshot["drop_files"]
    lake = snapshot.lake()
    warehouse = snapshot.warehouse("upload_manifest")
    manifest = warehouse["upload_manifest"]
    previous_manifest = manifest.read()
    upload.upload(
        files, detection.detect_changes(files, lake, warehouse), lake, warehouse
    )
    return label_changes(previous_manifest, manifest.read(), manifest.key)


def lake_upload_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an upload failure before the manifest update, resume, and list the lake objects."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake()
    resume_upload(snapshot["drop_files"], lake, snapshot.warehouse("upload_manifest"))
    objects = lake.objects().withColumn("body_sha256", checksum())
    return objects.selectExpr(
        "object_key",
        "body_sha256",
        "byte_size",
        "sha256_meta",
        "NOT archived AS written",
    )


def lake_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the activity landing table from all its lake CSVs, aligning headers by name."""
    return _reload(spark, data_dir, ACTIVITY)


def lake_load_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the sleep landing table from all its lake CSVs, aligning headers by name."""
    return _reload(spark, data_dir, SLEEP)


def lake_load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load activity, upload the drop files, then reload by reading only the changed objects."""
    snapshot = Snapshot(spark, data_dir)
    files = snapshot["drop_files"]
    lake = snapshot.lake()
    warehouse = snapshot.warehouse(*MANIFESTS)
    lake_load.reload_landing(lake, warehouse, [ACTIVITY], incremental=True)
    upload.upload(
        files, detection.detect_changes(files, lake, warehouse), lake, warehouse
    )
    lake_load.reload_landing(lake, warehouse, [ACTIVITY], incremental=True)
    return _read_landing_rows(warehouse, ACTIVITY)


def lake_load_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both landing tables, and record each reload with a signature of its keys and rows."""
    snapshot = Snapshot(spark, data_dir)
    return lake_load.reload_landing(
        snapshot.lake(), snapshot.warehouse("ingest_manifest")
    )


def lake_load_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload activity from only the latest object for each file, to avoid double counting."""
    snapshot = Snapshot(spark, data_dir)
    return lake_load.load_current(
        snapshot["lake_objects"], snapshot.warehouse(), ACTIVITY
    )


def lake_date_range_read(
    spark: SparkSession, data_dir: str, start: date = RANGE_START, end: date = RANGE_END
) -> DataFrame:
    """Read a date range of activity from the lake, pruning partitions after the range."""
    objects = Snapshot(spark, data_dir)["lake_objects"]
    return lake_load.read_date_range(objects, ACTIVITY, start, end)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact lake CSVs into typed tables partitioned by row date, and summarize each partition."""
    snapshot = Snapshot(spark, data_dir)
    tables = lake_load.compact(snapshot["lake_objects"], snapshot.warehouse())
    measures = {ACTIVITY: "total_steps", SLEEP: "total_minutes_asleep"}
    return lake_load.describe_partitions(tables, measures)


def lake_csv_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's CSVs by base name, each resolved to the object that a fetch returns."""
    return audits.list_by_base_name(Snapshot(spark, data_dir)["lake_objects"])


def lake_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lake against the upload manifest for missing, untracked and corrupted objects."""
    snapshot = Snapshot(spark, data_dir)
    return audits.reconcile(
        snapshot["lake_objects"], snapshot["upload_manifest"], snapshot["drop_files"]
    )


def lake_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing and corrupted lake objects from the drop folder, and report each outcome."""
    snapshot = Snapshot(spark, data_dir)
    return restore.restore(
        snapshot["drop_files"], snapshot.lake(), snapshot["upload_manifest"]
    )


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    user_ids: Sequence[int] = (UNPAIRED_DEVICE_USER_ID,),
) -> DataFrame:
    """Erase users from the lake's CSVs, rebuild landing and the marts, and report each object."""
    snapshot = Snapshot(spark, data_dir)
    users = create_dataframe(
        spark, [(user_id,) for user_id in user_ids], "user_id bigint"
    )
    return erasure.erase_users(users, snapshot.lake(), snapshot.warehouse())


def changed_file_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff changed drop files against their lake objects: added, removed and updated user-days."""
    snapshot = Snapshot(spark, data_dir)
    return audits.diff_rows(snapshot["drop_files"], snapshot["lake_objects"])


def _reload(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("ingest_manifest")
    lake_load.reload_landing(snapshot.lake(), warehouse, [dataset])
    return _read_landing_rows(warehouse, dataset)


def _read_landing_rows(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    fields = (field.landed for field in dataset.fields)
    return read_landing_or_empty(warehouse, dataset).selectExpr(
        "source_file AS object_key", *fields
    )
