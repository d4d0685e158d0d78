"""Upload new and changed drop files to the lake and record them in the manifest.

Objects are written before the manifest is updated. If a run fails in between, the next change
detection pass finds their checksums in the lake and only repairs the manifest.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import lookup_join
from stridelake.sources.folders import with_bodies
from stridelake.sources.lake import Lake
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def upload(
    files: DataFrame, detection: DataFrame, lake: Lake, warehouse: Warehouse
) -> DataFrame:
    """Upload pending files, repair the manifest, and return the manifest rows written."""
    rejected_count = detection.filter("error IS NOT NULL").count()
    if rejected_count:
        log.warning(
            "%d files have no lake key; the detection table says why", rejected_count
        )
    repairs = _build_repair_receipts(detection, lake)
    return _record_uploads(
        warehouse, store_pending(files, detection, lake).unionByName(repairs)
    )


def store_pending(files: DataFrame, detection: DataFrame, lake: Lake) -> DataFrame:
    """Write pending files to the lake without updating the manifest, and return upload receipts."""
    pending = _deduplicate_by_lake_key(detection).filter("upload_state = 'pending'")
    uploads = with_bodies(
        pending.selectExpr("source_filename AS file_name", "object_key"), files
    )
    return lake.store(uploads.withColumnRenamed("file_name", "source_filename"))


def record_repairs(detection: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Upsert manifest rows for objects that are already in the lake but not yet recorded."""
    return _record_uploads(warehouse, _build_repair_receipts(detection, lake))


def get_upload_actions(detection: DataFrame) -> DataFrame:
    """Return the upload action for each candidate file."""
    selected_files = _deduplicate_by_lake_key(detection).select(
        "object_key", "source_filename"
    )
    return lookup_join(detection, selected_files, ["object_key"]).selectExpr(
        "file_name",
        "object_key",
        "byte_size",
        """CASE WHEN upload_state = 'error' THEN 'rejected'
                WHEN file_name != source_filename THEN 'shadowed'
                WHEN upload_state = 'unchanged' THEN 'skipped'
                WHEN upload_state = 'repair' THEN 'repaired'
                ELSE 'uploaded'
           END AS action""",
    )


def _deduplicate_by_lake_key(detection: DataFrame) -> DataFrame:
    """Keep one file per lake key. If sanitized names collide, keep the name that sorts last."""
    fields = "file_name AS source_filename, checksum, upload_state, etag, object_size"
    last_file = F.expr(f"max(struct({fields})) AS owner")
    keyed_files = detection.filter("object_key IS NOT NULL")
    return (
        keyed_files.groupBy("object_key").agg(last_file).select("object_key", "owner.*")
    )


def _build_repair_receipts(detection: DataFrame, lake: Lake) -> DataFrame:
    """Build upload receipts for files already in the lake, with each object's ETag and size."""
    repairs = (
        _deduplicate_by_lake_key(detection)
        .filter("upload_state = 'repair'")
        .drop("upload_state")
    )
    return lake.with_sizes(repairs).withColumnRenamed("object_size", "byte_size")


def _record_uploads(warehouse: Warehouse, receipts: DataFrame) -> DataFrame:
    manifest_rows = receipts.selectExpr(
        "object_key",
        "source_filename",
        "checksum",
        "etag",
        "current_timestamp() AS uploaded_at",
        "byte_size",
    )
    return warehouse["upload_manifest"].add(manifest_rows)
