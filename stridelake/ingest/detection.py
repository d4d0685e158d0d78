"""Detect which drop files need uploading to the lake or reloading into the landing tables.

Detection is based on content, never modification time. Joins carry only names and checksums. The
lake is not listed; it is queried only for keys without a matching checksum in the upload manifest.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.file_names import checksum, lower_hex
from stridelake.ingest.drops import select_candidates, resolve_lake_keys, unreadable
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows
from stridelake.sources.lake import Lake
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPLOAD, RELOAD = TARGETS = ("upload", "reload")


def detect_changes(
    files: DataFrame,
    lake: Lake | None,
    warehouse: Warehouse | None,
    use_ingest_manifest: bool = True,
    targets: Collection[str] = TARGETS,
) -> DataFrame:
    """Determine each candidate file's state for `targets` and write the result to `detection`.

    For 'upload', `upload_state` is 'error' if there is no lake key, 'unchanged' if the checksum
    matches the upload manifest, 'repair' if it matches only the object's metadata, and 'pending'
    otherwise, including when the lake lookup fails. For 'reload', `reload_pending` is true if the
    ingest manifest has no matching checksum or is disabled. A file that cannot be read or assigned
    a lake key gets an `error` without failing the run.

    An omitted target's sources are not read, and its column is null. A 'reload'-only run needs no
    lake and accepts files without dates.

    Without a warehouse there are no manifests and no files are opened: every candidate is pending
    upload, and none is pending reload.
    """
    if not targets or not set(targets) <= set(TARGETS):
        raise ValueError(f"targets must be among {TARGETS}, not {targets!r}")
    if warehouse is None:
        return select_candidates(files).selectExpr(
            "file_name",
            "table_name",
            "STRING(NULL) AS error",
            f"IF({UPLOAD in targets}, 'pending', NULL) AS upload_state",
            f"IF({RELOAD in targets}, false, NULL) AS reload_pending",
        )
    if UPLOAD in targets:
        detection = _with_upload_state(
            resolve_lake_keys(files, lake.prefix),
            lake,
            warehouse["upload_manifest"].read(),
        )
    else:
        detection = select_candidates(files).select(
            "file_name",
            "table_name",
            checksum().alias("checksum"),
            unreadable(files).alias("error"),
            F.expr("STRING(NULL) AS upload_state"),
        )
    if RELOAD in targets:
        ingest_manifest = (
            warehouse["ingest_manifest"].read().filter(F.lit(use_ingest_manifest))
        )
        detection = _with_reload_pending(detection, ingest_manifest)
    else:
        detection = detection.withColumn("reload_pending", F.expr("BOOLEAN(NULL)"))
    return warehouse["detection"].replace(detection)


def _with_upload_state(
    keyed_files: DataFrame, lake: Lake, manifest: DataFrame
) -> DataFrame:
    uploaded = manifest.selectExpr("object_key", "checksum AS uploaded_checksum")
    joined = checkpoint_rows(lookup_join(keyed_files, uploaded, ["object_key"]))
    unmatched = joined.filter(
        "object_key IS NOT NULL AND NOT (uploaded_checksum <=> checksum)"
    )
    metadata = lake.ask(unmatched)
    state = F.expr("""
        CASE WHEN object_key IS NULL THEN 'error'
             WHEN uploaded_checksum = checksum THEN 'unchanged'
             WHEN sha256_meta = checksum THEN 'repair'
             ELSE 'pending'
        END""")
    return (
        lookup_join(
            joined,
            metadata.withColumn("sha256_meta", lower_hex("sha256_meta")),
            ["object_key"],
        )
        .withColumn("upload_state", state)
        .drop("uploaded_checksum", "sha256_meta")
    )


def _with_reload_pending(files: DataFrame, manifest: DataFrame) -> DataFrame:
    ingested = manifest.selectExpr(
        "source_filename AS file_name", "checksum AS ingested_checksum"
    )
    return lookup_join(files, ingested, ["file_name"]).selectExpr(
        *files.columns,
        "error IS NULL AND NOT (ingested_checksum <=> checksum) AS reload_pending",
    )


def get_file_states(detection: DataFrame, target: str) -> DataFrame:
    """Return each candidate file's `checksum` and `state` from a single-target detection run."""
    state = (
        "upload_state"
        if target == UPLOAD
        else "IF(reload_pending, 'pending', 'unchanged')"
    )
    return detection.select(
        F.lit(target).alias("target"),
        "file_name",
        "checksum",
        F.expr(f"""
            CASE WHEN checksum IS NULL THEN 'unreadable'
                 WHEN error IS NOT NULL THEN 'no_date'
                 ELSE {state}
            END AS state"""),
    )


def summarize(detection: DataFrame) -> DataFrame:
    """Return a one-row summary for schedulers with pending counts, error count and exit code."""
    counts = detection.selectExpr(
        "count(*) AS candidates",
        "count(error) AS errors",
        "count_if(upload_state = 'pending') AS pending_upload",
        "count_if(reload_pending) AS pending_reload",
    )
    return counts.selectExpr(
        "*",
        "pending_upload > 0 AS has_pending_upload",
        "pending_reload > 0 AS has_pending_reload",
        "IF(errors > 0, 1, 0) AS exit_code",
    )


def write_file_report(detection: DataFrame, path: str) -> None:
    """Write each candidate file's pending flags and error to a new folder as JSON Lines."""
    report = detection.selectExpr(
        "file_name",
        "upload_state = 'pending' AS pending_upload",
        "reload_pending",
        "error",
    )
    report.write.json(path)
    log.info("Wrote the detected files to %s", path)
