"""Load files directly from the drop folder into the landing tables, bypassing the lake."""

import logging
import uuid
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import DATASETS
from stridelake.functions import file_names
from stridelake.ingest.landing import (
    OTHER_FILES,
    to_landing_rows,
    to_other_landing_rows,
)
from stridelake.operators.joins import lookup_join, semi_join, union_all
from stridelake.session import checkpoint_rows, run_concurrently
from stridelake.sources import csv_text
from stridelake.sources.folders import read_error, raise_on_read_error, with_bodies
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODES = ("replace", "append", "fail")

IS_LOADED = "action IN ('new', 'changed')"
IS_ACCEPTED = "action IN ('new', 'changed', 'skipped')"

DATASET_BY_TABLE = {dataset.table: dataset for dataset in DATASETS}
TARGETS = (*DATASET_BY_TABLE, OTHER_FILES)


class TableExistsError(RuntimeError):
    """Raised when a load in 'fail' mode targets an existing landing table."""


def ingest(files: DataFrame, warehouse: Warehouse, **options) -> DataFrame:
    """Load a drop folder with `load_files`, raising `FileNotFoundError` if it has no CSV files."""
    if files.filter(file_names.is_csv_drop()).select("file_name").isEmpty():
        raise FileNotFoundError("The drop folder holds no CSV file")
    return load_files(files, warehouse, **options)


def load_files(
    files: DataFrame,
    warehouse: Warehouse,
    mode: str = "replace",
    use_manifest: bool = False,
    last_file_wins: bool = False,
    datasets_only: bool = False,
) -> DataFrame:
    """Load CSV files into their landing tables and return the saved report, one row per file.

    'replace' overwrites each table with the union of its files, 'append' adds to it, and 'fail'
    raises if the table exists. With `use_manifest`, files with a matching checksum are skipped:
    they are not appended again, and a table is only replaced if one of its files is new or
    changed. `last_file_wins` treats each file as a full snapshot and loads only the file whose
    name sorts last for each table. `datasets_only` ignores files that match no known dataset.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    manifest = warehouse["ingest_manifest"]
    report_table = warehouse["ingest_report"]
    _recover_unrecorded_appends(warehouse)
    routed_files = _with_targets(files, datasets_only)
    plan = _plan_load(
        routed_files, manifest.read() if use_manifest else None, last_file_wins
    )
    load_id = uuid.uuid4().hex if mode == "append" and use_manifest else None
    report = report_table.replace(plan, load=load_id)
    targets = _targets_to_write(report)
    if mode == "fail":
        _fail_if_tables_exist(warehouse, report, targets)

    def write_target(target: str) -> None:
        table = warehouse[target]
        is_target = F.col("target") == target
        selected = report.filter(is_target).filter(
            IS_LOADED if mode == "append" else IS_ACCEPTED
        )
        if target == OTHER_FILES and mode != "append":
            # Multiple tables share this target. Only rewrite those with a new or changed file.
            selected = semi_join(selected, report.filter(IS_LOADED), ["table_name"])
        if target == OTHER_FILES or load_id or last_file_wins:
            source_files = with_bodies(
                selected.select("file_name", "table_name"), files
            )
        else:
            # Rejected files produce no rows, so the join with the report can be skipped.
            source_files = routed_files.filter(is_target)
        rows = _build_landing_rows(source_files, target)
        if mode == "append":
            table.add(rows, load_id)
        elif target == OTHER_FILES:
            table.rewrite(rows)
        else:
            table.replace(rows)

    run_concurrently(
        warehouse.spark, *(partial(write_target, target) for target in targets)
    )
    if use_manifest and targets:
        manifest.add(manifest_rows(report), load_id)
    return report


def manifest_rows(report: DataFrame) -> DataFrame:
    """Build ingest manifest entries for the loaded files in `report`."""
    return report.filter(IS_LOADED).selectExpr(
        "file_name AS source_filename",
        "checksum",
        "current_timestamp() AS ingested_at",
        "row_count",
        "'success' AS status",
    )


def describe_tables(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Return the file, current row and distinct column counts for each table in a load."""
    accepted = report.filter(IS_ACCEPTED)
    headers_by_table = accepted.select("table_name", F.posexplode("header")).groupBy(
        "table_name"
    )
    table_stats = headers_by_table.agg(
        F.expr("count_if(pos = 0) AS file_count"),
        F.expr("count(DISTINCT col) AS column_count"),
    )
    dataset_dfs = [
        warehouse[name].read().selectExpr(f"'{name}' AS table_name")
        for name in DATASET_BY_TABLE
        if warehouse[name].exists()
    ]
    other_df = (
        warehouse[OTHER_FILES].read().filter("header IS NULL").select("table_name")
    )
    rows_by_table = union_all([other_df, *dataset_dfs]).groupBy("table_name")
    return table_stats.join(rows_by_table.count(), "table_name", "left").selectExpr(
        "table_name", "file_count", "coalesce(count, 0) AS row_count", "column_count"
    )


def describe_last_files(report: DataFrame) -> DataFrame:
    """Return each table's retained file and superseded file count for a `last_file_wins` load."""
    files_by_table = report.filter("action != 'rejected'").groupBy("table_name")
    last_files = files_by_table.agg(
        F.expr("max(struct(file_name, checksum, row_count)) AS last"),
        F.expr("count_if(action = 'superseded') AS files_superseded"),
    )
    return last_files.select("table_name", "last.*", "files_superseded")


def _with_targets(files: DataFrame, datasets_only: bool) -> DataFrame:
    """Select the CSV files and add their logical `table_name` and physical `target` table.

    An unreadable file fails the load, since its rows would otherwise be lost from the table.
    """
    routed_files = files.filter(file_names.is_csv_drop()).select(
        "file_name",
        raise_on_read_error(F.col("body"), read_error(files)).alias("body"),
        file_names.landing_table().alias("table_name"),
        F.coalesce(file_names.dataset_table(), F.lit(OTHER_FILES)).alias("target"),
    )
    return (
        routed_files.filter(F.col("target") != OTHER_FILES)
        if datasets_only
        else routed_files
    )


def _plan_load(
    files: DataFrame, manifest: DataFrame | None, last_file_wins: bool
) -> DataFrame:
    """Determine each file's `action`. File contents are reduced to metadata before any join."""
    metadata = csv_text.with_header(files).select(
        "file_name",
        "table_name",
        "target",
        file_names.checksum().alias("checksum"),
        "header",
        csv_text.data_row_count().alias("row_count"),
    )
    is_valid = "table_name IS NOT NULL AND header IS NOT NULL"
    rules = [f"WHEN NOT ({is_valid}) THEN 'rejected'"]
    enriched = metadata
    if last_file_wins:
        enriched = checkpoint_rows(metadata)
        last_files = (
            enriched.filter(is_valid)
            .groupBy("table_name")
            .agg(F.max("file_name").alias("last_file"))
        )
        enriched = lookup_join(enriched, last_files, ["table_name"])
        rules.append("WHEN file_name != last_file THEN 'superseded'")
    if manifest is not None:
        ingested = manifest.selectExpr(
            "source_filename AS file_name", "checksum AS recorded"
        )
        enriched = lookup_join(enriched, ingested, ["file_name"])
        rules.append("WHEN recorded = checksum THEN 'skipped'")
        rules.append("WHEN recorded IS NOT NULL THEN 'changed'")
    return enriched.selectExpr(
        *metadata.columns, f"CASE {' '.join(rules)} ELSE 'new' END AS action"
    )


def _targets_to_write(report: DataFrame) -> list[str]:
    """Return the target tables with new or changed files, and log the file count per action."""
    counts = report.groupBy("target", "action").count().collect()
    action_counts = sum(
        (Counter({row.action: row["count"]}) for row in counts), Counter()
    )
    level = logging.WARNING if action_counts["rejected"] else logging.INFO
    log.log(
        level, "Files by action, as listed in ingest_report: %s", dict(action_counts)
    )
    return sorted({row.target for row in counts if row.action in ("new", "changed")})


def _recover_unrecorded_appends(warehouse: Warehouse) -> None:
    """Recover a load that was interrupted between appending rows and updating the manifest.

    The load's report, data rows and manifest entries share an immutable load ID.
    """
    manifest = warehouse["ingest_manifest"]
    report_table = warehouse["ingest_report"]
    load_id = report_table.last_load()
    if load_id is None or manifest.has_load(load_id):
        return
    if appended := [name for name in TARGETS if warehouse[name].has_load(load_id)]:
        manifest.add(
            manifest_rows(report_table.read().filter(F.col("target").isin(appended))),
            load_id,
        )


def _fail_if_tables_exist(
    warehouse: Warehouse, report: DataFrame, targets: list[str]
) -> None:
    other_table = warehouse[OTHER_FILES]
    existing = {
        name for name in targets if name != OTHER_FILES and warehouse[name].exists()
    }
    existing |= other_table.slices_of(report.filter(IS_LOADED)).intersection(
        other_table.slices()
    )
    if existing:
        raise TableExistsError(f"Landing table {min(existing)} already exists")


def _build_landing_rows(files: DataFrame, target: str) -> DataFrame:
    if target == OTHER_FILES:
        return to_other_landing_rows(files)
    return to_landing_rows(files, "file_name", DATASET_BY_TABLE[target])
