"""Jobs that inspect the drop folder and load it directly into the landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.datasets import ACTIVITY, SLEEP
from stridelake.functions.file_names import dataset_table
from stridelake.ingest import audits, direct, drops, landing, layouts, validation
from stridelake.operators.joins import label_changes
from stridelake.sources.snapshot import Snapshot


def drop_file_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each drop file by name to find its destination for lake and direct ingestion."""
    return drops.classify_files(Snapshot(spark, data_dir)["drop_files"])


def drop_file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum every drop file and find duplicates delivered under different names."""
    return drops.fingerprint_files(Snapshot(spark, data_dir)["drop_files"])


def drop_file_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drop files whose user-days overlap other files, and those that are fully redundant."""
    return audits.count_overlaps(Snapshot(spark, data_dir)["drop_files"])


def drop_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each header layout among the drop files, with its missing and extra columns."""
    return layouts.detect_header_drift(Snapshot(spark, data_dir)["drop_files"])


def drop_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the drop files' column types, to detect files that would change a table's schema."""
    return layouts.infer_column_types(Snapshot(spark, data_dir)["drop_files"])


def drop_activity_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the drop files' activity rows and split them into accepted and quarantined tables."""
    snapshot = Snapshot(spark, data_dir)
    return validation.validate(snapshot["drop_files"], snapshot.warehouse(), ACTIVITY)


def drop_sleep_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the drop files' sleep rows and split them into accepted and quarantined tables."""
    snapshot = Snapshot(spark, data_dir)
    return validation.validate(snapshot["drop_files"], snapshot.warehouse(), SLEEP)


def file_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the file names used for the same export, which a name-keyed manifest would reload."""
    snapshot = Snapshot(spark, data_dir)
    manifests = snapshot["upload_manifest"], snapshot["ingest_manifest"]
    return audits.lineage_groups(snapshot["drop_files"], *manifests)


def direct_ingest_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the landing tables from the drop folder and summarize each table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    return direct.describe_tables(
        warehouse, direct.ingest(snapshot["drop_files"], warehouse)
    )


def direct_ingest_append_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only new and changed files to the landing tables, and report the action per file."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("ingest_manifest")
    report = direct.load_files(
        snapshot["drop_files"], warehouse, "append", use_manifest=True
    )
    return report.selectExpr(
        "file_name",
        "table_name",
        "action",
        f"IF({direct.IS_LOADED}, row_count, 0) AS rows_loaded",
    )


def direct_ingest_last_file_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load drop files as full snapshots, so each table contains only its last file by name."""
    snapshot = Snapshot(spark, data_dir)
    report = direct.load_files(
        snapshot["drop_files"], snapshot.warehouse(), last_file_wins=True
    )
    return direct.describe_last_files(report)


def unclassed_file_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV that matches no known dataset into its own table, and count its values."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    unclassified_files = snapshot["drop_files"].filter(F.isnull(dataset_table()))
    direct.load_files(unclassified_files, warehouse, last_file_wins=True)
    return landing.count_other_values(warehouse)


def ingest_manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop files and return the ingest manifest with each row's change type."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse("ingest_manifest")
    manifest = warehouse["ingest_manifest"]
    previous_manifest = manifest.read()
    direct.load_files(snapshot["drop_files"], warehouse, "append", use_manifest=True)
    changes = label_changes(previous_manifest, manifest.read(), manifest.key)
    return changes.withColumn("row_count", F.col("row_count").cast("int"))
