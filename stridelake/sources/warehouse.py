"""A warehouse of named tables stored under one root directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stridelake.datasets import SCHEMAS, STREAMED_SCHEMAS, USER_DAY
from stridelake.sources.paths import StoragePath
from stridelake.sources.sliced_tables import PartitionedTable
from stridelake.sources.tables import Table

# Upsert keys by table. All other tables are overwritten or appended to.
TABLE_KEYS = {
    "upload_manifest": ("object_key",),
    "ingest_manifest": ("source_filename",),
    "run_ledger": ("run_id",),
    "run_steps": ("run_id", "step"),
    "run_status": ("run_id",),
    "user_day_totals": USER_DAY,
    "latest_activity": USER_DAY,
    "deviation_alerts": USER_DAY,
    "baseline_state": ("user_id",),
    "hourly_quality": ("window_start",),
    "watched_drops": ("file_name",),
}

# Partition columns for tables where a write affects only some partitions.
TABLE_PARTITION_COLUMNS = {
    "user_day_totals": "activity_date",
    "latest_activity": "activity_date",
    "distinct_activity": "activity_date",
    "deviation_alerts": "activity_date",
    "other_files": "table_name",
}


class Warehouse:
    """Tables stored under `root`, on any file system shared by all executors.

    `inherited` supplies the initial rows of tables without copying them, so a job can run on top
    of read-only data and write only its changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._inherited = dict(inherited or {})
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            path = f"{self.root}/{name}"
            key = TABLE_KEYS.get(name, ())
            schema = SCHEMAS.get(name) or STREAMED_SCHEMAS.get(name)
            if name in TABLE_PARTITION_COLUMNS:
                self._tables[name] = PartitionedTable(
                    self.spark, path, TABLE_PARTITION_COLUMNS[name], key, schema
                )
            else:
                self._tables[name] = Table(
                    self.spark, path, key, schema, self._inherited.get(name)
                )
        return self._tables[name]

    def names(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        folders = StoragePath(self.spark, self.root).child_names()
        return sorted(
            name for name in {*folders, *self._inherited} if self[name].exists()
        )

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and dropped versions across all tables."""
        tables = map(
            self.__getitem__, sorted(StoragePath(self.spark, self.root).child_names())
        )
        return [
            folder
            for table in tables
            if table.version()
            for folder in table.unused_folders()
        ]

    def free_replaced(self, *names: str) -> list[str]:
        """Delete superseded versions of the named tables that were written by this run.

        Returns the unused folders left by earlier runs, which this method never deletes.
        """
        return [folder for name in names for folder in self[name].free_replaced()]

    def reopened(self) -> "Warehouse":
        """Return a new instance that sees only persisted state, as a new process would."""
        return Warehouse(self.spark, self.root, self._inherited)
