"""A snapshot: a read-only folder with one `<table>.parquet` file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.datasets import ACTIVITY, SCHEMAS, SLEEP
from stridelake.session import new_scratch_path, apply_tuning
from stridelake.sources.lake import Lake
from stridelake.sources.paths import StoragePath
from stridelake.sources.warehouse import Warehouse

# Config key for the folder where a job persists its state, so the next run can resume from it.
STATE_SETTING = "spark.stridelake.stateDir"

# Maps snapshot table names to warehouse table names where they differ.
LANDING_TABLES = {"raw_activity": ACTIVITY.table, "raw_sleep": SLEEP.table}

STREAMED_BYTES_PER_BATCH = 64 * 2**30


class Snapshot:
    """Read-only access to the tables in `data_dir`, using their declared schemas.

    The warehouse and lake are stored under the folder configured by `STATE_SETTING`. If it is
    unset, each one gets a new scratch path in the shared folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        apply_tuning(spark)

    def __contains__(self, name: str) -> bool:
        return StoragePath(self.spark, self._path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        # The file stream source requires a directory or glob; the braces make any path a glob.
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", STREAMED_BYTES_PER_BATCH)
            .parquet(f"{self.data_dir}/{{{name}.parquet}}")
        )

    def warehouse(self, *table_names: str) -> Warehouse:
        """Return a warehouse seeded with the given tables, skipping any not in the snapshot."""
        inherited = {
            LANDING_TABLES.get(name, name): self[name]
            for name in table_names
            if name in self
        }
        return Warehouse(self.spark, self.state_folder("warehouse"), inherited)

    def lake(self) -> Lake:
        """Return a lake seeded with the snapshot's objects."""
        return Lake(self.spark, self.state_folder("lake"), archive=self["lake_objects"])

    def state_folder(self, name: str) -> str:
        """Return the state folder for `name`, or a new scratch path if none is configured."""
        folder = self.spark.conf.get(STATE_SETTING, None)
        return (
            f"{folder.rstrip('/')}/{name}"
            if folder
            else new_scratch_path(self.spark, name)
        )

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
