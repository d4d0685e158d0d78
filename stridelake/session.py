"""Spark session setup and the shared storage for data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.sources.paths import (
    StoragePath,
    allocate_owned_folder,
    remove_owned_folder,
)

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Per-process folder for intermediate results. The random suffix isolates it from other runs.
CHECKPOINT_FOLDER = f"pinned-{uuid.uuid4().hex}"

# Checkpoint paths created within the innermost `short_lived_pins` block, if any.
_scoped_checkpoints: ContextVar[list[str]] = ContextVar("short_lived")

# These only affect performance. No result depends on a setting, including the time zone.
TUNING_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Split above the target partition size: the default 256 MB takes a gigabyte to sort.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # Tracker rows compress so well that the default 1 MB minimum would leave most cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Rows are much larger in memory, so sorts and aggregations would spill at the default sizes.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Keep a few years of daily sketches in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Let identical stages, such as the same check on several marts, reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Run partition discovery in a few tasks instead of one task per date partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

DEFAULT_SETTINGS = {
    **TUNING_SETTINGS,
    # A single run compiles more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Late data is never dropped, so streaming state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with library defaults. The master comes from `overrides` or spark-submit."""
    conf = {**DEFAULT_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("stridelake").config(map=conf).getOrCreate()


def apply_tuning(spark: SparkSession) -> None:
    """Apply the tuning settings to an existing session, keeping any values already set."""
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    Only a local session falls back to a temporary folder when the setting is missing.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stridelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/stridelake/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared folder and read it back.

    Downstream stages get column pruning and accurate size statistics, and survive executor loss.
    The checkpoint is kept until the application or the enclosing `short_lived_pins` block exits.
    """
    spark = df.sparkSession
    checkpoint_root = f"{get_shared_folder(spark)}/stridelake/{CHECKPOINT_FOLDER}"
    path = allocate_owned_folder(checkpoint_root, "rows")
    _scoped_checkpoints.get([]).append(path)
    df.write.parquet(path)
    StoragePath(spark, checkpoint_root).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_pins(spark: SparkSession) -> Iterator[None]:
    """Delete the block's checkpoints on exit. Required for each streaming micro-batch."""
    paths: list[str] = []
    token = _scoped_checkpoints.set(paths)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for path in paths:
            remove_owned_folder(spark, path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
