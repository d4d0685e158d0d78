"""Operational streaming queries over incoming files and the step log."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.datasets import DATASETS
from stridelake.ingest.direct import load_files
from stridelake.operators.joins import semi_join, anti_join
from stridelake.runs.step_log import (
    compute_run_states,
    parse_step_events,
    compute_step_states,
)
from stridelake.session import checkpoint_rows
from stridelake.sources.folders import (
    list_drop_folder,
    read_listed_files,
    require_drop_folder,
    repartition_listing,
)
from stridelake.sources.warehouse import Warehouse
from stridelake.streaming.sink import start

INGEST_TABLES = (
    *(dataset.table for dataset in DATASETS),
    "ingest_report",
    "ingest_manifest",
)


def ingest_drop_stream(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming activity and sleep files to landing, skipping those already in the manifest.

    A replayed batch first records the files whose rows it already wrote, and then skips them.
    """

    def ingest_batch(batch_df: DataFrame, _: str) -> None:
        _append_new_files(batch_df, warehouse)

    return start(files, warehouse, "drops", INGEST_TABLES, ingest_batch, every=every)


def watch_folder(
    folder: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Poll a drop folder and ingest new or modified files as `ingest_drop_stream` does.

    Spark's file source ignores names starting with `_` or `.` and never reprocesses a modified
    file. Each trigger therefore lists the folder and reads the files that are new or whose size
    or modification time has changed.
    """
    spark = warehouse.spark
    seen_files = warehouse["watched_drops"]
    require_drop_folder(spark, folder)

    def poll(*_) -> None:
        listing = list_drop_folder(spark, folder)
        if seen_files.exists():
            listing = checkpoint_rows(
                anti_join(listing, seen_files.read(), listing.columns)
            )
        if not listing.isEmpty():
            _append_new_files(
                read_listed_files(repartition_listing(listing, "file_name"), folder),
                warehouse,
            )
            seen_files.add(listing)

    # The rate source is only a timer with no state to resume, so each start uses a new checkpoint.
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    name = f"watch_{uuid.uuid4().hex}"
    output_tables = [*INGEST_TABLES, "watched_drops"]
    return start(ticks, warehouse, name, output_tables, poll, every=every)


def maintain_run_status(
    step_log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update `run_steps` and `run_status` from the step log."""
    steps_table = warehouse["run_steps"]

    def upsert_states(batch_df: DataFrame, load_id: str) -> None:
        updated_steps = steps_table.add(batch_df, load_id)
        affected_run_steps = semi_join(steps_table.read(), updated_steps, ["run_id"])
        warehouse["run_status"].add(compute_run_states(affected_run_steps), load_id)

    step_states = compute_step_states(parse_step_events(step_log))
    return start(
        step_states,
        warehouse,
        "runs",
        ["run_steps", "run_status"],
        upsert_states,
        "update",
        every,
    )


def _append_new_files(files: DataFrame, warehouse: Warehouse) -> None:
    load_files(files, warehouse, mode="append", use_manifest=True, datasets_only=True)
