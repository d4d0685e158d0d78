"""Lake reads: landing table reloads, date range queries, latest-version loads and compaction.

`objects` is always a DataFrame of lake objects, as returned by `Lake.objects()`.
"""

import hashlib
import logging
import re
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import DATASETS, Dataset
from stridelake.functions.calendar import in_date_range
from stridelake.functions.file_names import (
    LAKE_PREFIX,
    base_name,
    dataset_prefix,
    is_csv_under,
)
from stridelake.ingest.landing import to_landing_rows, staged_rows
from stridelake.operators.joins import lookup_join, union_all, anti_join
from stridelake.session import create_dataframe, checkpoint_rows, run_concurrently
from stridelake.sources.lake import Lake
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Table reloads are recorded in the ingest manifest as this prefix followed by the table name.
BULK_PREFIX = "s3_bulk::"

SIGNATURE_SCHEMA = (
    "source_filename string, object_count bigint, row_count bigint, checksum string"
)

# Columns that identify an object version without reading its contents.
VERSION_COLUMNS = ("object_key", "last_modified")

# Maximum number of keys per block sent to the task that computes the signature.
KEYS_PER_BLOCK = 256


def lake_csvs(
    objects: DataFrame, dataset: Dataset, prefix: str = LAKE_PREFIX
) -> DataFrame:
    return objects.filter(is_csv_under(dataset_prefix(dataset, prefix)))


def reload_landing(
    lake: Lake,
    warehouse: Warehouse,
    datasets: Sequence[Dataset] = DATASETS,
    update_manifest: bool = True,
    incremental: bool = False,
) -> DataFrame:
    """Rebuild the landing tables from their lake CSVs, dropping any table that has no CSVs.

    Returns one signature per reloaded table, along with the row count of its previous reload. An
    `incremental` reload produces the same tables but reads and writes only what has changed.
    """
    spark = warehouse.spark
    manifest = warehouse["ingest_manifest"]
    previous_reloads = manifest.read().filter(
        F.startswith("source_filename", F.lit(BULK_PREFIX))
    )
    objects = lake.objects()

    def reload_dataset(dataset: Dataset) -> tuple | None:
        csvs = lake_csvs(objects, dataset, lake.prefix)
        if incremental:
            _load_changes(lake, csvs, warehouse, dataset)
        else:
            warehouse[dataset.table].replace(
                to_landing_rows(csvs, "object_key", dataset)
            )
        return _compute_signature_or_drop_table(
            warehouse, dataset, csvs.select("object_key")
        )

    tasks = (partial(reload_dataset, dataset) for dataset in datasets)
    signatures = create_dataframe(
        spark, [*filter(None, run_concurrently(spark, *tasks))], SIGNATURE_SCHEMA
    )
    signatures = signatures.withColumn("status", F.lit("success"))
    if update_manifest:
        manifest.add(
            signatures.selectExpr(
                "source_filename",
                "checksum",
                "current_timestamp() AS ingested_at",
                "row_count",
                "status",
            ).coalesce(1)
        )
    previous_counts = previous_reloads.selectExpr(
        "source_filename", "row_count AS previous_row_count"
    )
    return signatures.join(previous_counts, "source_filename", "left")


def _compute_signature_or_drop_table(
    warehouse: Warehouse, dataset: Dataset, keys: DataFrame
) -> tuple | None:
    """Return the table's `SIGNATURE_SCHEMA` row, or drop it and return None if `keys` is empty."""
    table = warehouse[dataset.table]
    row_count = table.read().count()
    signature = _compute_signature(keys, row_count).filter("object_count > 0").first()
    if signature is None:
        log.warning(
            "The lake holds no CSV for %s; dropping its landing table", dataset.table
        )
        table.drop()
        return None
    return (
        BULK_PREFIX + dataset.table,
        signature.object_count,
        row_count,
        signature.checksum,
    )


def _load_changes(
    lake: Lake, csvs: DataFrame, warehouse: Warehouse, dataset: Dataset
) -> None:
    """Append landing rows for new object versions and remove those of replaced or deleted ones.

    `seen_<table>` tracks the loaded object versions and is tagged with the landing table version.
    Any other write to the landing table, or a failure between the two writes, forces a full reload.
    """
    table = warehouse[dataset.table]
    state_table = warehouse[f"seen_{dataset.table}"]
    if state_table.last_load() == f"landing_{table.version()}":
        stale = checkpoint_rows(
            anti_join(state_table.read(), csvs, VERSION_COLUMNS).selectExpr(
                "object_key AS source_file"
            )
        )
        new_objects = lake.only(anti_join(csvs, state_table.read(), VERSION_COLUMNS))
        if stale.isEmpty() and new_objects.select("object_key").isEmpty():
            return
        table.add(
            to_landing_rows(new_objects, "object_key", dataset),
            retiring=None if stale.isEmpty() else stale,
        )
    else:
        table.replace(to_landing_rows(csvs, "object_key", dataset))
    state_table.replace(
        csvs.select(*VERSION_COLUMNS), load=f"landing_{table.version()}"
    )


def _key_blocks(keys: DataFrame) -> DataFrame:
    """Range-partition and sort the keys, then concatenate them in blocks with '|' after each key."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_keys = batch["object_key"].to_pylist()
            blocks = [
                batch_keys[i : i + KEYS_PER_BLOCK]
                for i in range(0, len(batch_keys), KEYS_PER_BLOCK)
            ]
            yield pa.record_batch(
                {
                    "first": [block[0] for block in blocks],
                    "last": [block[-1] for block in blocks],
                    "size": [len(block) for block in blocks],
                    "joined": [("|".join(block) + "|").encode() for block in blocks],
                }
            )

    sorted_keys = keys.repartitionByRange("object_key").sortWithinPartitions(
        "object_key"
    )
    return sorted_keys.mapInArrow(
        build_blocks, "first string, last string, size bigint, joined binary"
    )


def _compute_signature(keys: DataFrame, row_count: int) -> DataFrame:
    """Compute the SHA-256 of the sorted keys and the row count, joined by '|'.

    Hashing is sequential, so keys are sorted and concatenated in parallel, then streamed through a
    single task. That task reads no object contents and holds one batch of blocks at a time.
    """

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, object_count = hashlib.sha256(), 0
        for batch in batches:
            for block in batch["joined"]:
                hasher.update(block.as_py())
            object_count += sum(batch["size"].to_pylist())
        hasher.update(str(row_count).encode())
        yield pa.record_batch(
            {"object_count": [object_count], "checksum": [hasher.hexdigest()]}
        )

    # A duplicate key can start several blocks, so break ties on the last key.
    sorted_blocks = (
        _key_blocks(keys).repartition(1).sortWithinPartitions("first", "last")
    )
    return sorted_blocks.mapInArrow(hash_blocks, "object_count bigint, checksum string")


def read_date_range(
    objects: DataFrame,
    dataset: Dataset,
    start: date,
    end: date,
    prefix: str = LAKE_PREFIX,
) -> DataFrame:
    """Return the staged rows dated from `start` to `end`, each with its `object_key`.

    Objects are partitioned by their earliest date. Partitions after `end` are pruned, but earlier
    partitions must be parsed because they may contain rows within the range.
    """
    prefix_pattern = re.escape(dataset_prefix(dataset, prefix))
    partition_date = F.regexp_extract(
        "object_key", rf"\A{prefix_pattern}date=(\d{{4}}-\d\d-\d\d)/", 1
    )
    is_after_end = F.coalesce(
        F.nullif(partition_date, F.lit("")).try_cast("date") > end, F.lit(False)
    )
    rows = _stage_with_object_key(
        lake_csvs(objects, dataset, prefix).filter(~is_after_end), dataset
    )
    return rows.filter(in_date_range(dataset.date.name, start, end))


def load_current(
    objects: DataFrame,
    warehouse: Warehouse,
    dataset: Dataset,
    prefix: str = LAKE_PREFIX,
) -> DataFrame:
    """Overwrite `current_<table>` with the staged rows from the latest version of each file.

    Objects that share a base name are versions of one file: an edit can move it to another date
    partition and leave a stale object. Stale objects are listed in `superseded_<table>`, not deleted.
    """
    csvs = lake_csvs(objects, dataset, prefix)
    versions = csvs.select(
        "object_key", "last_modified", base_name().alias("base_name")
    )
    latest = versions.groupBy("base_name").agg(
        F.expr("max(struct(last_modified, object_key)).object_key AS current_key")
    )
    stale = lookup_join(versions, latest, ["base_name"]).filter(
        "object_key != current_key"
    )
    superseded = warehouse[f"superseded_{dataset.table}"].replace(stale)
    # Few objects are superseded, so the anti join rarely needs to shuffle file contents.
    current = csvs.join(superseded, "object_key", "left_anti")
    return warehouse[f"current_{dataset.table}"].replace(
        _stage_with_object_key(current, dataset)
    )


def compact(
    objects: DataFrame, warehouse: Warehouse, prefix: str = LAKE_PREFIX
) -> dict[Dataset, DataFrame]:
    """Compact all lake CSVs into `compacted_<table>` as typed Parquet, partitioned by row date."""

    def compact_dataset(dataset: Dataset) -> DataFrame:
        date_col = dataset.date.name
        rows = _stage_with_object_key(lake_csvs(objects, dataset, prefix), dataset)
        # Rebalance to avoid small files while still splitting skewed date partitions.
        table = warehouse[f"compacted_{dataset.table}"]
        return table.replace(rows.hint("rebalance", date_col), partition_by=[date_col])

    compacted = run_concurrently(
        warehouse.spark, *(partial(compact_dataset, ds) for ds in DATASETS)
    )
    return dict(zip(DATASETS, compacted))


def describe_partitions(
    tables: dict[Dataset, DataFrame], measures: dict[Dataset, str]
) -> DataFrame:
    """Return row, user and source object counts and the sum of one measure per table and date."""
    rows = union_all(
        table.selectExpr(
            f"'{dataset.table}' AS table_name",
            f"{dataset.date.name} AS record_date",
            "user_id",
            "object_key",
            f"{measures[dataset]} AS measure",
        )
        for dataset, table in tables.items()
    )
    return rows.groupBy("table_name", "record_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT user_id) AS user_count"),
        F.expr("count(DISTINCT object_key) AS source_objects"),
        F.expr("sum(measure) AS measure_sum"),
    )


def _stage_with_object_key(csvs: DataFrame, dataset: Dataset) -> DataFrame:
    rows = staged_rows(csvs.select("object_key", "body"), dataset, "object_key")
    return rows.select("object_key", *(field.name for field in dataset.fields))
