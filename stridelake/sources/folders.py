"""File I/O through DataFrames, with listing, reading and writing done on executors.

Spark's `binaryFile` source skips empty files and names that start with `_` or `.`, and Spark has
no sink that preserves a file's exact bytes. Both matter for drop folders and lake objects, so
these helpers use Arrow's file systems (local, HDFS, S3, GCS, Azure).
"""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.session import create_dataframe, checkpoint_rows
from stridelake.sources.paths import StoragePath

FETCHED_BYTES_PER_BATCH = 32 * 2**20
LISTED_FILES_PER_BATCH = 10_000

# Export files are small, so sequential requests would be dominated by storage latency.
REQUESTS_PER_TASK = 8


def resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve `folder` the way Spark would and return an Arrow-compatible URI."""
    return re.sub(r"\As3[an]:", "s3:", StoragePath(spark, folder).uri())


def list_files(
    spark: SparkSession, folder: str, fan_out_depth: int | None = None
) -> DataFrame:
    """Snapshot the relative `path`, `byte_size` and `modified_at` of each file in a folder.

    If `fan_out_depth` is set, the listing is recursive and the subfolders at that depth are
    distributed across tasks. Top-level subfolders that start with an underscore are skipped.
    """
    uri = resolve_arrow_uri(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                selector = fs.FileSelector(row["folder"], recursive=row["recursive"])
                entries = (
                    entry
                    for entry in filesystem.get_file_info(selector)
                    if entry.is_file
                )
                while chunk := list(islice(entries, LISTED_FILES_PER_BATCH)):
                    yield pa.record_batch(
                        {
                            "path": [entry.path[len(root) + 1 :] for entry in chunk],
                            "byte_size": [entry.size for entry in chunk],
                            "micros": [entry.mtime_ns // 1000 for entry in chunk],
                        }
                    )

    roots_df = create_dataframe(
        spark,
        _find_listing_roots(uri, fan_out_depth),
        "folder string, recursive boolean",
    )
    listing_df = roots_df.mapInArrow(
        list_folders, "path string, byte_size bigint, micros bigint"
    )
    files_df = listing_df.selectExpr(
        "path", "byte_size", "timestamp_micros(micros) AS modified_at"
    )
    return repartition_listing(checkpoint_rows(files_df), "path")


def repartition_listing(listing_df: DataFrame, path_col: str) -> DataFrame:
    """Repartition a listing by path, so its small size does not limit file read parallelism."""
    num_partitions = int(
        listing_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return listing_df.repartition(num_partitions, path_col)


def _find_listing_roots(uri: str, depth: int | None) -> list[tuple[str, bool]]:
    """Return (folder, recursive) pairs that together cover the directory tree."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    listing_roots, current_level = [], [root]
    for _ in range(depth or 0):
        listing_roots += [(folder, False) for folder in current_level]
        current_level = [
            entry.path
            for folder in current_level
            for entry in filesystem.get_file_info(fs.FileSelector(folder))
            if entry.type == fs.FileType.Directory
            and not entry.path.startswith(f"{root}/_")
        ]
    return listing_roots + [(folder, depth is not None) for folder in current_level]


def fetch_file_content(
    spark: SparkSession, folder: str, path_col: str, missing_ok: bool = False
) -> Column:
    """Read the file at each relative path in `path_col` into a struct of `content` and `error`.

    A file is only opened for rows that pass the query's filters, and only if the column is used.
    Files are still read for rows that a later join drops; see `with_bodies`.
    """
    uri = resolve_arrow_uri(spark, folder)

    @F.pandas_udf("content binary, error string")
    def fetch_files(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def read_file(rel_path: str) -> tuple[bytes | None, str | None]:
            try:
                with filesystem.open_input_stream(
                    f"{root}/{rel_path}", compression=None
                ) as stream:
                    return stream.read(), None
            except (OSError, pa.ArrowInvalid) as error:
                is_expected = missing_ok and isinstance(error, FileNotFoundError)
                return None, None if is_expected else str(error)

        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for paths in map(list, batches):
                results, buffered_bytes = [], 0
                for start in range(0, len(paths), REQUESTS_PER_TASK):
                    if buffered_bytes > FETCHED_BYTES_PER_BATCH:
                        yield pd.DataFrame(
                            results, columns=["content", "error"], dtype=object
                        )
                        results, buffered_bytes = [], 0
                    for content, error in pool.map(
                        read_file, paths[start : start + REQUESTS_PER_TASK]
                    ):
                        results.append((content, error))
                        buffered_bytes += len(content or b"")
                yield pd.DataFrame(results, columns=["content", "error"], dtype=object)

    return fetch_files(path_col)


def read_file_text(
    spark: SparkSession, folder: str, path_col: str, missing_ok: bool = False
) -> Column:
    """Read the file at each relative path in `path_col` as a string, raising on read errors."""
    result = fetch_file_content(spark, folder, path_col, missing_ok)
    return raise_on_read_error(result["content"].cast("string"), result["error"])


def raise_on_read_error(body: Column, error: Column) -> Column:
    return F.when(error.isNull(), body).otherwise(F.raise_error(error))


def require_drop_folder(spark: SparkSession, folder: str) -> None:
    if not StoragePath(spark, folder).exists():
        raise FileNotFoundError(f"Drop folder not found: {folder}")


def list_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name`, `byte_size` and `modified_at` of each file in a flat drop folder."""
    require_drop_folder(spark, folder)
    return list_files(spark, folder).withColumnRenamed("path", "file_name")


def read_listed_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read listed files into `file_name`, `body`, `modified_at` and `read_error` (if no body)."""
    result = fetch_file_content(listing_df.sparkSession, folder, "file_name")
    body = result["content"].cast("string").alias("body", metadata={"folder": folder})
    return listing_df.select(
        "file_name", body, "modified_at", result["error"].alias("read_error")
    )


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a flat drop folder into one row per file, with the schema of `read_listed_files`."""
    return read_listed_files(list_drop_folder(spark, folder), folder)


def read_error(files_df: DataFrame) -> Column:
    """Return the `read_error` column, or null for table-backed files, which always have a body."""
    return (
        F.col("read_error")
        if "read_error" in files_df.columns
        else F.lit(None).cast("string")
    )


def with_bodies(selected_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add the `body` of each `file_name` in `selected_df`.

    If `files_df` is backed by a folder, only the selected files are opened and no body is shuffled.
    """
    folder = files_df.schema["body"].metadata.get("folder")
    if folder is None:
        return files_df.select("file_name", "body").join(selected_df, "file_name")
    body = read_file_text(files_df.sparkSession, folder, "file_name")
    return repartition_listing(selected_df, "file_name").withColumn("body", body)
