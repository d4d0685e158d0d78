"""Classify and fingerprint files in the drop folder, and resolve their lake keys.

`files` is always a DataFrame of `file_name`, `body` and `modified_at`. A candidate is a CSV file
in the drop folder whose name matches a known dataset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import DATASETS, Dataset
from stridelake.functions import file_names
from stridelake.functions.parsing import parse_date
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows
from stridelake.sources import csv_text
from stridelake.sources.folders import read_error


def select_candidates(files: DataFrame, dataset: Dataset | None = None) -> DataFrame:
    """Return the candidate files with their `table_name`, optionally filtered to one dataset."""
    classified = files.withColumn("table_name", file_names.dataset_table())
    return classified.filter(
        f"table_name = '{dataset.table}'" if dataset else "table_name IS NOT NULL"
    )


def unreadable(files: DataFrame) -> Column:
    """Return an error message for files that were listed but could not be read, otherwise null."""
    return F.concat(F.lit("unreadable: "), read_error(files))


def classify_files(files: DataFrame) -> DataFrame:
    """Return each file's destination for lake and direct loads without reading its contents."""
    return files.select(
        "file_name",
        file_names.is_csv_drop().alias("is_csv"),
        file_names.dataset_table().alias("lake_table"),
        file_names.landing_table().alias("direct_table"),
        file_names.sanitize_name().alias("safe_name"),
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each file's checksum and size, with the file count and earliest file per checksum."""
    fingerprints = checkpoint_rows(
        files.select(
            "file_name",
            file_names.checksum().alias("checksum"),
            file_names.byte_size().alias("byte_size"),
            "modified_at",
        )
    )
    checksum_stats = fingerprints.groupBy("checksum").agg(
        F.expr("count(*) AS copies"),
        F.expr("min(struct(modified_at, file_name)).file_name AS first_file"),
    )
    return lookup_join(fingerprints, checksum_stats, ["checksum"]).drop("modified_at")


def resolve_lake_keys(
    files: DataFrame, prefix: str = file_names.LAKE_PREFIX
) -> DataFrame:
    """Return each candidate file's checksum, size, date range and lake key.

    The partition date is the file's earliest valid date. A file that is unreadable or has no valid
    date gets an `error` instead of a key and does not block other files. Each file is aggregated
    to its min and max dates in the task that reads it, so file contents are never shuffled.
    """
    candidates = select_candidates(files).select(
        "file_name",
        "table_name",
        file_names.checksum().alias("checksum"),
        file_names.byte_size().alias("byte_size"),
        unreadable(files).alias("fault"),
        "body",
    )
    date_index = _by_dataset(
        lambda dataset: csv_text.header_index(f"'{dataset.date.header}'")
    )
    lines = csv_text.split_lines(candidates, {"date_at": date_index}, spread=False)
    parsed_date = _by_dataset(
        lambda dataset: parse_date("date_text", dataset.date_has_time)
    )
    date_ranges = (
        lines.withColumn("date_text", csv_text.field_at("date_at"))
        .withColumn("date", parsed_date)
        .groupBy("file_name", "table_name", "checksum", "byte_size", "fault", "date_at")
        .agg(F.min("date").alias("partition_date"), F.max("date").alias("last_date"))
    )
    error = F.expr("""
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN date_at IS NULL THEN 'no_header'
             WHEN date_at < 0 THEN 'missing_date_column'
             WHEN partition_date IS NULL THEN 'no_readable_date'
        END""")
    key = file_names.lake_key("file_name", "table_name", "partition_date", prefix)
    return date_ranges.withColumns({"object_key": key, "error": error}).drop(
        "fault", "date_at"
    )


def _by_dataset(build_expr) -> Column:
    """Return `build_expr(dataset)` for the dataset that matches each row's `table_name`."""
    return F.coalesce(
        *(
            F.when(F.expr(f"table_name = '{ds.table}'"), build_expr(ds))
            for ds in DATASETS
        )
    )
