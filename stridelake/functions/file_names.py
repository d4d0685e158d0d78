"""Expressions that derive a file's table, lake key and checksum from its name and contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridelake.datasets import ACTIVITY, DATASETS, SLEEP, Dataset

LAKE_PREFIX = "raw"


def checksum(body_col: str = "body") -> Column:
    """Return the SHA-256 of the raw, unnormalised bytes as lowercase hex."""
    return F.sha2(body_col, 256)


def lower_hex(digest_col: str) -> Column:
    """Lowercase a hex digest recorded by another tool to match the output of `checksum`."""
    return F.translate(digest_col, "ABCDEF", "abcdef")


def byte_size(body_col: str = "body") -> Column:
    return F.octet_length(body_col).cast("bigint")


def is_csv_drop(name_col: str = "file_name") -> Column:
    """Check that a drop file has the exact suffix `.csv`, which excludes `.csv.tmp` and `.CSV`."""
    return F.endswith(name_col, F.lit(".csv"))


def dataset_table(name_col: str = "file_name") -> Column:
    """Infer a CSV drop's dataset table from keywords in its name, or return null if none match."""
    return F.expr(f"""
        CASE WHEN NOT endswith({name_col}, '.csv') THEN NULL
             WHEN {name_col} RLIKE '(?i)daily' AND {name_col} RLIKE '(?i)activity' THEN '{ACTIVITY.table}'
             WHEN {name_col} RLIKE '(?i)sleep' THEN '{SLEEP.table}'
        END""")


def landing_table(name_col: str = "file_name") -> Column:
    """Return a CSV drop's direct-load target: its dataset table, or one named after the file."""
    stem = F.lower(F.regexp_replace(name_col, r"\.csv\z", ""))
    identifier = F.btrim(F.regexp_replace(stem, "[^a-z0-9]+", "_"), F.lit("_"))
    fallback_table = F.when(is_csv_drop(name_col), F.nullif(identifier, F.lit("")))
    return F.coalesce(dataset_table(name_col), fallback_table)


def sanitize_name(name_col: str = "file_name") -> Column:
    """Replace each code point that is unsafe in object store keys with an underscore."""
    return F.regexp_replace(name_col, "[^A-Za-z0-9._-]", "_")


def dataset_prefix(dataset: Dataset, prefix: str = LAKE_PREFIX) -> str:
    return f"{prefix.strip('/')}/{dataset.lake_folder}/"


def lake_key(
    name_col: str, table_col: str, date_col: str, prefix: str = LAKE_PREFIX
) -> Column:
    """Build a key like `raw/sleep/date=2025-03-04/My_export.csv`, or null if the date is null."""
    folder = F.coalesce(
        *(
            F.when(F.col(table_col) == dataset.table, dataset_prefix(dataset, prefix))
            for dataset in DATASETS
        )
    )
    return F.concat(
        folder,
        F.lit("date="),
        F.col(date_col).cast("string"),
        F.lit("/"),
        sanitize_name(name_col),
    )


def is_csv_under(folder: str, key_col: str = "object_key") -> Column:
    """Check that an object is under `folder` at any depth and ends in `.csv`, ignoring case."""
    return F.startswith(key_col, F.lit(folder)) & F.rlike(
        key_col, F.lit(r"(?i)\.csv\z")
    )


def base_name(key_col: str = "object_key") -> Column:
    return F.substring_index(key_col, "/", -1)
