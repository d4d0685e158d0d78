"""Build and read landing tables, which store raw CSV fields and each row's source file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import DATASETS, Dataset
from stridelake.models.staging import read_landing_or_empty, stage
from stridelake.operators.joins import union_all
from stridelake.sources import csv_text
from stridelake.sources.tables import MissingTableError
from stridelake.sources.warehouse import Warehouse

# Tables that match no known dataset are partitions of this table, so one write covers them all.
OTHER_FILES = "other_files"


def dataset_rows(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse `files` into data rows with the dataset's landing column names."""
    return csv_text.parse_csv_rows(
        files, {field.landed: field.header for field in dataset.fields}
    )


def staged_rows(
    files: DataFrame, dataset: Dataset, *passthrough_cols: str | Column
) -> DataFrame:
    """Parse `files` into typed rows without writing to a landing table."""
    return stage(dataset_rows(files, dataset), dataset, *passthrough_cols)


def to_landing_rows(files: DataFrame, source_col: str, dataset: Dataset) -> DataFrame:
    """Build landing rows for a dataset. `source_col` is the column that identifies each file."""
    source_files = files.select(F.col(source_col).alias("source_file"), "body")
    return dataset_rows(source_files, dataset).drop("line")


def to_other_landing_rows(files: DataFrame) -> DataFrame:
    """Build landing rows for files that match no known dataset, with all fields as extra columns.

    Each file also gets one row with its distinct `header` names and no fields. This preserves the
    schema of empty tables and stores it in the same write as the data.
    """
    source_files = files.selectExpr("table_name", "file_name AS source_file", "body")
    headers = csv_text.with_header(source_files).filter("header IS NOT NULL")
    return (
        csv_text.parse_csv_rows(source_files, {})
        .drop("line")
        .unionByName(
            headers.selectExpr(
                "table_name", "source_file", "array_distinct(header) AS header"
            ),
            allowMissingColumns=True,
        )
    )


def read_landed(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a landing table by name. For unknown datasets, columns come from the file headers."""
    if table_name in {dataset.table for dataset in DATASETS}:
        return warehouse[table_name].read()
    if table_name not in warehouse[OTHER_FILES].slices():
        raise MissingTableError(f"No file was landed in {table_name}")
    rows = warehouse[OTHER_FILES].read([table_name])
    headers = rows.select("source_file", F.posexplode("header"))
    positions = (
        headers.groupBy("col")
        .agg(F.expr("min(struct(source_file, pos)) AS first"))
        .collect()
    )
    column_names = [name for name, _ in sorted(positions, key=lambda row: row.first)]
    fields = (F.col("extra_columns")[name].alias(name) for name in column_names)
    return rows.filter("header IS NULL").select(*fields)


def count_other_values(warehouse: Warehouse) -> DataFrame:
    """Count rows by table, file, column and value for tables that match no known dataset.

    A column with no rows is listed once, with a null value and a count of zero.
    """
    rows = warehouse[OTHER_FILES].read().withColumnRenamed("source_file", "file_name")
    file_keys = ["table_name", "file_name"]
    columns = rows.select(
        *file_keys, F.posexplode("header").alias("position", "column_name")
    )
    fields = rows.select(
        *file_keys, F.explode("extra_columns").alias("column_name", "field_value")
    )
    counts = fields.groupBy(*fields.columns).count()
    return columns.join(counts, [*file_keys, "column_name"], "left").selectExpr(
        *file_keys,
        "position + 1 AS column_no",
        "column_name",
        "field_value",
        "coalesce(count, 0) AS row_count",
    )


def describe_files(warehouse: Warehouse) -> DataFrame:
    """Return row count, user count and date range per file in the activity and sleep landing tables."""
    rows = union_all(
        stage(
            read_landing_or_empty(warehouse, dataset), dataset, "source_file"
        ).selectExpr(
            "source_file AS file_name",
            f"'{dataset.table}' AS table_name",
            "user_id",
            f"{dataset.date.name} AS day",
        )
        for dataset in DATASETS
    )
    return rows.groupBy("file_name", "table_name").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT user_id) AS user_count"),
        F.expr("min(day) AS first_date"),
        F.expr("max(day) AS last_date"),
    )
