"""Detect schema drift in exports from their headers and inferred column types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import DATASETS
from stridelake.functions.parsing import NUMBER_PATTERN, INTEGER_PATTERN
from stridelake.ingest.drops import select_candidates
from stridelake.sources import csv_text


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return each distinct header among the candidate files with its missing and extra columns."""
    metadata = csv_text.with_header(select_candidates(files)).select(
        "table_name",
        "header",
        "modified_at",
        csv_text.data_row_count().alias("row_count"),
    )
    layouts = (
        metadata.filter("header IS NOT NULL")
        .groupBy("table_name", F.array_join("header", "|").alias("layout"))
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(modified_at) AS first_seen"),
            F.expr("min(header) AS names"),
        )
    )
    expected_headers = F.coalesce(
        *(F.when(F.col("table_name") == ds.table, F.lit(ds.headers)) for ds in DATASETS)
    )
    return layouts.withColumn("expected", expected_headers).selectExpr(
        "table_name",
        "layout AS header",
        "file_count",
        "row_count",
        "first_seen",
        "array_join(array_except(expected, names), '|') AS missing_columns",
        "array_join(filter(names, n -> NOT array_contains(expected, n)), '|') AS extra_columns",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the type that schema inference would assign to each column of each candidate file.

    As in DataFrame libraries, a single null widens an integer column to 'double', and a single
    non-numeric value widens it to 'string'. Such files would change the schema of a shared table.
    """
    lines = csv_text.split_lines(select_candidates(files).select("file_name", "body"))
    cells = lines.select(
        "file_name",
        F.isnotnull("line").alias("is_row"),
        "fields",
        F.posexplode("header").alias("position", "column_name"),
    ).withColumn("field", csv_text.field_at("position"))
    # Promote each column to the widest type required by any of its values.
    type_rank = F.expr(f"""
        CASE WHEN NOT is_row THEN NULL
             WHEN field IS NULL THEN 2
             WHEN field RLIKE r'{INTEGER_PATTERN}' THEN IF(try_cast(field AS BIGINT) IS NULL, 2, 1)
             WHEN field RLIKE r'{NUMBER_PATTERN}' THEN 2
             ELSE 3
        END""")
    column_stats = cells.groupBy("file_name", "position", "column_name").agg(
        F.expr("count_if(is_row AND field IS NULL) AS null_count"),
        F.max(type_rank).alias("width"),
    )
    return column_stats.selectExpr(
        "file_name",
        "position + 1 AS column_no",
        "column_name",
        "null_count",
        "CASE width WHEN 1 THEN 'bigint' WHEN 2 THEN 'double' ELSE 'string' END AS inferred_type",
    )
