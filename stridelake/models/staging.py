"""Staging layer: rename and cast landing columns without dropping any rows."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import Dataset, Field
from stridelake.functions.parsing import pushdown_barrier, parse_field
from stridelake.session import create_dataframe
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def staged_columns(landing_df: DataFrame, dataset: Dataset) -> dict[str, Column]:
    """Return the expression for each staged column. Landing columns may be string or numeric."""
    dtypes = dict(landing_df.dtypes)
    return {
        field.name: (
            F.col(field.landed)
            if dtypes[field.landed] == field.type
            else parse_field(dataset, field, is_text=dtypes[field.landed] == "string")
        )
        for field in dataset.fields
    }


def stage(
    landing_df: DataFrame, dataset: Dataset, *extra_cols: str | Column
) -> DataFrame:
    """Select the staged columns followed by `extra_cols`. Unparseable values become null."""
    columns = staged_columns(landing_df, dataset)
    columns[dataset.date.name] = pushdown_barrier(columns[dataset.date.name])
    return landing_df.select(
        *(expr.alias(name) for name, expr in columns.items()), *extra_cols
    )


def stage_numeric_columns(landing_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Stage only the user ID and measures, avoiding the cost of parsing dates."""
    columns = staged_columns(landing_df, dataset)
    del columns[dataset.date.name]
    return landing_df.select(*(expr.alias(name) for name, expr in columns.items()))


def read_landing_or_empty(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Read a dataset's landing table, or return an empty DataFrame if it does not exist."""
    if warehouse[dataset.table].exists():
        return warehouse[dataset.table].read()
    names = ("source_file", *(field.landed for field in dataset.fields))
    return create_dataframe(
        warehouse.spark, [], ", ".join(f"{name} string" for name in names)
    )


def create_staging_view(landing_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Stage a landing table and register it as a temp view under the dataset's view name."""
    staged = stage(landing_df, dataset)
    staged.createOrReplaceTempView(dataset.view)
    return staged


def build_parse_report(
    landing_df: DataFrame, dataset: Dataset, *fields: Field
) -> DataFrame:
    """Count the `missing` and `unreadable` values in each of `fields` (all fields by default)."""
    columns = staged_columns(landing_df, dataset)
    counts = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({field.landed}) AS missing"),
            (F.count(field.landed) - F.count(columns[field.name])).alias("unreadable"),
        )
        for field in fields or dataset.fields
    )
    totals = landing_df.agg(F.array(*counts).alias("columns"))
    return totals.select(F.lit(dataset.view).alias("model"), F.inline("columns"))


def log_parse_failures(landing_df: DataFrame, dataset: Dataset) -> dict[str, int]:
    """Log and return the parse failure count per column, omitting columns with no failures."""
    dtypes = dict(landing_df.dtypes)
    parsed_fields = (
        field for field in dataset.fields if dtypes[field.landed] != field.type
    )
    report = build_parse_report(landing_df, dataset, *parsed_fields).filter(
        "unreadable > 0"
    )
    failure_counts = {row.column_name: row.unreadable for row in report.collect()}
    if failure_counts:
        log.warning(
            "%s: unreadable values became null: %s", dataset.view, failure_counts
        )
    return failure_counts
