"""Publish the landing tables and marts to the Spark catalog, for any session to query by name."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stridelake.datasets import DATASETS, Dataset
from stridelake.models.build import MARTS, build_models
from stridelake.operators.joins import union_all
from stridelake.session import run_concurrently
from stridelake.sources.paths import StoragePath
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLISHED_TABLES = (*(dataset.table for dataset in DATASETS), *MARTS)


def publish(warehouse: Warehouse, database: str) -> None:
    """Point `database.<table>` at each table's current version, then clean up replaced versions.

    Each view references one fully written folder, so readers see either the old or new version.
    The views persist as long as the session's catalog does.
    """
    spark = warehouse.spark
    location = StoragePath(spark, f"{warehouse.root}/_catalog").absolute()
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{escaped}'"
    )
    for name in PUBLISHED_TABLES:
        view = f"{_quote_identifier(database)}.{name}"
        if warehouse[name].exists():
            folder = _quote_identifier(warehouse[name].single_folder())
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{folder}"
            )
        else:
            spark.sql(f"DROP VIEW IF EXISTS {view}")
    if unused := warehouse.free_replaced(*PUBLISHED_TABLES):
        log.warning(
            "Earlier runs left %d folders; the command 'unused' lists them", len(unused)
        )


def rebuild_and_publish(
    landing_dfs: Mapping[Dataset, DataFrame], warehouse: Warehouse, database: str
) -> None:
    """Overwrite the landing tables with `landing_dfs`, rebuild all marts and publish both."""
    tables = [(warehouse[dataset.table], df) for dataset, df in landing_dfs.items()]
    run_concurrently(
        warehouse.spark, *(partial(table.replace, df) for table, df in tables)
    )
    build_models(warehouse)
    publish(warehouse, database)


def describe_published(
    spark: SparkSession, warehouse: Warehouse, database: str
) -> DataFrame:
    """Return each table's row count and step sum as visible to `spark`, and its total stored rows.

    Each view covers one entire folder, so a single scan counts its rows as both visible and stored.
    """

    def describe_table(name: str) -> DataFrame:
        published = spark.table(f"{_quote_identifier(database)}.{name}")
        steps_col = min(
            {"total_steps", "totalsteps"}.intersection(published.columns),
            default="NULL",
        )
        df = published.selectExpr("true AS is_seen", f"BIGINT({steps_col}) AS steps")
        if unreferenced := _find_unreferenced_folders(
            published, warehouse[name].stored_folders()
        ):
            unpublished = spark.read.schema(published.schema).parquet(*unreferenced)
            df = df.unionByName(
                unpublished.selectExpr("false AS is_seen"), allowMissingColumns=True
            )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count_if(is_seen) AS row_count",
            "sum(steps) AS step_sum",
            "count(*) AS stored_rows",
        )

    return union_all(map(describe_table, PUBLISHED_TABLES))


def _find_unreferenced_folders(df: DataFrame, folders: list[str]) -> list[str]:
    """Return the folders with no input files of `df`, matching on unique name rather than URI."""
    input_dirs = {
        segment for file in df.inputFiles() for segment in file.split("/")[:-1]
    }
    return [folder for folder in folders if folder.rpartition("/")[2] not in input_dirs]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
