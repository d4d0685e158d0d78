"""Erase user data from the lake's CSV objects and all downstream tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import ACTIVITY, DATASETS
from stridelake.functions.file_names import byte_size, checksum, is_csv_under
from stridelake.functions.parsing import pushdown_barrier, parse_count
from stridelake.ingest.lake_load import reload_landing
from stridelake.models.build import MARTS, build_models
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows
from stridelake.sources import csv_text
from stridelake.sources.lake import LISTING_COLUMNS, Lake
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_COLUMNS = (
    "object_key",
    "state",
    "rows_removed",
    "rows_kept",
    "body_sha256",
    "byte_size",
)


def erase_users(users: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Erase each `user_id` from the lake, rebuild landing tables and marts, and return the report.

    Superseded table versions written by this run are deleted. Versions from earlier runs still
    contain the users' rows, so they are logged for removal.
    """
    report = warehouse["erasure_report"].replace(erase_from_lake(users, lake))
    if unchecked_count := report.filter("state = 'unchecked'").count():
        log.warning(
            "%d objects have no column Id to check; erasure_report lists them",
            unchecked_count,
        )
    reload_landing(lake, warehouse)
    build_models(warehouse, allow_missing=True)
    for folder in warehouse.free_replaced(
        *(dataset.table for dataset in DATASETS), *MARTS
    ):
        log.warning(
            "The erasure is complete only once this old version is removed: %s", folder
        )
    return report


def erase_from_lake(users: DataFrame, lake: Lake) -> DataFrame:
    """Remove the users' lines from every CSV object, preserving all other bytes.

    Returns one row per object with a `state` of 'rewritten', 'clean', or 'unchecked' if it has rows
    but no user ID column. Only objects with matching lines are reread and rewritten.
    """
    csvs = lake.objects().filter(is_csv_under(""))
    scanned = checkpoint_rows(
        _find_lines_to_erase(csvs, checkpoint_rows(users.select("user_id").distinct()))
    )
    affected = scanned.filter("state = 'rewritten'")

    object_lines = lake.only(affected).select(
        "object_key", pushdown_barrier(F.split("body", r"(?<=\n)")).alias("lines")
    )
    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), erased), at -> lines[at])"
    )
    rewritten = object_lines.join(affected, "object_key").selectExpr(
        "object_key",
        "object_key AS source_filename",
        f"array_join({retained_lines}, '') AS body",
    )
    lake.store(rewritten)
    updated = lake.read_back(affected.drop("erased")).withColumn(
        "body_sha256", checksum()
    )
    return updated.select(*REPORT_COLUMNS).unionByName(
        scanned.filter("state != 'rewritten'").select(*REPORT_COLUMNS)
    )


def _find_lines_to_erase(csvs: DataFrame, users: DataFrame) -> DataFrame:
    """Return each object's current metadata, with zero-based line numbers to remove in `erased`."""
    with_metadata = csv_text.with_header(csvs).select(
        *LISTING_COLUMNS,
        checksum().alias("body_sha256"),
        byte_size().alias("byte_size"),
        csv_text.header_index(f"'{ACTIVITY.user.header}'").alias("id_at"),
        F.expr(r"regexp_count(body, '\n') - regexp_count(data, '\n') AS first_line"),
        F.split("data", "\n").alias("lines"),
    )
    lines = (
        with_metadata.select("*", F.posexplode("lines").alias("at", "line"))
        .withColumn("fields", csv_text.split_fields("line"))
        .withColumn("id", csv_text.field_at("id_at"))
        .withColumn("user_id", parse_count("id", ACTIVITY.user.type))
        .withColumn("is_row", F.expr("trim(line) != ''"))
    )
    flagged_lines = lookup_join(
        lines, users.withColumn("is_erased", F.lit(True)), ["user_id"]
    )
    object_stats = flagged_lines.groupBy(
        *LISTING_COLUMNS, "body_sha256", "byte_size", "id_at"
    ).agg(
        F.expr("collect_list(IF(is_erased, first_line + at, NULL)) AS erased"),
        F.expr("count(is_erased) AS rows_removed"),
        F.expr("count_if(is_row) - count(is_erased) AS rows_kept"),
    )
    state = F.expr("""
        CASE WHEN rows_removed > 0 THEN 'rewritten'
             WHEN rows_kept > 0 AND id_at < 0 THEN 'unchecked'
             ELSE 'clean'
        END""")
    return object_stats.withColumn("state", state)
