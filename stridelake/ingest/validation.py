"""Ingest validation: cast drop file rows, then accept them or quarantine them with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import ACTIVITY, MAX_DAILY_STEPS, SLEEP, Dataset
from stridelake.ingest.drops import select_candidates
from stridelake.ingest.landing import staged_rows
from stridelake.session import checkpoint_rows, run_concurrently
from stridelake.sources.warehouse import Warehouse

OUT_OF_RANGE = {
    ACTIVITY: f"total_steps NOT BETWEEN 0 AND {MAX_DAILY_STEPS}",
    SLEEP: "total_time_in_bed > 0 AND total_minutes_asleep NOT BETWEEN 0 AND total_time_in_bed",
}


def validate_rows(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Return typed rows from the dataset's candidate files, with a `reject_reason` if invalid.

    Missing measures are allowed, but unparseable ones cause the row to be rejected. Rejected rows
    keep their `original_text`.
    """
    presence_flags = (
        F.expr(f"{measure.landed} IS NOT NULL AS has_{measure.name}")
        for measure in dataset.measures
    )
    candidates = select_candidates(files, dataset).select("file_name", "body")
    rows = staged_rows(candidates, dataset, "file_name", "line", *presence_flags)
    parse_failed = " OR ".join(
        f"(has_{name} AND {name} IS NULL)" for name in dataset.measure_names
    )
    reject_reason = F.expr(f"""
        CASE WHEN user_id IS NULL THEN 'bad_user'
             WHEN {dataset.date.name} IS NULL THEN 'bad_date'
             WHEN {parse_failed} THEN 'bad_number'
             WHEN {OUT_OF_RANGE[dataset]} THEN 'out_of_range'
        END""")
    return rows.withColumn("reject_reason", reject_reason).selectExpr(
        "file_name",
        *(field.name for field in dataset.fields),
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, line) AS original_text",
    )


def validate(files: DataFrame, warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Overwrite `accepted_<table>` and `quarantined_<table>`, and return their union."""
    validated_rows = checkpoint_rows(validate_rows(files, dataset))
    valid_rows = validated_rows.filter("reject_reason IS NULL").drop(
        "reject_reason", "original_text"
    )
    invalid_rows = validated_rows.filter("reject_reason IS NOT NULL")
    accepted, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse[f"accepted_{dataset.table}"].replace(valid_rows),
        lambda: warehouse[f"quarantined_{dataset.table}"].replace(invalid_rows),
    )
    return accepted.unionByName(
        quarantined.drop("original_text"), allowMissingColumns=True
    )
