"""Consistency audits across the lake, the manifests and the drop folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import DATASETS, Dataset
from stridelake.functions import file_names
from stridelake.functions.file_names import LAKE_PREFIX
from stridelake.ingest.drops import select_candidates, resolve_lake_keys
from stridelake.ingest.lake_load import BULK_PREFIX
from stridelake.ingest.landing import staged_rows
from stridelake.operators.components import find_connected_components
from stridelake.operators.joins import lookup_join, union_all
from stridelake.session import checkpoint_rows


def list_by_base_name(objects: DataFrame, prefix: str = LAKE_PREFIX) -> DataFrame:
    """List each CSV base name in the lake with the object that `fetch` returns for it."""
    object_info = F.struct(
        "object_key",
        file_names.checksum().alias("checksum"),
        file_names.byte_size().alias("byte_size"),
    )
    return (
        objects.filter(file_names.is_csv_under(f"{prefix}/"))
        .select(file_names.base_name().alias("base_name"), object_info.alias("fetched"))
        .groupBy("base_name")
        .agg(F.count("*").alias("object_count"), F.min("fetched").alias("fetched"))
        .select("base_name", "object_count", "fetched.*")
    )


def fetch(objects: DataFrame, name: str, prefix: str = LAKE_PREFIX) -> DataFrame:
    """Return the CSV with the given base name, if any, breaking ties by smallest object key."""
    matches = objects.filter(
        file_names.is_csv_under(f"{prefix}/") & (file_names.base_name() == name)
    )
    min_key = matches.select(F.min("object_key").alias("object_key"))
    return matches.join(min_key, "object_key", "left_semi").select("object_key", "body")


def reconcile(
    objects: DataFrame, manifest: DataFrame, files: DataFrame, prefix: str = LAKE_PREFIX
) -> DataFrame:
    """Reconcile the manifest with stored content, returning a `state` per manifest or lake CSV key.

    Uploads rely on the manifest, so they cannot detect objects that were later lost or corrupted.
    """
    is_activity_csv, is_sleep_csv = (
        file_names.is_csv_under(file_names.dataset_prefix(dataset, prefix))
        for dataset in DATASETS
    )
    object_metadata = objects.select(
        "object_key",
        file_names.checksum().alias("body_sha256"),
        file_names.byte_size().alias("body_size"),
        "sha256_meta",
    )
    joined = object_metadata.join(manifest, "object_key", "full").filter(
        F.isnotnull("source_filename") | is_activity_csv | is_sleep_csv
    )
    source_files = files.selectExpr("file_name AS source_filename", "true AS present")
    manifest_hash = file_names.lower_hex("checksum")
    metadata_hash = file_names.lower_hex("sha256_meta")
    return lookup_join(joined, source_files, ["source_filename"]).select(
        "object_key",
        F.when(F.isnull("body_sha256"), "missing_object")
        .when(F.isnull("source_filename"), "untracked")
        .when(manifest_hash != F.col("body_sha256"), "content_differs")
        .when(~metadata_hash.eqNullSafe(F.col("body_sha256")), "metadata_differs")
        .when(F.expr("byte_size != body_size"), "size_differs")
        .otherwise("ok")
        .alias("state"),
        "body_sha256",
        "source_filename",
        F.isnotnull("present").alias("source_in_drop"),
    )


def diff_rows(
    files: DataFrame, objects: DataFrame, prefix: str = LAKE_PREFIX
) -> DataFrame:
    """Return the user-days added, removed or revised in each file relative to its lake object.

    Rows are compared after staging, so formatting and row order are ignored. Files whose checksum
    matches their lake object are skipped.
    """
    lake_checksums = objects.select(
        "object_key", file_names.checksum().alias("stored_checksum")
    )
    changed = checkpoint_rows(
        lookup_join(
            resolve_lake_keys(files, prefix), lake_checksums, ["object_key"], "inner"
        )
        .filter("checksum != stored_checksum")
        .select("file_name", "table_name", "object_key")
    )
    columns = ("file_name", "table_name", "body")
    old = changed.join(objects, "object_key").selectExpr(*columns, "false AS is_new")
    new = changed.join(files, "file_name").selectExpr(*columns, "true AS is_new")
    versions = old.unionByName(new)
    return union_all(_diff_user_days(versions, dataset) for dataset in DATASETS)


def _diff_user_days(versions: DataFrame, dataset: Dataset) -> DataFrame:
    rows = staged_rows(
        versions.filter(f"table_name = '{dataset.table}'"),
        dataset,
        "file_name",
        "is_new",
    ).withColumnRenamed(dataset.date.name, "record_date")
    group_keys = ("file_name", "user_id", "record_date")
    value_counts = rows.groupBy(*group_keys, *dataset.measure_names).agg(
        F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new")
    )
    daily_counts = value_counts.groupBy(*group_keys).agg(
        F.expr("sum(old) AS old_rows"),
        F.expr("sum(new) AS new_rows"),
        F.expr("bool_or(old != new) AS differs"),
    )
    return daily_counts.filter("differs").selectExpr(
        *group_keys,
        "old_rows",
        "new_rows",
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'revised' END"
        " AS change",
    )


def count_overlaps(files: DataFrame) -> DataFrame:
    """Count the total, shared and first-seen user-days in each candidate file.

    Overlapping exports are double-counted in daily totals, and checksums cannot detect them. A file
    that introduces no new user-day is `redundant`. Files are compared with the earliest file for
    each user-day to avoid pairwise comparisons. Rows with a null user or date are excluded.
    """
    user_day_keys = ["table_name", "user_id", "record_date"]
    passthrough_cols = ("table_name", "file_name", "modified_at")
    rows = union_all(
        staged_rows(
            select_candidates(files, dataset), dataset, *passthrough_cols
        ).select(
            *passthrough_cols, "user_id", F.col(dataset.date.name).alias("record_date")
        )
        for dataset in DATASETS
    )
    file_user_days = checkpoint_rows(rows.dropna(subset=user_day_keys).distinct())
    user_day_stats = file_user_days.groupBy(*user_day_keys).agg(
        F.expr("count(*) AS files"),
        F.expr("min(struct(modified_at, file_name)).file_name AS first_file"),
    )
    with_overlaps = lookup_join(
        file_user_days, user_day_stats.filter("files > 1"), user_day_keys
    )
    file_stats = with_overlaps.groupBy("file_name", "table_name").agg(
        F.expr("count(*) AS user_days"),
        F.expr("count(files) AS shared_user_days"),
        F.expr("count(*) - count_if(first_file != file_name) AS first_user_days"),
    )
    return file_stats.withColumn("redundant", F.expr("first_user_days = 0"))


def lineage_groups(files: DataFrame, *manifests: DataFrame) -> DataFrame:
    """Group file names that refer to the same export across renames and edits.

    Names are connected if they ever shared a checksum. Each gets an edge only to the smallest
    name with that checksum, so duplicates form a star graph instead of an edge for every pair.
    """
    drop_entries = files.select(
        "file_name",
        file_names.checksum().alias("checksum"),
        F.expr("true AS in_drop_folder"),
    )
    manifest_entries = [
        manifest.select(
            F.expr("source_filename AS file_name"),
            F.lower("checksum").alias("checksum"),
            F.expr("false AS in_drop_folder"),
        )
        for manifest in manifests
    ]
    entries = checkpoint_rows(
        union_all([drop_entries, *manifest_entries]).filter(
            ~F.startswith("file_name", F.lit(BULK_PREFIX))
        )
    )
    canonical_names = entries.groupBy("checksum").agg(
        F.min("file_name").alias("first_name")
    )
    edges = lookup_join(entries, canonical_names, ["checksum"]).select(
        "file_name", "first_name"
    )
    components = find_connected_components(edges).toDF("file_name", "group_name")

    names = entries.groupBy("file_name").agg(
        F.bool_or("in_drop_folder").alias("in_drop_folder")
    )
    grouped = names.join(components, "file_name", "left").withColumn(
        "group_name", F.coalesce("group_name", "file_name")
    )
    group_sizes = components.groupBy("group_name").agg(
        F.expr("count(*) + 1 AS members")
    )
    return lookup_join(grouped, group_sizes, ["group_name"]).selectExpr(
        "file_name",
        "group_name",
        "coalesce(members, 1) AS group_size",
        "in_drop_folder",
    )
