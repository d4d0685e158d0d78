"""Restore missing and corrupted lake objects, which uploads skip as the manifest lists them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.file_names import checksum, lower_hex
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows
from stridelake.sources.folders import with_bodies
from stridelake.sources.lake import Lake


def restore(files: DataFrame, lake: Lake, manifest: DataFrame) -> DataFrame:
    """Restore each faulty object from any drop file that matches its manifest checksum.

    An object is 'lost' if it is missing, and 'damaged' if its checksum matches neither the manifest
    nor its own metadata. Returns one row per faulty object, with its state after the restore.
    """
    objects = lake.objects().select(
        "object_key",
        checksum().alias("body_sha256"),
        "byte_size",
        lower_hex("sha256_meta").alias("tag"),
    )
    expected_checksums = manifest.select(
        "object_key", lower_hex("checksum").alias("checksum")
    )
    fault_type = F.expr("""
        CASE WHEN body_sha256 IS NULL THEN 'lost'
             WHEN NOT (body_sha256 <=> checksum OR body_sha256 <=> tag) THEN 'damaged'
        END""")
    statuses = expected_checksums.join(objects, "object_key", "left").withColumn(
        "fault", fault_type
    )
    sources = files.groupBy(checksum().alias("checksum")).agg(
        F.min("file_name").alias("file_name")
    )
    faults = checkpoint_rows(
        lookup_join(statuses.filter("fault IS NOT NULL"), sources, ["checksum"])
    )

    restorable = faults.filter("file_name IS NOT NULL").select(
        "object_key", "fault", "file_name"
    )
    lake.store(
        with_bodies(restorable, files).withColumnRenamed("file_name", "source_filename")
    )
    restored = lake.read_back(restorable).withColumn("body_sha256", checksum())
    columns = (
        "object_key",
        "fault",
        "file_name AS source_file",
        "file_name IS NOT NULL AS restored",
        "body_sha256",
        "byte_size",
    )
    unrestorable = faults.filter("file_name IS NULL")
    return restored.selectExpr(*columns).unionByName(unrestorable.selectExpr(*columns))
