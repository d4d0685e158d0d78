"""Split documents into contiguous, size-balanced shards using a global prefix sum of their sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.texts import to_utf8_bytes
from stridelake.operators.joins import null_safe_join
from stridelake.session import checkpoint_rows

# Columns that identify a document in the manifest and define the sort order. `text_hash` guards
# against 32-bit checksum collisions when ids are null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "size", "text_crc32", "text_hash")


def plan_shards(
    docs: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a manifest with each row's `IDENTITY_COLUMNS`, `shard`, `slot` and `offset`.

    Documents are ordered by id and sized as their UTF-8 length plus one separator byte. The total
    byte range is split evenly, and each document is assigned to the shard containing its midpoint,
    so a shard deviates from its target size by at most the largest document. `slot` and `offset`
    are the document's row index and byte offset within its shard. Text is never shuffled, and no
    task has to process an entire shard.

    Null or empty text has size 1 and checksum 0. Null ids sort first, ties on id are broken by
    size, checksum and hash, and duplicate rows each get a slot. Documents are never split, so a
    very long one can leave a shard empty. Empty input returns no rows. Other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    metadata_df = _compute_sizes_and_hashes(docs, id_column, text_column).select(
        *IDENTITY_COLUMNS
    )
    prefix_sums_df = _with_prefix_sums(
        checkpoint_rows(
            metadata_df.withColumn("arrival", F.monotonically_increasing_id())
        )
    )
    doubled_midpoint = "CAST(2 * bytes_before + size AS DECIMAL(20))"
    sharded_df = prefix_sums_df.withColumn(
        "shard", F.expr(f"INT({doubled_midpoint} * {num_shards:d} DIV (2 * all_bytes))")
    )
    # One row per shard, so this is small enough to broadcast.
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row"),
        F.min("bytes_before").alias("first_byte"),
    )
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").selectExpr(
        *IDENTITY_COLUMNS,
        "shard",
        "rows_before - first_row AS slot",
        "bytes_before - first_byte AS offset",
    )


def write_shards(
    docs: DataFrame,
    manifest_df: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the manifest rows and their `text` as Parquet, with a new `shard=N` directory per shard.

    Each shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    texts_df = _compute_sizes_and_hashes(docs, id_column, text_column).dropDuplicates(
        list(IDENTITY_COLUMNS)
    )
    # One row per shard. Deriving partition ranges from it avoids a sampling pass over the texts.
    shard_sizes_df = manifest_df.groupBy("shard").agg(
        F.sum("size").alias("shard_bytes")
    )
    num_shards = (shard_sizes_df.agg(F.max("shard")).first()[0] or 0) + 1
    partitions_per_shard = -(-_get_shuffle_partitions(docs) // num_shards)
    partition_id = F.expr(
        f"shard * {partitions_per_shard} + INT(offset / shard_bytes * {partitions_per_shard})"
    )
    (
        null_safe_join(
            manifest_df.join(F.broadcast(shard_sizes_df), "shard"),
            texts_df,
            IDENTITY_COLUMNS,
        )
        .repartitionById(num_shards * partitions_per_shard, partition_id)
        .sortWithinPartitions("shard", "slot")
        .drop("shard_bytes")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_sizes_and_hashes(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    text_bytes = to_utf8_bytes(text_column)
    return docs.select(
        F.col(id_column).alias("doc_id"),
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
        F.col(text_column).alias("text"),
    )


def _with_prefix_sums(metadata_df: DataFrame) -> DataFrame:
    """Add `rows_before`, `bytes_before` and `all_bytes` using the totals of each range partition."""
    sort_columns = [*IDENTITY_COLUMNS, "arrival"]
    # Range boundaries are sampled, so checkpoint to keep the partition ids stable downstream.
    ranged_df = checkpoint_rows(
        metadata_df.repartitionByRange(*sort_columns).withColumn(
            "part", F.spark_partition_id()
        )
    )

    # One row per shuffle partition, which keeps the unpartitioned windows and the broadcast small.
    totals_df = ranged_df.groupBy("part").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("bytes")
    )
    offsets_df = totals_df.selectExpr(
        "part",
        "sum(n_rows) OVER (ORDER BY part) - n_rows AS part_row",
        "sum(bytes) OVER (ORDER BY part) - bytes AS part_byte",
        "sum(bytes) OVER () AS all_bytes",
    )
    cumulative_window = (
        Window.partitionBy("part")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Assign one range per task. Hash partitioning would give some tasks several and others none.
    repartitioned_df = ranged_df.repartitionById(
        _get_shuffle_partitions(ranged_df), "part"
    )
    return repartitioned_df.join(F.broadcast(offsets_df), "part").withColumns(
        {
            "rows_before": F.col("part_row") + F.count("*").over(cumulative_window) - 1,
            "bytes_before": F.col("part_byte")
            + F.sum("size").over(cumulative_window)
            - F.col("size"),
        }
    )
