"""Running totals over a global sort order, without shuffling all rows into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.session import checkpoint_rows


def with_running_total(
    df: DataFrame, output_col: str, amount: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the inclusive cumulative sum of `amount` as `output_col`. `order_by` must have no ties.

    Rows are range-partitioned, summed within each partition and offset by the total of preceding
    partitions. Range boundaries are sampled, so the partitioning is checkpointed to keep it stable.
    """
    partitioned = checkpoint_rows(
        df.withColumn("_amount", amount)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    # One row per shuffle partition keeps both the unpartitioned window and the broadcast small.
    partition_totals = partitioned.groupBy("_range").agg(
        F.sum("_amount").alias("_amount")
    )
    preceding_total = F.sum("_amount").over(Window.orderBy("_range")) - F.col("_amount")
    offsets = partition_totals.select("_range", preceding_total.alias("_offset"))

    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumn(
            output_col, F.col("_offset") + F.sum("_amount").over(partition_window)
        )
        .drop("_range", "_amount", "_offset")
    )
