"""Track which landing table loads have not yet been applied to a target table.

A load is the set of rows sharing a `landed_at`. Each target has a load log, `<table>_loads`, which
assigns each load to a numbered batch before that batch is applied. Batches are immutable, so a
failed run is recovered by replaying its batch under the same name.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import null_safe_join, semi_join, anti_join
from stridelake.session import checkpoint_rows
from stridelake.sources.warehouse import Warehouse


class ChangedLoadError(RuntimeError):
    """Raised when a load's row count differs from the recorded count. Requires a rebuild."""


def iter_pending_batches(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    cutoff: datetime | None = None,
    per: Sequence[str] = (),
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the rows and name of each batch of loads in `df` not yet applied to `table`.

    Any unfinished batch from a previous run comes first, then one batch of all new loads, limited
    to those landed before `cutoff` if given. `table` is the last table written when applying a
    batch; if it does not exist, a batch is yielded even if empty. `per` columns identify sources.
    """
    load_keys = ["landed_at", *per]
    load_log = warehouse[f"{table}_loads"]

    def build_batch(loads: DataFrame, batch_id: int) -> tuple[DataFrame, str]:
        earliest = loads.agg(F.min(F.unix_micros("landed_at"))).first()[0]
        # A literal bound enables predicate pushdown, so the scan skips files from earlier loads.
        recent = df.filter(
            F.col("landed_at") >= F.timestamp_micros(F.lit(earliest).cast("long"))
        )
        return semi_join(recent, loads, load_keys), f"landed_{batch_id}"

    load_counts = checkpoint_rows(
        df.groupBy(*load_keys).agg(F.count("*").alias("row_count"))
    )
    pending = (
        load_counts
        if cutoff is None
        else load_counts.filter(F.col("landed_at") < cutoff)
    )
    last_id = 0
    if load_log.exists():
        recorded = load_log.read()
        last_id = recorded.agg(F.max("batch")).first()[0]
        unfinished_id = 0 if warehouse[table].has_load(f"landed_{last_id}") else last_id
        joined = null_safe_join(
            recorded,
            load_counts.withColumnRenamed("row_count", "now"),
            load_keys,
            "left",
        )
        changed_count = joined.filter(
            f"now != row_count OR (now IS NULL AND batch = {unfinished_id})"
        ).count()
        if changed_count:
            raise ChangedLoadError(
                f"{changed_count} loads have changed since {table} recorded them"
            )
        if unfinished_id:
            yield build_batch(recorded.filter(F.col("batch") == last_id), last_id)
        pending = anti_join(pending, recorded, load_keys)

    if not pending.isEmpty():
        yield build_batch(
            load_log.add(pending.withColumn("batch", F.lit(last_id + 1))), last_id + 1
        )
    elif not warehouse[table].exists():
        yield build_batch(pending, 0)
