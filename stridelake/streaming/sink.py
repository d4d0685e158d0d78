"""The shared `foreachBatch` sink for all streaming queries, checkpointed in the warehouse.

On restart, Spark replays the unfinished batch with the same batch ID. Every handler is
idempotent, so replays are safe. No stream uses a watermark, because trackers can sync months
late and late rows must not be dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.session import short_lived_pins
from stridelake.sources.warehouse import Warehouse


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    output_tables: Sequence[str],
    batch_handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each batch and a restart-stable load ID.

    If `every` is a trigger interval such as '1 minute', the query runs until stopped. Otherwise it
    processes the available data and terminates, which suits scheduled runs. After each batch, its
    intermediate results are deleted, along with the superseded versions of `output_tables` that
    this run wrote.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_pins(warehouse.spark):
            batch_handler(batch_df, f"{name}_{batch_id}")
        warehouse.free_replaced(*output_tables)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
