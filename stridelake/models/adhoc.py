"""SQL access to a warehouse, for dashboards and ad hoc queries."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame

from stridelake.datasets import DATASETS
from stridelake.ingest.landing import OTHER_FILES, read_landed
from stridelake.models.staging import create_staging_view, read_landing_or_empty
from stridelake.sources.warehouse import Warehouse


def register_temp_views(
    warehouse: Warehouse, include: Collection[str] | None = None
) -> None:
    """Register the current snapshot of every table, and both staging views, as temp views.

    Tables named after their source files can be numerous, so `include` can limit which of those
    are registered. On a name collision, the regular table takes precedence.
    """
    for name in warehouse[OTHER_FILES].slices():
        if include is None or name in include:
            read_landed(warehouse, name).createOrReplaceTempView(f"`{name}`")
    for name in warehouse.names():
        warehouse[name].read().createOrReplaceTempView(name)
    for dataset in DATASETS:
        create_staging_view(read_landing_or_empty(warehouse, dataset), dataset)


def query(warehouse: Warehouse, sql: str, /, **parameters: object) -> DataFrame:
    """Run SQL against the warehouse, binding each `:name` marker to the matching parameter."""
    register_temp_views(warehouse, set(re.findall(r"\w+", sql.lower())))
    return warehouse.spark.sql(sql, args=parameters)
