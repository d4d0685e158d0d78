"""Ready-to-run jobs over a snapshot directory, each a function of `(spark, data_dir)`.

A job reads the snapshot's tables and returns a DataFrame. It writes only to its own warehouse or
lake, so the snapshot is never modified. Each run gets a fresh warehouse and lake unless
`spark.stridelake.stateDir` sets a persistent directory for them. In that case, a rerun skips
completed work, overwrites its tables or resumes its stream.

Most jobs are tested against a reference SQL query in `sql/`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stridelake.jobs import checks, drops, lake, marts, runs, streams, users

Job = Callable[[SparkSession, str], DataFrame]
