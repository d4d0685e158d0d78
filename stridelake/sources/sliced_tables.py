"""Tables partitioned by date or name. A write reads and overwrites only affected partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.joins import anti_join
from stridelake.session import checkpoint_rows
from stridelake.sources.paths import StoragePath
from stridelake.sources.tables import Part, Table

PARTITION_COLUMN = "by"


class PartitionedTable(Table):
    """A table partitioned by `partition_col`, which must be part of `key` if one is given.

    Each commit lists all partitions, so use low-cardinality values such as dates or table names.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        key: Sequence[str] = (),
        schema: str | None = None,
    ):
        super().__init__(spark, path, key, schema)
        self._slice = F.coalesce(F.col(partition_col).cast("string"), F.lit("-"))

    def slices(self) -> list[str]:
        return [_get_partition_value(part) for part in self._current().parts]

    def slices_of(self, df: DataFrame) -> set[str]:
        return {value for (value,) in df.select(self._slice).distinct().collect()}

    def in_stored_slice(self) -> Column:
        """Return whether each row belongs to an existing partition. Never null."""
        return self._slice.isin(self.slices())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Pruned partitions are not even listed."""
        commit = self._current()
        parts = [
            part
            for part in commit.parts
            if partitions is None or _get_partition_value(part) in partitions
        ]
        return self._scan(commit, parts)

    def beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of every partition that appears in `df`."""
        return self.read(self.slices_of(df))

    def rewrite(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Overwrite the partitions that appear in `df` and return the written rows."""
        new_parts = self._write(df, ())
        parts = {
            _get_partition_value(part): part
            for part in (*self._current().parts, *new_parts)
        }
        commit = self._next(
            load, parts=list(parts.values()), schema=df.schema.jsonValue()
        )
        self._publish(commit)
        return self._scan(commit, new_parts)

    def add(self, df: DataFrame, load: str | None = None) -> DataFrame:
        """Append or upsert `df` by rewriting the affected partitions. Idempotent per `load` ID."""
        if load and self.has_load(load):
            return df
        if not self.slices():
            return self.rewrite(df, load)
        df = checkpoint_rows(df)
        if affected_partitions := self.slices_of(df):
            existing_df = self.read(affected_partitions)
            unchanged_df = (
                anti_join(existing_df, df, self.key) if self.key else existing_df
            )
            self.rewrite(unchanged_df.unionByName(df), load)
        elif load:
            self._publish(self._next(load))
        return df

    def stored_folders(self) -> list[str]:
        """List partition folders for writes still in use, and top-level folders for the rest."""
        active_folders = {
            f"{self.path}/{part.folder}".rpartition("/")[0]
            for part in self._current().parts
        }
        return [
            path
            for folder in super().stored_folders()
            for path in (
                self._slice_folders(folder) if folder in active_folders else [folder]
            )
        ]

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> list[Part]:
        if partition_by:
            raise ValueError("A sliced table has no other partitions")
        # Rebalance to write few files per partition while still splitting skewed partitions.
        rebalanced_df = df.withColumn(PARTITION_COLUMN, self._slice).hint(
            "rebalance", PARTITION_COLUMN
        )
        (new_part,) = super()._write(rebalanced_df, [PARTITION_COLUMN])
        folders = self._slice_folders(f"{self.path}/{new_part.folder}")
        return [Part(folder.removeprefix(f"{self.path}/")) for folder in folders]

    def _slice_folders(self, folder: str) -> list[str]:
        names = sorted(StoragePath(self.spark, folder).child_names())
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]


def _get_partition_value(part: Part) -> str:
    return part.folder.rpartition("=")[2]
