"""Parquet tables with atomic overwrite, append and upsert.

Plain Parquet has no MERGE, and its overwrite deletes the old rows before the new ones exist. So
every write goes to a new folder and becomes visible only once a numbered commit file under
`_commits` lists it. The latest commit describes the whole table. A failed job leaves the table
unchanged, and DataFrames already read stay valid until `free_replaced` is called. Concurrent
writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridelake.operators.joins import union_all, anti_join
from stridelake.session import create_dataframe
from stridelake.sources.paths import (
    StoragePath,
    allocate_owned_folder,
    remove_owned_folder,
)

# A write compacts the newest parts to stay within these limits. Each part with upserts or deletes
# adds a join to every read; an append-only part only adds a folder to scan.
MAX_MERGED_PARTS = 4
MAX_APPENDED_PARTS = 32

# A row group is the smallest unit a task can read, so keep it well below the input split size.
WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}


class MissingTableError(LookupError):
    """The table was never written, or it was dropped."""


class Part(NamedTuple):
    """A data folder. `retires` names the columns of its equality delete keys in `_retired`."""

    folder: str
    load: str | None = None
    retires: Sequence[str] = ()


class TableCommit(NamedTuple):
    """Table state after a write: its parts, oldest first, and whether it includes inherited rows."""

    number: int = 0
    load: str | None = None
    parts: Sequence[Part] = ()
    inherits: bool = True
    schema: dict | None = None
    partition_by: Sequence[str] = ()


class Table:
    """A versioned table at `path`. If `key` is set, added rows are upserted on that key.

    `inherited` holds read-only base rows, which the table includes until its first overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        inherited: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._declared = schema
        self._inherited = inherited
        self._known = TableCommit()

    def exists(self) -> bool:
        commit = self._current()
        return commit.schema is not None or (
            commit.inherits and self._inherited is not None
        )

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._current().number

    def last_load(self) -> str | None:
        """Return the load ID of the latest commit, if any. Compaction preserves it."""
        return self._current().load

    def has_load(self, load: str) -> bool:
        """Return whether a write with this load ID was ever committed."""
        return self.last_load() == load or self._at(f"_commits/load-{load}").exists()

    def read(self) -> DataFrame:
        """Read the current version. A table with a declared schema is empty until first written."""
        commit = self._current()
        df = self._merged(
            commit, commit.parts, self._inherited if commit.inherits else None
        )
        return self._no_rows(commit) if df is None else df

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        audit: Callable[[DataFrame], None] | None = None,
        load: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows.

        `audit` runs on the written rows before the commit; if it raises, the table is unchanged.
        """
        parts = self._write(df, partition_by)
        commit = self._next(
            load, parts=parts, inherits=False, partition_by=partition_by
        )
        commit = commit._replace(schema=df.schema.jsonValue())
        written_df = self._scan(commit, parts)
        if audit:
            audit(written_df)
        self._publish(commit)
        return written_df

    def add(
        self, df: DataFrame, load: str | None = None, retiring: DataFrame | None = None
    ) -> DataFrame:
        """Append `df`, or upsert it if the table has a key, and return the written rows.

        Only these rows are written, and they must not contain duplicate keys. Existing rows that
        match a row of `retiring` on all its columns are deleted. Reusing a `load` ID replaces that
        load, or is a no-op if it has since been compacted, so a retry never duplicates data.
        """
        current = self._current()
        other_parts = [part for part in current.parts if not load or part.load != load]
        if load and len(other_parts) == len(current.parts) and self.has_load(load):
            return df
        new_part = self._write_part(current, df, retiring)._replace(load=load)
        needs_merge = self.key or any(part.retires for part in (*other_parts, new_part))
        max_parts = MAX_MERGED_PARTS if needs_merge else MAX_APPENDED_PARTS
        parts = [*self._folded(current, other_parts, max_parts), new_part]
        commit = self._next(load, parts=parts, schema=df.schema.jsonValue())
        self._publish(commit)
        return self._scan(commit, [new_part])

    def drop(self) -> None:
        self._publish(TableCommit(self.version() + 1, inherits=False))

    def compact(self) -> DataFrame:
        """Rewrite the table as one part with the same partitioning, to avoid merging on read."""
        return self.replace(
            self.read(), self._current().partition_by, load=self.last_load()
        )

    def single_folder(self) -> str:
        """Return a plain Parquet folder holding the whole table, compacting first if needed."""
        commit = self._current()
        if len(commit.parts) != 1 or (commit.inherits and self._inherited is not None):
            self.compact()
        (part,) = self._current().parts
        return self._at(part.folder).absolute()

    def stored_folders(self) -> list[str]:
        """List the data folders of all versions still in storage, including the current one."""
        names = StoragePath(self.spark, self.path).child_names()
        return [f"{self.path}/{name}" for name in sorted(names) if name != "_commits"]

    def unused_folders(self) -> list[str]:
        """List the folders of superseded versions and failed writes, which new reads do not use."""
        active_folders = {
            f"{self.path}/{part.folder}" for part in self._current().parts
        }
        return [
            folder for folder in self.stored_folders() if folder not in active_folders
        ]

    def free_replaced(self) -> list[str]:
        """Delete the unused folders written by this run and return those left by earlier runs."""
        return [
            folder
            for folder in self.unused_folders()
            if not remove_owned_folder(self.spark, folder)
        ]

    def _at(self, rel_path: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{rel_path}")

    def _marker(self, version: int) -> StoragePath:
        return self._at(f"_commits/{version:08d}")

    def _current(self) -> TableCommit:
        """Find the latest commit by exponential search, which relies on contiguous versions."""
        cached_version, offset = self._known.number, 1
        while self._marker(cached_version + offset).exists():
            offset *= 2
        if offset > 1:
            versions = range(cached_version + offset // 2, cached_version + offset)
            first_missing = bisect_left(
                versions, True, 1, key=lambda n: not self._marker(n).exists()
            )
            commit = TableCommit(
                **json.loads(self._marker(versions[first_missing - 1]).read_text())
            )
            self._known = commit._replace(parts=[Part(*part) for part in commit.parts])
        return self._known

    def _next(self, load: str | None, **changes) -> TableCommit:
        current = self._current()
        return current._replace(number=current.number + 1, load=load, **changes)

    def _publish(self, commit: TableCommit) -> None:
        # Only the latest commit is read, so record its load ID before superseding it.
        previous_load = self._known.load
        if (
            previous_load
            and not (load_marker := self._at(f"_commits/load-{previous_load}")).exists()
        ):
            load_marker.write_text()
        self._marker(commit.number).write_text(json.dumps(commit._asdict()))
        self._known = commit

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> list[Part]:
        path = allocate_owned_folder(self.path, f"{self.version() + 1:08d}")
        df.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
        return [Part(path.rpartition("/")[2])]

    def _write_part(
        self, commit: TableCommit, df: DataFrame, retiring: DataFrame | None
    ) -> Part:
        (part,) = self._write(df, commit.partition_by)
        if retiring is None:
            return part
        retiring.write.parquet(f"{self.path}/{part.folder}/_retired/keys")
        return part._replace(retires=retiring.columns)

    def _folded(
        self, commit: TableCommit, parts: list[Part], max_parts: int
    ) -> list[Part]:
        """Compact the newest parts so that fewer than `max_parts` remain.

        An older part is rewritten only once the newer ones total at least half its size.
        """
        if len(parts) < max_parts:
            return parts
        sizes = [self._at(part.folder).byte_size() for part in parts]
        start = max_parts - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        delete_key_dfs = [self._retired(part) for part in parts[start:] if part.retires]
        deletes_df = union_all(delete_key_dfs).distinct() if delete_key_dfs else None
        compacted_part = self._write_part(
            commit, self._merged(commit, parts[start:]), deletes_df
        )
        return [*parts[:start], compacted_part]

    def _merged(
        self, commit: TableCommit, parts: Sequence[Part], df: DataFrame | None = None
    ) -> DataFrame | None:
        """Apply each part's deletes, upserts and appends to `df`, in order."""
        for part in parts:
            part_df = self._scan(commit, [part])
            if df is None:
                df = part_df
                continue
            if part.retires:
                df = anti_join(df, self._retired(part), part.retires)
            if self.key:
                df = anti_join(df, part_df, self.key)
            df = df.unionByName(part_df, allowMissingColumns=True)
        return df

    def _retired(self, part: Part) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{part.folder}/_retired/keys")

    def _scan(self, commit: TableCommit, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self._no_rows(commit)
        schema = StructType.fromJson(commit.schema)
        folders = (f"{self.path}/{part.folder}" for part in parts)
        df = self.spark.read.schema(schema).parquet(*folders)
        return df.select(*schema.names) if commit.partition_by else df

    def _no_rows(self, commit: TableCommit) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema).toDDL()
            if commit.schema
            else self._declared
        )
        if schema is None:
            raise MissingTableError(f"No table at {self.path}")
        return create_dataframe(self.spark, [], schema)
