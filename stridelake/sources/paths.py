"""Path helpers for the session's configured file system: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession

# Folders allocated and written by this process. No other folder is ever deleted.
_owned_folders: set[str] = set()


def allocate_owned_folder(parent: str, prefix: str) -> str:
    """Return a unique path under `parent` and register it as safe for this process to delete."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_folders.add(path)
    return path


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete `path` only if it or its direct parent came from `allocate_owned_folder`."""
    if _owned_folders.isdisjoint({path, path.rpartition("/")[0]}):
        return False
    target = StoragePath(spark, path)
    target._files.delete(target._path, True)
    _owned_folders.discard(path)
    return True


class StoragePath:
    """Hadoop FileSystem operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark's readers expect it."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def byte_size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Create a small file atomically."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.absolute())

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
