"""The data lake: raw CSV files stored byte for byte under date-partitioned object keys."""

import hashlib
import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.datasets import SCHEMAS
from stridelake.functions.file_names import LAKE_PREFIX, byte_size
from stridelake.operators.joins import lookup_join
from stridelake.session import create_dataframe, checkpoint_rows
from stridelake.sources.folders import (
    REQUESTS_PER_TASK,
    resolve_arrow_uri,
    read_file_text,
    list_files,
    repartition_listing,
)
from stridelake.sources.paths import StoragePath

TAGS_FOLDER = "_tags"
INCOMING_FOLDER = "_incoming"

# Object metadata that is available without opening the file.
LISTING_COLUMNS = ("object_key", "last_modified", "archived")

UPLOAD_RESULT_SCHEMA = "object_key string, source_filename string, checksum string, etag string, byte_size bigint"

LOOKUP_RESULT_SCHEMA = (
    "sha256_meta string, etag string, object_size bigint, lookup_error string"
)


class Lake:
    """Objects stored as files under `root`, each with its checksum at the same key in `_tags`.

    `archive` is an optional read-only table of older objects, one per row. An archived object is
    part of the lake until a file stored under the same key supersedes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive: DataFrame | None = None,
        prefix: str = LAKE_PREFIX,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix.strip("/")
        if archive is None:
            archive = create_dataframe(spark, [], SCHEMAS["lake_objects"])
        self._archive = archive.withColumns(
            {"byte_size": byte_size(), "archived": F.lit(True)}
        )

    def objects(self) -> DataFrame:
        """Return one row per current object, with its `byte_size` and `archived` flag.

        Bodies and tags are fetched lazily, so a query on `LISTING_COLUMNS` opens no files.
        """
        if not StoragePath(self.spark, self.root).exists():
            return self._archive
        # Fan out at the date partitions: the layout is <prefix>/<dataset>/<date>.
        listing_df = list_files(
            self.spark, self.root, fan_out_depth=self.prefix.count("/") + 3
        )
        keys_df = listing_df.withColumnsRenamed(
            {"path": "object_key", "modified_at": "last_modified"}
        )
        archive_only_df = self._archive.join(
            keys_df.select("object_key"), "object_key", "left_anti"
        )
        return archive_only_df.unionByName(self._opened(keys_df))

    def only(self, selected_df: DataFrame) -> DataFrame:
        """Read the objects a join selected, given their `LISTING_COLUMNS`. Opens no other files."""
        selected_df = checkpoint_rows(selected_df.select(*LISTING_COLUMNS))
        archived_df = self._archive.join(
            selected_df.where("archived"), "object_key", "left_semi"
        )
        if not StoragePath(self.spark, self.root).exists():
            return archived_df
        return archived_df.unionByName(
            self.read_back(selected_df.where("NOT archived"))
        )

    def read_back(self, keys_df: DataFrame) -> DataFrame:
        """Add the body, size and tags of each `object_key`, which must be stored as a file."""
        return self._opened(repartition_listing(keys_df, "object_key")).withColumn(
            "byte_size", byte_size()
        )

    def ask(self, keys_df: DataFrame) -> DataFrame:
        """Look up `sha256_meta`, `etag` and `object_size` per `object_key`; null if not found.

        Only these keys are requested, and no file bodies are read. A failed request is reported in
        `lookup_error`. Use `with_sizes` to populate the size of archived objects.
        """
        keys_df = keys_df.select("object_key").distinct()
        if StoragePath(self.spark, self.root).exists():
            keys_df = repartition_listing(keys_df, "object_key").withColumn(
                "file", self._ask_files()
            )
        else:
            keys_df = keys_df.withColumn(
                "file", F.lit(None).cast(f"struct<{LOOKUP_RESULT_SCHEMA}>")
            )
        archive_expr = f"CAST(struct(sha256_meta, etag, NULL, NULL) AS struct<{LOOKUP_RESULT_SCHEMA}>) AS older"
        archived_df = self._archive.selectExpr("object_key", archive_expr)
        result_expr = "IF(file.object_size IS NULL AND file.lookup_error IS NULL, older, file) AS answer"
        result_df = lookup_join(keys_df, archived_df, ["object_key"]).selectExpr(
            "object_key", result_expr
        )
        return result_df.select("object_key", "answer.*")

    def with_sizes(self, metadata_df: DataFrame) -> DataFrame:
        """Fill in the `object_size` of archived objects, which requires reading their bodies."""
        sizes_df = self._archive.selectExpr("object_key", "byte_size AS archived_size")
        joined_df = lookup_join(metadata_df, sizes_df, ["object_key"])
        return joined_df.withColumn(
            "object_size", F.coalesce("object_size", "archived_size")
        ).drop("archived_size")

    def store(self, files_df: DataFrame) -> DataFrame:
        """Write each `body` to its `object_key` and return an upload result per `source_filename`.

        A file is moved into place only once fully written, and its tags are written afterwards.
        Failed tasks are therefore safe to retry, and tags never describe content that was not stored.
        """
        uri = resolve_arrow_uri(self.spark, self.root)

        def upload_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)

            def put_object(key: str, content: bytes) -> None:
                temp_path = f"{root}/{INCOMING_FOLDER}/{uuid.uuid4().hex}"
                target_path = f"{root}/{key}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content)
                filesystem.create_dir(target_path.rpartition("/")[0])
                filesystem.move(temp_path, target_path)

            def upload_file(record: dict) -> dict:
                key = record["object_key"]
                content = record.pop("content")
                if ".." in key.split("/"):
                    raise ValueError(f"This key would lead out of its folder: {key}")
                sha256 = hashlib.sha256(content).hexdigest()
                etag = hashlib.md5(content, usedforsecurity=False).hexdigest()
                put_object(key, content)
                put_object(
                    f"{TAGS_FOLDER}/{key}",
                    json.dumps({"sha256": sha256, "etag": etag}).encode(),
                )
                return {
                    **record,
                    "checksum": sha256,
                    "etag": etag,
                    "byte_size": len(content),
                }

            with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
                for batch in batches:
                    filesystem.create_dir(f"{root}/{INCOMING_FOLDER}")
                    yield pa.RecordBatch.from_pylist(
                        [*pool.map(upload_file, batch.to_pylist())]
                    )

        contents_df = files_df.selectExpr(
            "object_key", "source_filename", "binary(body) AS content"
        )
        return checkpoint_rows(
            contents_df.mapInArrow(upload_batches, UPLOAD_RESULT_SCHEMA)
        )

    def _ask_files(self) -> Column:
        uri = resolve_arrow_uri(self.spark, self.root)

        @F.pandas_udf(LOOKUP_RESULT_SCHEMA)
        def fetch_metadata(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            filesystem, root = fs.FileSystem.from_uri(uri)

            def read_tags(key: str) -> dict:
                try:
                    with filesystem.open_input_stream(
                        f"{root}/{TAGS_FOLDER}/{key}", None
                    ) as stream:
                        return json.loads(stream.read())
                except FileNotFoundError:
                    return {}

            def head_object(key: str) -> tuple:
                try:
                    tags = read_tags(key)
                    file_info = filesystem.get_file_info(f"{root}/{key}")
                except (OSError, ValueError) as error:
                    return None, None, None, str(error)
                if not file_info.is_file:
                    return None, None, None, None
                return tags.get("sha256"), tags.get("etag"), file_info.size, None

            with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
                for keys in batches:
                    yield pd.DataFrame(list(pool.map(head_object, keys)), dtype=object)

        return fetch_metadata("object_key")

    def _opened(self, keys_df: DataFrame) -> DataFrame:
        tags = read_file_text(
            self.spark, f"{self.root}/{TAGS_FOLDER}", "object_key", missing_ok=True
        )
        return keys_df.withColumns(
            {
                "body": read_file_text(self.spark, self.root, "object_key"),
                "sha256_meta": F.get_json_object(tags, "$.sha256"),
                "etag": F.get_json_object(tags, "$.etag"),
                "archived": F.lit(False),
            }
        )
