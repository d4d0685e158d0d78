"""Read and write pages as dictionary-compressed WARC files.

Each record is a separate Zstandard frame, which allows random access. Individual records compress
poorly, so they share a dictionary trained on a sample. Every file stores the dictionary in a
leading skippable frame, as specified in "Zstandard Compression for WARC Files 1.0".
"""

import io
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.llm import warc_records
from stridelake.llm.texts import SLICE_BYTES, to_utf8_bytes
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows
from stridelake.sources.folders import resolve_arrow_uri, list_files
from stridelake.sources.paths import StoragePath

ARCHIVE_SUFFIX = ".warc.zst"

INDEX_SCHEMA = "page_id bigint, file string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, record_type string, record_id string, refers_to_record string, url string, "
    "date string, stated_digest string, payload binary, file string, offset bigint"
)

COMPRESSION_LEVEL = 6

# Maximum bytes sampled from each end of a page, where site boilerplate is concentrated.
SAMPLED_BYTES_PER_END = 4096

# Dictionary training needs a minimum number of records, so smaller samples are repeated.
MIN_DICTIONARY_SAMPLES = 16


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**28,
    dictionary_bytes: int = 112_640,
    sampled_records: int = 2000,
) -> DataFrame:
    """Archive each row's `page_id`, `url` and `html` in a new folder, and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    written as a response record and the rest as revisit records. The dictionary is trained on at
    most `sampled_records` records and only affects file size. Files roll over on reaching
    `file_bytes`. The index holds each record's `page_id`, `file`, `offset` and `length`. It is
    written last, to `_index` in the folder, so it also serves as a completion marker.

    Null html becomes an empty payload, a null url becomes `about:blank`, and pages are never
    truncated. Invalid URI characters are percent-encoded. Every row produces a record. When
    choosing the original, the smallest url breaks ties on id, and duplicates of that row are all
    written as responses. A page with a null id is never chosen as the original. Empty input writes
    no archive files. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    if StoragePath(spark, folder).child_names():
        raise FileExistsError(f"The folder is not empty: {folder}")
    uri = resolve_arrow_uri(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = to_utf8_bytes("html")
    captures_df = pages_df.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    dictionary = _train_dictionary(captures_df, date, dictionary_bytes, sampled_records)
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for file_number, first_row in enumerate(rows):
            file_name = f"part-{TaskContext.get().partitionId():05d}-{file_number:05d}{ARCHIVE_SUFFIX}"
            # Write to a temporary path and rename on completion. Task retries write identical bytes.
            temp_path = f"{root}/.{uuid.uuid4().hex}.unfinished"
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                temp_path, None, buffer_size=SLICE_BYTES
            ) as file:
                index_entries = _write_archive_file(
                    file,
                    file_name,
                    chain([first_row], rows),
                    dictionary,
                    date,
                    file_bytes,
                )
            filesystem.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch(list(zip(*index_entries)), schema)

    records_df = _deduplicate_payloads(captures_df, min_revisit_bytes)
    sorted_df = records_df.sortWithinPartitions("page_id", "url", "digest")
    sorted_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/_index/records"
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/_index/records")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc.zst` files in a folder into one row per record, skipping `warcinfo` records.

    Files are streamed, so they can be any size. Revisit records have no payload; see
    `resolve_revisits`. A corrupt file fails the read with an error that names the file. A folder
    with no archives returns no rows.
    """
    uri = resolve_arrow_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for file_name in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with filesystem.open_input_file(f"{root}/{file_name}") as file:
                yield from _to_record_batches(
                    file_name, warc_records.iter_frames(_buffered(file)), schema
                )

    files_df = list_files(spark, folder).where(F.col("path").endswith(ARCHIVE_SUFFIX))
    return files_df.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def read_indexed_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the records listed in `index_df` by offset, without scanning the rest of their files."""
    uri = resolve_arrow_uri(index_df.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with filesystem.open_input_file(f"{root}/{file_name}") as file:
                decompress = warc_records.open_archive(file).decompress
                byte_ranges = map(itemgetter("offset", "length"), file_entries)
                frames = (
                    (offset, decompress(file.read_at(length, offset)))
                    for offset, length in byte_ranges
                )
                yield from _to_record_batches(file_name, frames, schema)

    entries_df = index_df.select("file", "offset", "length").repartition("file")
    return entries_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its response, adding the response's page id as `refers_to`.

    These columns are null if the referenced response is missing from `records_df`. The input is
    scanned more than once, so persist it first if it is expensive to compute.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses_df = records_df.where(~is_revisit)
    revisits_df = records_df.where(is_revisit)
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to_record"),
        F.struct("page_id", *columns).alias("refers_to"),
    ).dropDuplicates(["refers_to_record"])
    original = F.col("refers_to")
    resolved_df = lookup_join(
        revisits_df.drop("refers_to"), originals_df, ["refers_to_record"]
    ).withColumns(
        {**{name: original[name] for name in columns}, "refers_to": original["page_id"]}
    )
    return resolved_df.unionByName(
        responses_df.drop("refers_to"), allowMissingColumns=True
    )


def _deduplicate_payloads(captures_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Set duplicate payloads to null and add an `original` reference to the page they duplicate.

    Only duplicated digests are joined, which avoids shuffling the pages when duplicates are few.
    """
    page_key = F.struct("page_id", "url")
    duplicate_digests_df = checkpoint_rows(
        captures_df.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.when(F.isnotnull("page_id"), page_key)).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    return (
        lookup_join(captures_df, duplicate_digests_df, ["digest"])
        .withColumn(
            "original", F.when(F.col("original") != page_key, F.col("original"))
        )
        .withColumn("payload", F.when(F.isnull("original"), F.col("payload")))
    )


def _train_dictionary(
    captures_df: DataFrame, date: str, dictionary_bytes: int, sampled_records: int
) -> bytes:
    sample_key = F.pmod(
        F.xxhash64("page_id", "url"), F.lit(max(captures_df.count(), 1))
    )
    bytes_per_end = SAMPLED_BYTES_PER_END
    head_and_tail = F.concat(
        F.substring("payload", 1, bytes_per_end),
        F.substring("payload", -bytes_per_end, bytes_per_end),
    )
    excerpt = F.when(
        F.col("payload_bytes") > 2 * bytes_per_end, head_and_tail
    ).otherwise(F.col("payload"))
    sample_df = captures_df.where(sample_key < sampled_records).withColumn(
        "payload", excerpt
    )
    rows = (
        sample_df.orderBy(sample_key, "digest", "page_id", "url")
        .limit(sampled_records)
        .collect()
    )
    records = [
        warc_records.build_page_record({**row.asDict(), "original": None}, date)
        for row in rows
    ]
    records.append(warc_records.build_warcinfo_record(ARCHIVE_SUFFIX, date))
    records *= -(-MIN_DICTIONARY_SAMPLES // len(records))
    return zstandard.train_dictionary(
        dictionary_bytes, records, k=256, d=8, split_point=1.0
    ).as_bytes()


def _write_archive_file(
    file: pa.NativeFile,
    file_name: str,
    pages: Iterable[dict],
    dictionary: bytes,
    date: str,
    target_bytes: int,
) -> list[tuple]:
    """Write pages until the file reaches `target_bytes` or input ends, and return their index entries."""
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    offset = file.write(warc_records.build_dictionary_frame(dictionary))
    offset += file.write(
        compressor.compress(warc_records.build_warcinfo_record(file_name, date))
    )
    index_entries = []
    for page in pages:
        length = file.write(
            compressor.compress(warc_records.build_page_record(page, date))
        )
        index_entries.append((page["page_id"], file_name, offset, length))
        offset += length
        if offset >= target_bytes:
            break
    return index_entries


def _buffered(file: pa.NativeFile) -> io.BufferedReader:
    return io.BufferedReader(file, 4 * SLICE_BYTES)


def _to_record_batches(
    file_name: str, frames: Iterable[tuple[int, bytes]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    try:
        for offset, record in frames:
            headers, payload = warc_records.parse_record(record)
            if headers.get("warc-type") != "warcinfo":
                rows.append(
                    _record_to_row(headers, payload)
                    | {"file": file_name, "offset": offset}
                )
                batch_bytes += len(record)
            if batch_bytes >= 4 * SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
    except (zstandard.ZstdError, warc_records.ArchiveError) as error:
        raise warc_records.ArchiveError(f"{file_name} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(headers: dict[str, str], payload: bytes) -> dict:
    page_id = headers.get(warc_records.PAGE_ID_FIELD.lower())
    return {
        "page_id": None if page_id is None else int(page_id),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "stated_digest": headers.get("warc-payload-digest"),
        "payload": None if headers.get("warc-type") == "revisit" else payload,
    }
