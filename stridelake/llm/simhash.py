"""Group near-duplicate documents using SimHash fingerprints bucketed by Golay-code keys.

Exact duplicates share a fingerprint, so keys are generated only for distinct fingerprints. Those
sharing a key are compared by Hamming distance, and only a spanning forest is kept rather than all
matching pairs. Skewed keys are split into tiles that run in separate tasks and cover every pair.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.golay import GolayKeys
from stridelake.llm.texts import pack_rows_with_key, map_texts, row_key
from stridelake.operators.components import find_connected_components
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

SHINGLE_BATCH_SIZE = 2**15

# Keys with more fingerprints than this are salted into parts of roughly this size.
PART_SIZE = 2048

# Approximate number of fingerprints sampled per part to detect skewed keys.
SAMPLES_PER_PART = 32

KEY_BATCH_SIZE = 2**10
COMPARISON_BATCH_SIZE = 2**16


def simhash(text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of each full text: the bitwise majority of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a shingle is
    treated as a single shingle. Null or blank text hashes to zero, and tied bits are set to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(compute_fingerprints, text_column, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` and `component_size`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, with
    no false negatives. `component_id` is the smallest id in the document's connected component.

    Null and empty texts have fingerprint zero, so they share a component. All rows are preserved,
    including duplicates, and sharing an id does not connect two documents. `component_id` is null
    only if every id in the component is null. Empty input returns no rows. Other columns are ignored.
    """
    fingerprints_df = _fingerprint_docs(
        docs, shingle_words, id_column, text_column
    ).drop("row_key")
    labeled_df = _with_component_roots(checkpoint_rows(fingerprints_df), max_distance)
    components_df = labeled_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(labeled_df, components_df, ["root"]).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    fingerprints_df = checkpoint_rows(
        _fingerprint_docs(docs, shingle_words, id_column, text_column)
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    groups = _with_component_roots(fingerprints_df, max_distance).groupBy("root")
    canonical_keys_df = groups.agg(F.min(sort_key)["row_key"].alias("row_key"))
    keyed_df = pack_rows_with_key(docs, id_column, text_column)
    # Duplicate rows are dropped map-side before the only shuffle of the texts, which the join reuses.
    return (
        keyed_df.dropDuplicates(["row_key"])
        .join(canonical_keys_df, "row_key", "left_semi")
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return edges between distinct fingerprints that span each near-duplicate component."""
    golay = GolayKeys(max_distance)

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), KEY_BATCH_SIZE):
                fingerprints = batch[0].slice(start, KEY_BATCH_SIZE).to_numpy()
                yield pa.record_batch(
                    list(golay.keys(fingerprints)), ["key", "fingerprint"]
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, fingerprints in _rebatch_by_bucket(batches):
            edges = _spanning_forest(buckets, fingerprints, max_distance)
            yield pa.record_batch(list(edges), ["fingerprint", "other"])

    def explode_keys(df: DataFrame) -> DataFrame:
        return df.mapInArrow(generate_keys, "key bigint, fingerprint bigint")

    # Each fingerprint fans out to many keys, so the small input size must not limit parallelism.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    repartitioned_df = distinct_df.repartition(
        num_partitions, F.xxhash64("fingerprint")
    )

    # Sampling only affects load balancing. Every candidate pair is still compared.
    sample_modulus = max(part_size // SAMPLES_PER_PART, 1)
    sample_df = explode_keys(
        distinct_df.filter(
            F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
        )
    )
    num_parts = (
        F.ceil(F.count("*") * sample_modulus / part_size).cast("int").alias("parts")
    )
    skewed_keys_df = checkpoint_rows(
        sample_df.groupBy("key").agg(num_parts).filter("parts > 1")
    )

    salt = F.pmod(F.hash("fingerprint"), F.col("parts"))
    tile_key = F.xxhash64("key", F.least(salt, "partner"), F.greatest(salt, "partner"))
    return (
        lookup_join(explode_keys(repartitioned_df), skewed_keys_df, ["key"])
        .withColumn(
            "partner", F.explode_outer(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        .select(F.nvl2("parts", tile_key, "key").alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(verify_candidates, "fingerprint bigint, other bigint")
    )


def _fingerprint_docs(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    return docs.select(
        F.col(id_column).alias("doc_id"),
        row_key(id_column, text_column).alias("row_key"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )


def _with_component_roots(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's connected component."""
    parents_df = find_connected_components(
        find_spanning_edges(fingerprints_df, max_distance)
    )
    joined_df = lookup_join(
        fingerprints_df,
        parents_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    return joined_df.withColumn("root", F.coalesce("parent", "fingerprint")).drop(
        "parent"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while block := b"".join(islice(digests, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into 2 x N arrays of buckets and fingerprints, never splitting a bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= COMPARISON_BATCH_SIZE:
            complete_buckets, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete_buckets
    yield buffer


def _spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Union matches within buckets and pair each non-root fingerprint with its component's minimum."""
    _, bucket_sizes = np.unique(buckets, return_counts=True)
    bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
    fingerprints, bucket_sizes = (
        fingerprints[bucket_sizes > 1],
        bucket_sizes[bucket_sizes > 1],
    )
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    # Compare each row with the one `offset` rows ahead. Matches across buckets are valid edges too.
    for offset in range(1, bucket_sizes.max(initial=0)):
        if offset.bit_count() == 1:
            fingerprints, nodes, bucket_sizes = (
                array[bucket_sizes > offset]
                for array in (fingerprints, nodes, bucket_sizes)
            )
        differing_bits = (fingerprints[:-offset] ^ fingerprints[offset:]).view(
            np.uint64
        )
        match_indices = np.flatnonzero(np.bitwise_count(differing_bits) <= max_distance)
        _union_components(roots, nodes[match_indices], nodes[match_indices + offset])
    has_parent = roots != np.arange(len(roots))
    return unique_fingerprints[has_parent], unique_fingerprints[roots[has_parent]]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place, compressing paths to the smallest node in each set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
