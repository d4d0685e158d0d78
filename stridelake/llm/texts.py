"""Shared helpers for reading text columns consistently and passing them to Python UDFs in slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrow batches are processed in slices of about this size to bound the size of temporary arrays.
SLICE_BYTES = 2**20


def text_or_empty(column: str) -> Column:
    """Cast the column to a string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Encode the column as UTF-8, replacing null with empty bytes."""
    return text_or_empty(column).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Return a 16-byte hash of id and text that distinguishes documents with null or duplicate ids."""
    return F.unhex(
        F.md5(
            F.concat(text_or_empty(id_column), F.lit("\0"), text_or_empty(text_column))
        )
    )


def pack_rows_with_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pack each row into a `row` struct alongside its `row_key` to avoid column name collisions."""
    return docs.select(
        row_key(id_column, text_column).alias("row_key"), F.struct("*").alias("row")
    )


def slices(texts: pa.Array) -> Iterator[slice]:
    """Group non-null texts into slices of about `SLICE_BYTES` by start offset, never splitting one."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    func: Callable[[list[bytes]], pa.Array], column: str, result_type: str
) -> Column:
    """Apply `func` to batches of UTF-8 texts from `column` in an Arrow UDF, treating null as empty."""

    @F.arrow_udf(result_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slices(texts):
                yield func(texts[batch_slice].to_pylist())

    # The UDF is deterministic. The flag only stops Catalyst from duplicating the call into a filter.
    return process_slices.asNondeterministic()(to_utf8_bytes(column))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as columns, evaluating the struct once and using no temporary column name."""
    fields = {name: F.col(field_names[0])[name] for name in field_names}
    return df.withColumn(field_names[0], struct).withColumns(fields)


class WordCache(dict):
    """Memoizes `compute` for short words, clearing all entries when the cache is full."""

    CAPACITY = 500_000
    LONGEST_WORD = 48

    def __init__(self, compute: Callable[[AnyStr], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: AnyStr) -> bytes:
        result = self._compute(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.CAPACITY:
                self.clear()
            self[word] = result
        return result
