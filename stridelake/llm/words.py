"""Vectorized 64-bit hashing of words and word n-grams, and a Bloom filter for those hashes."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR, JOINING, ALONE = range(3)

# Letters, digits and marks form words. In scripts without spaces, each character is a word.
CHARACTER_CLASSES = {
    JOINING: r"[\p{L}\p{N}\p{M}]+",
    ALONE: r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]+",
}

# Fibonacci hashing constant (2^64 / golden ratio): odd, with well-distributed bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class WordHashes(NamedTuple):
    """Word hashes for a batch of texts. Text i maps to `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def ngrams(self, word_offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every n-gram that does not cross a text boundary.

        `word_offsets` are relative to the n-gram's first word. The hash depends only on the words.
        """
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        starts = np.flatnonzero(
            np.arange(len(text_ends)) + word_offsets[-1] < text_ends
        )
        combined = np.zeros(max(len(text_ends) - word_offsets[-1], 0), np.uint64)
        for offset in word_offsets:
            combined = _mix_bits(
                combined + self.hashes[offset : offset + len(combined)].view(np.uint64)
            )
        return starts, combined[starts].view(np.int64)


class WordTokenizer:
    """Splits texts into words, ignoring case, punctuation and whitespace."""

    def __init__(self):
        all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
        self._classes = np.full(len(all_chars), SEPARATOR, np.uint8)
        for char_class, pattern in CHARACTER_CLASSES.items():
            for match in regex.finditer(pattern, all_chars):
                self._classes[match.start() : match.end()] = char_class

    def read(self, texts: list[bytes]) -> WordHashes:
        casefolded = [text.decode(errors="replace").casefold() for text in texts]
        code_points = _code_points(" ".join(casefolded))
        starts, ends = self._bounds(code_points)
        # Compute polynomial prefix hashes once, then derive each word's hash by subtraction.
        size = len(code_points)
        powers = np.cumprod(np.full(size + 1, HASH_MULTIPLIER, np.uint64))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(powers[:size] * code_points, out=prefix_sums[1:])
        scaled_hashes = (prefix_sums[ends] - prefix_sums[starts]) * powers[
            size - starts
        ]
        hashes = _mix_bits(
            scaled_hashes * np.uint64(pow(HASH_MULTIPLIER, -size, 2**64))
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in casefolded)])
        return WordHashes(hashes.view(np.int64), np.searchsorted(starts, text_starts))

    def bounds(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word, in code points."""
        return self._bounds(_code_points(text.decode(errors="replace")))

    def _bounds(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        classes = self._classes.take(code_points)
        in_word = classes != SEPARATOR
        is_joining = classes == JOINING
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = ~(is_joining[:-1] & is_joining[1:])
        return (
            np.flatnonzero(in_word & is_boundary[:-1]),
            np.flatnonzero(in_word & is_boundary[1:]) + 1,
        )


class BloomFilter:
    """A Bloom filter built from a column of hashes, capped at 32 MB regardless of cardinality.

    The false positive rate rises beyond four million hashes, but there are no false negatives.
    """

    PROBES = 8
    BITS_PER_HASH = 64
    MAX_BITS = 2**28

    def __init__(self, df: DataFrame, column: str):
        hashes = df.select(F.col(column).alias("value"))
        distinct_count = hashes.agg(F.approx_count_distinct("value")).first()[0]
        num_bits = min(self.BITS_PER_HASH << distinct_count.bit_length(), self.MAX_BITS)
        bit_index_sql = f"((value & 4294967295) + probe * (shiftright(value, 32) | 1)) & {num_bits - 1}"
        cells = (
            hashes.withColumn("probe", F.explode(F.lit(list(range(self.PROBES)))))
            .selectExpr(f"{bit_index_sql} AS bit")
            .groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, INT(bit & 63))) AS bits"))
            .toArrow()
        )
        self._cells = np.zeros(num_bits // 64, np.int64)
        self._cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        index_mask = 64 * len(self._cells) - 1
        for probe in range(self.PROBES):
            bit_indices = (
                (hashes & 0xFFFFFFFF) + probe * (hashes >> 32 | 1)
            ) & index_mask
            matches = np.flatnonzero(
                self._cells[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            indices = indices[matches]
            hashes = hashes[matches]
        return indices


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * np.uint64(HASH_MULTIPLIER)
    return values ^ values >> 29
