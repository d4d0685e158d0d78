"""Golay-code blocking keys: fingerprints within a small Hamming distance always share a key.

The binary Golay code is perfect: every 23-bit word is within three bits of exactly one of its
4,096 codewords. Decoding a word and its 23 neighbours gives either one or six indices, and

- words one bit apart share an index even if the even-weight word uses only its own index;
- words two bits apart share the index of a common neighbour.

A fingerprint is split into three segments, and a few bit errors can only be distributed across
them in a few ways. Each distribution is covered by a table whose keys concatenate the parts that
still match: the raw bits of an error-free segment, and a codeword index of a segment with at most
two errors. For four errors this gives about 185 keys of at least 33 bits, so random collisions put
only a few hundred fingerprints in a bucket, even among tens of billions.
"""

from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS = 23, 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101

# The bit offset and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))

# For each distance, the bit errors that each table tolerates per segment; None omits the segment.
# Each entry also covers its rotations. For example, four errors are either split as (1, 1, 2) or
# leave a segment error-free, in which case the next has at most two or the previous at most one.
TOLERANCES = {
    0: [(0, 0, None)],
    1: [(0, 0, None)],
    2: [(0, 1, None)],
    3: [(1, 1, 1), (0, 1, None), (1, 0, None)],
    4: [(1, 1, 2), (0, 2, None), (1, 0, None)],
    5: [(1, 2, 2), (0, 2, None), (2, 0, None), (1, 1, None)],
}

NONE = -1


class GolayKeys:
    """Generates blocking keys such that fingerprints within `max_distance` bits share at least one."""

    def __init__(self, max_distance: int):
        if max_distance not in TOLERANCES:
            raise ValueError(f"The distance must be from 0 to {max(TOLERANCES)} bits")
        rotations = (
            pattern[n:] + pattern[:n]
            for pattern in TOLERANCES[max_distance]
            for n in range(3)
        )
        self._tables = list(dict.fromkeys(rotations))
        self._corrections = _corrections()

    def indices(self, words: np.ndarray, tolerance: int) -> np.ndarray:
        """Return a row of codeword indices for each word, padded with `NONE`.

        Words within `tolerance` bits share an index. With zero tolerance, a word is its own index.
        """
        if tolerance == 0:
            return words[:, None]
        corrections = self._corrections[_syndromes(words)]
        indices = np.where(
            corrections == NONE, NONE, (words[:, None] ^ corrections) >> CHECK_BITS
        )
        if tolerance == 1:
            indices[np.bitwise_count(words) % 2 == 0, 1:] = NONE
        return indices

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of all blocking keys and their 64-bit source fingerprints."""
        segments = [
            (fingerprints >> offset) & (2**width - 1) for offset, width in SEGMENTS
        ]
        keys, source_fingerprints = [], []
        for table_id, tolerances in enumerate(self._tables):
            rows = np.arange(len(fingerprints))
            packed_keys = np.zeros_like(fingerprints)
            for segment, tolerance in zip(segments, tolerances):
                if tolerance is not None:
                    indices = self.indices(segment, tolerance)[rows]
                    row_idx, col_idx = np.nonzero(indices != NONE)
                    width = WORD_BITS - CHECK_BITS if tolerance else WORD_BITS
                    rows = rows[row_idx]
                    packed_keys = (
                        packed_keys[row_idx] << width | indices[row_idx, col_idx]
                    )
            keys.append(table_id << 2 * WORD_BITS | packed_keys)
            source_fingerprints.append(fingerprints[rows])
        return np.concatenate(keys), np.concatenate(source_fingerprints)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(WORD_BITS - CHECK_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _corrections() -> np.ndarray:
    """Map each syndrome to the XOR masks that give a word's codeword, then its neighbours' codewords."""
    bits = [1 << position for position in range(WORD_BITS)]
    # A codeword is within three bits of a neighbour if and only if it is within four of the word.
    error_masks = np.array(
        [sum(subset) for weight in range(5) for subset in combinations(bits, weight)]
    )
    table = np.full((2**CHECK_BITS, 6), NONE)
    next_slot = [0] * len(table)
    for mask, syndrome in zip(error_masks.tolist(), _syndromes(error_masks).tolist()):
        table[syndrome, next_slot[syndrome]] = mask
        next_slot[syndrome] += 1
    return table
