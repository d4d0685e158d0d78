"""Smith-Waterman local alignment of two word sequences in linear memory."""

from typing import NamedTuple

import numpy as np

# Scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and its alignment's start position into the low bits.
# Taking the maximum then propagates the start position, so no traceback is needed.
SCORE_SCALE = 2**31


class Alignment(NamedTuple):
    """An alignment's score and the positions of its first and last words in the passage."""

    score: int
    first: int
    last: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by the latest start in the passage."""
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP * SCORE_SCALE)
    row, best, last = initial_row, SCORE_SCALE - 1, 0
    for word in item.tolist():
        diagonal = (
            np.where(passage == word, MATCH * SCORE_SCALE, MISMATCH * SCORE_SCALE)
            + row[:-1]
        )
        row = np.maximum(initial_row, row + GAP * SCORE_SCALE)
        np.maximum(row[1:], diagonal, out=row[1:])
        # The gap penalty is linear, so a running maximum finds the best horizontal move.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] > best:
            best, last = int(row[end]), end - 1
    return (
        Alignment(*divmod(best, SCORE_SCALE), last)
        if best >= SCORE_SCALE
        else Alignment(0, 0, 0)
    )
