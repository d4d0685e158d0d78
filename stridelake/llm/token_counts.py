"""Count greedy WordPiece tokens in a single pass over each word, without materializing them.

The automaton implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021), but
stores the number of failure pops instead of the popped tokens.
"""

import struct
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from stridelake.llm.texts import WordCache, map_texts, with_struct_fields

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# The trie has separate roots for word-initial pieces and suffix (continuation) pieces.
WORD_ROOT, SUFFIX_ROOT, NO_LINK = 0, 1, -1

# Applied after splitting on whitespace. Each punctuation mark and ASCII symbol is a separate word.
WORD_PATTERN = regex.compile(r"[^\p{P}$+<=>^`|~]+|.")


class WordPieceAutomaton:
    """A vocabulary trie with a precomputed failure link and pop count for every node.

    A node's pop count is the number of longest-match pieces to remove from the start of its string
    before the remainder is in the trie again. Its failure link points to the remainder's node.
    """

    def __init__(self, initial_pieces: Iterable[str], suffix_pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(WORD_ROOT, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(SUFFIX_ROOT, piece) for piece in suffix_pieces if piece
        }
        self._links = [NO_LINK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([WORD_ROOT, SUFFIX_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = SUFFIX_ROOT, 1
                elif self._links[parent] != NO_LINK:
                    self._links[node], pop_count = self._advance(
                        self._links[parent], character
                    )
                    self._pops[node] = self._pops[parent] + pop_count

    @classmethod
    def from_pieces(
        cls, pieces: Iterable[str], suffix_indicator: str = "##"
    ) -> "WordPieceAutomaton":
        """Build an automaton from a vocabulary whose suffix pieces start with `suffix_indicator`."""
        pieces = list(pieces)
        return cls(
            (piece for piece in pieces if not piece.startswith(suffix_indicator)),
            (
                piece.removeprefix(suffix_indicator)
                for piece in pieces
                if piece.startswith(suffix_indicator)
            ),
        )

    def count(self, word: str) -> int | None:
        """Return the word's longest-match-first token count, or None if it cannot be tokenized."""
        node, count = self._advance(WORD_ROOT, word)
        while node > SUFFIX_ROOT:
            node, count = self._links[node], count + self._pops[node]
        return None if node == NO_LINK else count

    def _advance(self, node: int, characters: str) -> tuple[int, int]:
        """Consume the characters and return the resulting node and the number of pieces popped."""
        edges, pop_count = self._edges, 0
        for character in characters:
            while character not in edges[node]:
                node, pop_count = self._links[node], pop_count + self._pops[node]
                if node == NO_LINK:
                    return NO_LINK, 0
            node = edges[node][character]
        return node, pop_count

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node


def read_word_pieces(path: str | Path) -> list[str]:
    """Read a vocabulary from a text file with one piece per line, or a SentencePiece `.model` file.

    SentencePiece marks word-initial pieces rather than suffix pieces, so its pieces are converted
    to WordPiece notation. Its single-character pieces may also start a word.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith("▁"):
            pieces.add(piece.lstrip("▁"))
        else:
            pieces |= {f"##{piece}", piece} if len(piece) == 1 else {f"##{piece}"}
    return sorted(pieces - {""})


def count_tokens(
    docs: DataFrame, automaton: WordPieceAutomaton, text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each full text, without a shuffle.

    Case and accents are preserved. A word that cannot be tokenized counts as one unknown token, and
    there is no word length limit. Null or empty text has zero counts. All rows are preserved,
    including duplicates, and empty input returns no rows. Existing columns with these three names
    are replaced; other columns are unchanged.
    """

    def compute_packed_counts(chunk: str) -> bytes:
        token_counts = [automaton.count(word) for word in WORD_PATTERN.findall(chunk)]
        num_unknown = token_counts.count(None)
        return struct.pack(
            "=3i",
            len(token_counts),
            sum(filter(None, token_counts)) + num_unknown,
            num_unknown,
        )

    # Every task gets its own copy of the empty cache.
    cache = WordCache(compute_packed_counts)

    def count_batch_tokens(texts: list[bytes]) -> pa.StructArray:
        totals = np.zeros((len(COUNT_COLUMNS), len(texts)), np.int64)
        for row_index, text in enumerate(texts):
            packed_counts = b"".join(
                map(cache.__getitem__, text.decode(errors="replace").split())
            )
            totals[:, row_index] = (
                np.frombuffer(packed_counts, np.int32)
                .reshape(-1, len(COUNT_COLUMNS))
                .sum(axis=0)
            )
        return pa.StructArray.from_arrays(list(totals), COUNT_COLUMNS)

    result_type = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return with_struct_fields(
        docs, map_texts(count_batch_tokens, text_column, result_type), COUNT_COLUMNS
    )
