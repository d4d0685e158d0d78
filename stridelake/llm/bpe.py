"""Byte-pair encoding and decoding with the vocabulary and merges of a `tokenizer.json` file."""

import json
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.pretokenizer import Pretokenizer, byte_characters
from stridelake.llm.texts import WordCache, map_texts, with_struct_fields

# Sentinel for symbols removed by a merge and for positions past either end of the word.
NO_SYMBOL = -1

DECODED_ROWS_PER_SLICE = 256

UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class BytePairCodec:
    """A byte-level BPE model. Its size depends on the tokenizer file, not on the corpus."""

    def __init__(self, config: dict):
        model = config["model"]
        decoder = (config.get("decoder") or {}).get("type")
        if model["type"] != "BPE" or any(map(model.get, UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"Only BPE models without {', '.join(UNSUPPORTED_OPTIONS)} are known"
            )
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"Unknown decoder: {decoder}")
        self._pretokenizer = Pretokenizer(config)

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        characters = byte_characters()
        self._inner_symbols = [vocab[character] for character in characters]
        self._final_symbols = [
            vocab[character + word_suffix] for character in characters
        ]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]

        # Without a decoder, tokens are emitted verbatim and joined with spaces.
        self._separator = b"" if decoder else b" "
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        id_to_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token for token, token_id in self._pretokenizer.added.items()
        }
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to one word and return its token ids, in O(n log n) time.

        The symbols form a doubly linked list, and a priority queue orders adjacent pairs by rank
        and position. The queue uses lazy deletion: pairs invalidated by a merge are skipped when
        they are popped.
        """
        get_rank = self._ranks.get
        symbols = [self._inner_symbols[byte] for byte in word]
        symbols[-1] = self._final_symbols[word[-1]]
        ranks = map(get_rank, pairwise(symbols))
        queue = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        symbols.append(NO_SYMBOL)
        prev_links = list(range(-1, len(word)))
        next_links = list(range(1, len(word) + 1))
        while queue:
            rank, left = heappop(queue)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] = merged = self._merged[rank]
            symbols[right] = NO_SYMBOL
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := get_rank((symbols[prev_index], merged))) is not None:
                heappush(queue, (rank, prev_index))
            if (rank := get_rank((merged, symbols[next_index]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != NO_SYMBOL]

    def word_cache(self) -> WordCache:
        """Create an empty cache of packed token ids per chunk, backed by a per-word cache."""
        encoded_words = WordCache(lambda word: array("i", self.merge(word)).tobytes())
        split = self._pretokenizer.words
        return WordCache(
            lambda chunk: b"".join([encoded_words[word] for word in split(chunk)])
        )

    def encode_texts(self, texts: list[bytes], cache: WordCache) -> pa.ListArray:
        packed, offsets = bytearray(), [0]
        for text in texts:
            for chunks, added_ids in self._pretokenizer.chunks(text):
                packed += b"".join(map(cache.__getitem__, chunks))
                packed += array("i", added_ids)
            offsets.append(len(packed) // 4)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(packed, np.int32))

    def decode_lists(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        # Out-of-range ids are clamped to the last entry, which is null.
        tokens = self._strings.take(
            np.minimum(ids.view(np.uint32), len(self._strings) - 1)
        )
        valid_counts = np.append(
            0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        offsets = valid_counts[np.append(0, ends)].astype(np.int32)
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode(
    docs: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into a `token_ids` column, without a shuffle.

    No special tokens are added, but those that appear in the text are mapped to their ids. Null or
    empty text produces no tokens, and there is no truncation or padding. Merges of equal rank are
    applied leftmost first. All rows are preserved, including duplicates, and empty input gives
    empty output. Other columns are preserved, except that an existing `token_ids` is overwritten.
    """
    # Every task gets its own copy of the empty cache.
    cache = codec.word_cache()
    ids = map_texts(
        lambda texts: codec.encode_texts(texts, cache), text_column, "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(
    df: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded_text` column, joining tokens as the model specifies.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Rows and other columns are preserved as in `encode`.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), DECODED_ROWS_PER_SLICE):
                yield codec.decode_lists(id_lists.slice(start, DECODED_ROWS_PER_SLICE))

    return df.withColumn(
        "decoded_text", decode_batches(F.col(ids_column).cast("array<int>"))
    )


def round_trip(
    docs: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Apply the equivalent of `encode` then `decode`, with one Python worker per task, not two."""
    cache = codec.word_cache()
    field_names = ["token_ids", "decoded_text"]

    def encode_and_decode(texts: list[bytes]) -> pa.StructArray:
        ids = codec.encode_texts(texts, cache)
        return pa.StructArray.from_arrays([ids, codec.decode_lists(ids)], field_names)

    result = map_texts(
        encode_and_decode, text_column, "token_ids array<int>, decoded_text string"
    )
    return with_struct_fields(docs, result, field_names)
