"""The normalisation and pre-tokenization steps of a `tokenizer.json`, applied before BPE merges.

Characters are classified and normalised with the Python runtime's Unicode tables. Results can
differ from a tokenizer built on another Unicode version for characters defined in only one of them.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial

import regex

# Word patterns for models that attach whitespace to the next word, and for models that drop it.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A space before a visible ASCII character always starts a `SPACE_PREFIXED_WORD_PATTERN` match.
CHUNK_BOUNDARY_PATTERN = re.compile(rb"(?= [!-~])")

ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to U+0100 up."""
    fallback_characters = map(chr, range(256, 512))
    return [
        (
            character
            if character.isprintable() and character != " "
            else next(fallback_characters)
        )
        for character in map(chr, range(256))
    ]


class Pretokenizer:
    """Splits text into added tokens and chunks, and chunks into normalised words.

    Words and normalisation never cross chunk boundaries, so a chunk always encodes to the same
    token ids. Steps that are not known to preserve this property are rejected.
    """

    def __init__(self, config: dict):
        added_tokens = config.get("added_tokens") or []
        if any(
            token.get(option)
            for token in added_tokens
            for option in ADDED_TOKEN_OPTIONS
        ):
            raise ValueError("Added tokens must be matched exactly as they are written")
        self.added = {token["content"].encode(): token["id"] for token in added_tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

        pattern = _word_pattern(
            _flatten_steps(config["pre_tokenizer"], "pretokenizers")
        )
        steps = _flatten_steps(config["normalizer"], "normalizers")
        self._normalisers = [_build_normaliser(step, pattern) for step in steps]
        self._words = regex.compile(pattern)
        self._chunks = (
            bytes.split
            if pattern == BARE_WORD_PATTERN
            else CHUNK_BOUNDARY_PATTERN.split
        )

    def chunks(self, text: bytes) -> Iterator[tuple[list[bytes], list[int]]]:
        """Split on added tokens, yielding each segment's chunks and the next token's id, if any."""
        start = 0
        for token in self._added_pattern.finditer(text):
            yield self._chunks(text[start : token.start()]), [self.added[token[0]]]
            start = token.end()
        yield self._chunks(text[start:]), []

    def words(self, chunk: bytes) -> list[bytes]:
        text = chunk.decode(errors="replace")
        for normalise in self._normalisers:
            text = normalise(text)
        return [word.encode() for word in self._words.findall(text)]


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    if step["type"] == "Sequence":
        return [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
    return [step]


def _build_normaliser(step: dict, word_pattern: str) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Match per-character lowercasing, which never produces the word-final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"pattern": {"Regex": r"\s+"}, "content": " "} if (
            word_pattern == BARE_WORD_PATTERN
        ):
            # Collapsing whitespace is a no-op when the word pattern drops it anyway.
            return str
    raise ValueError(f"Unknown normaliser: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACE_PREFIXED_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (SPACE_PREFIXED_WORD_PATTERN, BARE_WORD_PATTERN):
            return pattern
    raise ValueError(f"Unknown way of splitting words: {steps}")
