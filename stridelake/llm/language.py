"""Language identification with a recurrent network that classifies every byte of a text."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stridelake.llm import gru
from stridelake.llm.spans import SPANS_TYPE
from stridelake.llm.texts import map_texts, text_or_empty, with_struct_fields
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows

UNDETERMINED = "und"

# Texts are split into consecutive windows of this size. Training and inference use the same size.
WINDOW_BYTES = 64

# Inference batch size. It is fixed so that a row's score does not depend on neighbouring rows.
WINDOWS_PER_BLOCK = 1024

WINDOWS_PER_TRAINING_STEP = 64


class LanguageModel(NamedTuple):
    """Language labels and a trained network with one class per language (about 100 KB)."""

    languages: list[str]
    network: gru.Network

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        blocks, window_offsets = _as_blocks(texts)
        window_sums = np.concatenate(
            [gru.predict_proba(self.network, block).sum(axis=0).T for block in blocks]
        )
        text_sums = np.add.reduceat(window_sums.astype(np.float64), window_offsets)
        return text_sums / np.maximum([len(text) for text in texts], 1)[:, None]

    def labels(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the index of the most likely language for every byte of each text."""
        blocks, window_offsets = _as_blocks(texts)
        predictions = (
            gru.predict_proba(self.network, block).argmax(axis=1).T for block in blocks
        )
        labels = np.concatenate(
            [block_labels.astype(np.int16).ravel() for block_labels in predictions]
        )
        return [
            labels[start : start + len(text)]
            for text, start in zip(texts, window_offsets * WINDOW_BYTES)
        ]


def fit_language_model(
    labelled_docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_language: int = 1000,
    max_texts: int = 50_000,
    excerpt_length: int = 1024,
    hidden_units: int = 12,
    steps: int = 250,
) -> LanguageModel:
    """Train the network on a bounded sample, weighting all languages equally.

    The sample has about `texts_per_language` distinct texts per language, capped at `max_texts` in
    total. Each contributes an excerpt of `excerpt_length` characters from any offset. Sampling is
    hash-based, so the model is independent of row order and duplicates. Rows with a null label or
    no letters are ignored; if no rows remain, the model has no languages.
    """
    sample = _training_sample(
        labelled_docs.select(
            text_or_empty(text_column).alias("text"),
            F.col(label_column).cast("string").alias("lang"),
        ),
        texts_per_language,
        excerpt_length,
    )
    excerpts: dict[str, list[bytes]] = {}
    for row in sample.orderBy("priority", "lang", "excerpt").limit(max_texts).collect():
        excerpts.setdefault(row.lang, []).append(bytes(row.excerpt))
    languages = sorted(excerpts)
    rng = np.random.default_rng(0)
    network = gru.init_network(len(languages), hidden_units, rng)
    if len(languages) > 1:
        gru.train(
            network, _training_batches([*map(excerpts.get, languages)], rng), steps
        )
    return LanguageModel(languages, network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its mean probability `score`, without a shuffle.

    Predictions use only the text, which is never truncated. Null texts and texts without letters
    get `und` with score 0, as do all texts if the model has no languages. Ties are broken
    alphabetically. All rows are preserved, including duplicates, and empty input gives empty
    output. Existing `lang_pred` and `score` columns are overwritten; other columns are preserved.
    """
    class_names = np.array([UNDETERMINED, *model.languages])

    def predict(texts: list[bytes]) -> pa.StructArray:
        probs = np.zeros((len(texts), len(class_names)))
        if model.languages:
            probs[:, 1:] = model.probabilities(
                [text * _has_letter(text) for text in texts]
            )
        columns = [
            class_names[probs.argmax(axis=1)].tolist(),
            probs.max(axis=1).round(6).clip(0, 1),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    prediction = map_texts(predict, text_column, "lang_pred string, score double")
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def detect_language_spans(
    docs: DataFrame,
    model: LanguageModel,
    smoothing_radius: int = 80,
    text_column: str = "text",
) -> DataFrame:
    """Add `language_spans`, which segments each full text into spans whose `kind` is a language.

    Each character takes the most frequent label within `smoothing_radius` characters, so a loanword
    or name does not start a new span. Texts that `identify_language` labels `und` have no spans.
    Ties, rows and other columns are handled as in that function. No shuffle is required.
    """
    if smoothing_radius < 0:
        raise ValueError("The reach cannot be negative")
    result_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    def labels_to_spans(text: bytes, labels: np.ndarray) -> list[tuple[str, int, int]]:
        is_char_start = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        # Smooth twice: labels can oscillate where the first pass was nearly tied.
        smoothed = _smooth_labels(
            _smooth_labels(labels[is_char_start], smoothing_radius), smoothing_radius
        )
        boundaries = [
            *np.flatnonzero(np.diff(smoothed, prepend=-1)).tolist(),
            len(smoothed),
        ]
        return [
            (model.languages[smoothed[start]], start, end)
            for start, end in pairwise(boundaries)
        ]

    def predict_spans(texts: list[bytes]) -> pa.Array:
        if not model.languages:
            return pa.array([[]] * len(texts), result_type)
        texts = [text * _has_letter(text) for text in texts]
        return pa.array(
            [*map(labels_to_spans, texts, model.labels(texts))], result_type
        )

    return docs.withColumn(
        "language_spans", map_texts(predict_spans, text_column, SPANS_TYPE)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the unmodified rows predicted as one of `languages` with at least `min_score`.

    `languages` defaults to all of the model's languages. Texts without letters are always dropped.
    A model with no languages cannot classify the remaining texts, so they are all kept.
    """
    if not model.languages:
        return docs.where(text_or_empty(text_column).rlike(r"\p{L}"))
    allowed_languages = list(model.languages if languages is None else languages)
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    score = F.col("score")
    is_accepted = (
        F.col("lang_pred").isin(allowed_languages) & (score >= min_score) & (score > 0)
    )
    return identify_language(wrapped, model).where(is_accepted).select("row.*")


def _training_sample(
    docs: DataFrame, texts_per_language: int, excerpt_length: int
) -> DataFrame:
    valid_docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    language_counts = checkpoint_rows(
        valid_docs.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    )
    # The text's expected rank in a random ordering of all texts in its language.
    priority = F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52 * F.col("texts")
    num_offsets = F.greatest(F.length("text") - excerpt_length + 1, F.lit(1))
    excerpt = F.substring(
        "text", 1 + F.pmod(F.hash("text"), num_offsets), excerpt_length
    )
    return (
        lookup_join(valid_docs, language_counts, ["lang"])
        .select(
            "lang", priority.alias("priority"), excerpt.cast("binary").alias("excerpt")
        )
        .where(F.col("priority") < texts_per_language)
        .distinct()
    )


def _training_batches(
    excerpts: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (windows, labels) batches indefinitely, sampled at random offsets in the excerpts."""
    while True:
        labels = rng.integers(len(excerpts), size=WINDOWS_PER_TRAINING_STEP)
        samples = []
        for label, (excerpt_fraction, offset_fraction) in zip(
            labels, rng.random((len(labels), 2))
        ):
            excerpt = excerpts[label][int(excerpt_fraction * len(excerpts[label]))]
            # Allow some partial windows, to match the final window of a text at inference time.
            start = int(offset_fraction * max(len(excerpt) - WINDOW_BYTES // 8, 0))
            samples.append(excerpt[start : start + WINDOW_BYTES])
        yield _as_windows(samples, np.ones_like(labels), len(samples)), labels


def _smooth_labels(labels: np.ndarray, radius: int) -> np.ndarray:
    """Return the most frequent label within `radius` of each position, or the smallest on a tie."""
    positions = np.arange(len(labels))
    starts = np.maximum(positions - radius, 0)
    ends = np.minimum(positions + radius + 1, len(labels))
    smoothed = np.empty_like(labels)
    max_counts = np.zeros_like(positions)
    for label in np.unique(labels):
        prefix_sums = np.append(0, np.cumsum(labels == label))
        counts = prefix_sums[ends] - prefix_sums[starts]
        smoothed[counts > max_counts] = label
        np.maximum(max_counts, counts, out=max_counts)
    return smoothed


def _as_blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as blocks of `WINDOWS_PER_BLOCK` windows, plus each text's window offset."""
    window_counts = np.array([max(-(-len(text) // WINDOW_BYTES), 1) for text in texts])
    windows = _as_windows(
        texts,
        window_counts,
        -(-window_counts.sum() // WINDOWS_PER_BLOCK) * WINDOWS_PER_BLOCK,
    )
    return (
        windows.reshape(-1, WINDOWS_PER_BLOCK, WINDOW_BYTES),
        np.cumsum(window_counts) - window_counts,
    )


def _as_windows(
    texts: list[bytes], window_counts: np.ndarray, num_windows: int
) -> np.ndarray:
    """Pack ASCII-lowercased texts into `num_windows` padded windows, `window_counts` per text."""
    byte_ids = np.full(num_windows * WINDOW_BYTES, gru.PADDING, np.int16)
    for text, start in zip(
        texts, (np.cumsum(window_counts) - window_counts) * WINDOW_BYTES
    ):
        byte_ids[start : start + len(text)] = np.frombuffer(text.lower(), np.uint8)
    return byte_ids.reshape(num_windows, WINDOW_BYTES)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))
