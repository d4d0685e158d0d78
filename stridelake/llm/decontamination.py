"""Detect benchmark items in training documents, including edited or reworded copies.

1. Count the corpus frequency of each benchmark word. The n-grams of an item that are unlikely to
   occur by chance become its seeds.
2. Scan the corpus again and extract passages around candidate seeds, sized for each band of item
   lengths. No other text is shuffled.
3. Join distinct passages to items on seeds, and score each pair by Smith-Waterman alignment.

Rarity is estimated from word frequencies rather than n-gram counts, because otherwise the most
frequently leaked items would lose their seeds. Some seeds skip a word, like the spaced seeds of
Ma et al., "PatternHunter" (2002), so they tolerate edits that break every contiguous n-gram.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stridelake.llm.alignment import MATCH, Alignment, align
from stridelake.llm.texts import (
    to_utf8_bytes,
    pack_rows_with_key,
    map_texts,
    row_key,
    slices,
)
from stridelake.llm.words import BloomFilter, WordTokenizer
from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows

PASSAGES_TYPE = (
    "array<struct<words:array<bigint>,starts:array<int>,ends:array<int>,"
    "seeds:array<bigint>,at:array<int>>>"
)

# Maximum item length, in words, of the first length band. The limit doubles with each band.
FIRST_BAND_WORDS = 128

NgramShapes = Mapping[str, Sequence[int]]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting seeds and accepting matches.

    An n-gram of any of the `shapes` is a seed if the product of its word frequencies is at most
    `max_chance`, regardless of corpus size. The rarest n-gram of each shape in every window of
    `sure_words` words is also a seed. This ensures that verbatim runs of that length are detected,
    and that items made of common words still have edit-tolerant seeds.

    Neither rule applies within boilerplate, such as "which of the following", whose n-grams occur
    in more than `stock_items` items. An item's phrases are marked as boilerplate, most common
    first, only while their combined length is too short to match, so longer shared text keeps its
    seeds.

    An alignment is a match if it reaches `min_similarity` of the item's exact-match score. That
    threshold is raised to the score of `min_words` words, then capped at the score of
    `enough_words` words or of the whole item, whichever is lower.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    sure_words: int = 8
    stock_items: int = 8
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.sure_words:
            raise ValueError("A seed must have from one word to `sure_words`")

    @property
    def shapes(self) -> NgramShapes:
        """The word offsets of each seed pattern.

        `run` is `seed_words` consecutive words. `joined` and `apart` are two runs of
        `seed_words - 1` words, adjacent or separated by one word. Both hash the same way, so they
        match across a one-word substitution, insertion or deletion.
        """
        n = self.seed_words
        pairs = {
            "joined": range(2 * n - 2),
            "apart": [*range(n - 1), *range(n, 2 * n - 1)],
        }
        return {"run": range(n), **(pairs if n > 1 else {})}

    def least_score(self, item_words: Column) -> Column:
        required_words = F.greatest(
            item_words * self.min_similarity, F.lit(self.min_words)
        )
        return MATCH * F.least(required_words, item_words, F.lit(self.enough_words))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching document and item. `items` must have `item_id` and `text`.

    The output has `doc_id`, `item_id`, the best alignment's `score`, its `similarity` (1 for an
    exact match of the whole item), and its `start` and `end` in the document, in code points. Case,
    punctuation and whitespace are ignored, and long texts are not truncated.

    Documents and items that are null, empty or shorter than a seed never match. Ids may be null.
    Duplicate rows are reported once, items with identical words are each reported under their own
    id, and ties between locations are broken deterministically. Empty input gives empty output.
    Other columns are ignored.
    """
    return _find_matches(docs, items, sensitivity, id_column, text_column).drop(
        "row_key"
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows flagged by `find_contamination`. Other rows, including duplicates, are unchanged."""
    matches = _find_matches(docs, items, sensitivity, id_column, text_column)
    contaminated_keys = checkpoint_rows(matches.select("row_key").distinct())
    keyed_docs = pack_rows_with_key(docs, id_column, text_column)
    return keyed_docs.join(contaminated_keys, "row_key", "left_anti").select("row.*")


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    sensitivity: MatchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    tokenizer = WordTokenizer()
    corpus = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    tokenized_items = checkpoint_rows(_read_items(items, tokenizer, sensitivity.shapes))
    distinct_items = tokenized_items.drop("item_id").dropDuplicates(["item"])
    seeds = checkpoint_rows(
        _build_seeds(distinct_items, corpus, tokenizer, sensitivity)
    )
    # Safe to collect: there is only one row per doubling of item length.
    radius_by_band = dict(
        tokenized_items.groupBy("band").agg(2 * F.max(F.size("item_words"))).collect()
    )
    passages = checkpoint_rows(
        _extract_passages(corpus, seeds, tokenizer, sensitivity.shapes, radius_by_band)
    )
    alignments = checkpoint_rows(_aligned(passages, seeds, distinct_items, sensitivity))

    scored_span = F.struct(
        "score",
        "similarity",
        F.col("starts")[F.col("first")].alias("start"),
        F.col("ends")[F.col("last")].alias("end"),
    )
    matches = passages.join(alignments, "passage")
    best_matches = matches.groupBy("row_key", "doc_id", "item").agg(
        F.max(scored_span).alias("place")
    )
    return best_matches.join(tokenized_items, "item").select(
        "row_key", "doc_id", "item_id", "place.*"
    )


def _content_key(words_column: str) -> Column:
    """Hash a word sequence to a 96-bit key, wide enough to make collisions negligible."""
    return F.concat_ws(
        ":", F.hex(F.xxhash64(words_column)), F.hex(F.hash(words_column))
    )


def _read_items(
    items: DataFrame, tokenizer: WordTokenizer, shapes: NgramShapes
) -> DataFrame:
    """Return each `item_id` with its `item_words`, content key `item`, `band` and n-grams by shape."""
    field_names = ["item_words", *shapes]

    def tokenize(texts: list[bytes]) -> pa.StructArray:
        words = tokenizer.read(texts)
        arrays = [pa.ListArray.from_arrays(words.offsets, words.hashes)]
        for ngram_starts, ngrams in map(words.ngrams, shapes.values()):
            arrays.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(ngram_starts, words.offsets), ngrams
                )
            )
        return pa.StructArray.from_arrays(arrays, field_names)

    parsed = map_texts(
        tokenize, "text", ", ".join(f"{name} array<bigint>" for name in field_names)
    )
    doublings = F.ceil(
        F.log2(F.greatest(F.size("item_words") / FIRST_BAND_WORDS, F.lit(1)))
    )
    return (
        items.select("item_id", parsed.alias("parsed"))
        .select("item_id", "parsed.*")
        .where("size(run) > 0")
        .withColumns({"item": _content_key("item_words"), "band": 1 + doublings})
        .dropDuplicates(["item_id", "item"])
    )


def _word_counts(
    corpus: DataFrame, word_filter: BloomFilter, tokenizer: WordTokenizer
) -> DataFrame:
    """Count each corpus word that passes `word_filter`. A null `word` holds the total of all words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch[0]):
                hashes = tokenizer.read(batch[0][batch_slice].to_pylist()).hashes
                words, counts = np.unique(hashes, return_counts=True)
                matched = word_filter.passing(words)
                columns = [*words[matched].tolist(), None], [
                    *counts[matched].tolist(),
                    len(hashes),
                ]
                arrays = [pa.array(column, pa.int64()) for column in columns]
                yield pa.record_batch(arrays, ["word", "occurrences"])

    partial_counts = corpus.select(to_utf8_bytes("text")).mapInArrow(
        count_words, "word bigint, occurrences bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def _build_seeds(
    items: DataFrame,
    corpus: DataFrame,
    tokenizer: WordTokenizer,
    sensitivity: MatchConfig,
) -> DataFrame:
    """Return each item's distinct seeds and their first and last positions (`item_low`, `item_high`).

    A `seed` is its `ngram` XORed with the item's band, so it only joins to passages of that band.
    """
    shapes = sensitivity.shapes
    positions = items.select(
        "item",
        "band",
        F.size("item_words").alias("length"),
        F.posexplode(F.arrays_zip("item_words", *shapes)).alias("item_at", "own"),
    ).withColumn("word", F.col("own.item_words"))
    counts = checkpoint_rows(
        _word_counts(corpus, BloomFilter(positions, "word"), tokenizer)
    )
    total_words = counts.where("word IS NULL").agg(F.sum("occurrences")).first()[0] or 1

    # Probabilities are in log space. Each window partition holds the words of a single item.
    item_window = Window.partitionBy("item").orderBy("item_at")
    log_frequency = F.log(F.coalesce("occurrences", F.lit(1)) / total_words)

    def log_prob(shape: Sequence[int]) -> Column:
        is_boilerplate = reduce(
            operator.and_,
            (F.lead("stock", offset).over(item_window) for offset in shape),
        )
        return F.when(
            ~is_boilerplate,
            sum(F.lead("frequency", offset).over(item_window) for offset in shape),
        )

    max_offsets = {
        name: max(sensitivity.sure_words - 1 - shape[-1], 0)
        for name, shape in shapes.items()
    }
    is_window_start = F.expr(
        f"item_at <= greatest(length - {sensitivity.sure_words:d}, 0)"
    )

    def min_log_prob(name: str) -> Column:
        return F.when(
            is_window_start,
            F.min(name).over(item_window.rowsBetween(0, max_offsets[name])),
        )

    def seed_threshold(name: str) -> Column:
        window_threshold = F.max(f"rarest_{name}").over(
            item_window.rowsBetween(-max_offsets[name], 0)
        )
        return F.greatest(window_threshold, F.log(F.lit(sensitivity.max_chance)))

    seeds = (
        F.when(F.col(name) <= F.col(f"limit_{name}"), F.col("own")[name])
        for name in shapes
    )
    return (
        _flag_boilerplate_words(
            lookup_join(positions, counts, ["word"]), items, sensitivity
        )
        .withColumn("frequency", log_frequency)
        .withColumns({name: log_prob(shape) for name, shape in shapes.items()})
        .withColumns({f"rarest_{name}": min_log_prob(name) for name in shapes})
        .withColumns({f"limit_{name}": seed_threshold(name) for name in shapes})
        .withColumn("ngram", F.explode(F.array_compact(F.array(*seeds))))
        .groupBy("item", "ngram", F.expr("ngram ^ band AS seed"))
        .agg(F.min("item_at").alias("item_low"), F.max("item_at").alias("item_high"))
    )


def _flag_boilerplate_words(
    positions: DataFrame, items: DataFrame, sensitivity: MatchConfig
) -> DataFrame:
    """Add a boolean `stock` column marking item words that are part of a boilerplate phrase."""
    phrases = items.select(F.explode(F.array_distinct("run")).alias("phrase"))
    phrase_counts = phrases.groupBy("phrase").agg(F.count("*").alias("holders"))
    common_phrases = phrase_counts.where(F.col("holders") > sensitivity.stock_items)

    item_window = Window.partitionBy("item")
    phrase_window = item_window.orderBy("item_at").rowsBetween(
        1 - sensitivity.seed_words, 0
    )
    cumulative_words = F.count("*").over(item_window.orderBy(F.desc("holders")))
    is_below_threshold = MATCH * cumulative_words < sensitivity.least_score(
        F.col("length")
    )
    return (
        lookup_join(
            positions.withColumn("phrase", F.col("own.run")), common_phrases, ["phrase"]
        )
        .withColumn("holders", F.max("holders").over(phrase_window))
        .withColumn("stock", F.isnotnull("holders") & is_below_threshold)
    )


def _extract_passages(
    corpus: DataFrame,
    seeds: DataFrame,
    tokenizer: WordTokenizer,
    shapes: NgramShapes,
    radius_by_band: dict[int, int],
) -> DataFrame:
    """Extract the `words` within each band's radius of candidate `seeds`, whose positions are `at`.

    A band's seeds in the same radius-sized block share a passage, which limits passage overlap.
    """
    seed_filter = BloomFilter(
        seeds.selectExpr("explode(array(ngram, seed)) AS either"), "either"
    )
    result_type = to_arrow_type(DataType.fromDDL(PASSAGES_TYPE))

    def filter_ngrams(ngram_starts: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        matched = seed_filter.passing(ngrams)
        return np.stack([ngram_starts[matched], ngrams[matched]])

    def iter_passages(
        text: bytes, hashes: np.ndarray, hits: np.ndarray, radius: int
    ) -> Iterator[tuple]:
        starts, ends = tokenizer.bounds(text)
        for positions, hit_seeds in np.hsplit(
            hits, np.flatnonzero(np.diff(hits[0] // radius)) + 1
        ):
            span = slice(max(positions[0] - radius, 0), positions[-1] + radius)
            passage = (
                hashes[span],
                starts[span],
                ends[span],
                hit_seeds,
                positions - span.start,
            )
            yield tuple(values.tolist() for values in passage)

    def extract_batch(texts: list[bytes]) -> pa.Array:
        words = tokenizer.read(texts)
        candidates = np.hstack(
            [filter_ngrams(*words.ngrams(shape)) for shape in shapes.values()]
        )
        ngram_starts, ngrams = candidates[:, np.argsort(candidates[0], kind="stable")]
        passages = [[] for _ in texts]
        for band, radius in radius_by_band.items():
            hits = filter_ngrams(ngram_starts, ngrams ^ band)
            hit_offsets = np.searchsorted(hits[0], words.offsets)
            for row in np.flatnonzero(np.diff(hit_offsets)):
                start, end = words.offsets[row : row + 2]
                doc_hits = hits[:, hit_offsets[row] : hit_offsets[row + 1]] - [
                    [start],
                    [0],
                ]
                passages[row] += iter_passages(
                    texts[row], words.hashes[start:end], doc_hits, radius
                )
        return pa.array(passages, result_type)

    return (
        corpus.withColumn("found", map_texts(extract_batch, "text", PASSAGES_TYPE))
        .where("size(found) > 0")
        .select("doc_id", row_key("doc_id", "text").alias("row_key"), "found")
        .select("doc_id", "row_key", F.inline("found"))
        .withColumn("passage", _content_key("words"))
    )


def _aligned(
    passages: DataFrame, seeds: DataFrame, items: DataFrame, sensitivity: MatchConfig
) -> DataFrame:
    """Return the (`passage`, `item`) pairs that share a seed and reach the minimum alignment score.

    Passages are deduplicated across documents before alignment. Each side is trimmed to within
    twice the other's length of the shared seeds, so long items add no cost for short passages.
    """

    @F.arrow_udf("score int, first int, last int")
    def smith_waterman(item_words: pa.Array, passage_words: pa.Array) -> pa.Array:
        pairs = zip(item_words.to_numpy(False), passage_words.to_numpy(False))
        result_type = pa.struct({name: pa.int32() for name in Alignment._fields})
        return pa.array([tuple(align(*pair)) for pair in pairs], result_type)

    exploded_hits = F.inline(F.arrays_zip("seeds", "at")).alias("seed", "at")
    hits = (
        passages.select("passage", F.size("words").alias("width"), exploded_hits)
        .groupBy("passage", "width", "seed")
        .agg(F.min("at").alias("low"), F.max("at").alias("high"))
    )
    min_positions = (F.min(name).alias(name) for name in ("low", "item_low"))
    max_positions = (F.max(name).alias(name) for name in ("high", "item_high"))
    pairs = (
        hits.join(seeds, "seed")
        .groupBy("passage", "width", "item")
        .agg(*min_positions, *max_positions)
    )

    length, width = F.col("length"), F.col("width")
    item_offset = F.greatest(F.col("item_low") - 2 * width, F.lit(0))
    item_slice = F.slice(
        "item_words", item_offset + 1, F.col("item_high") + 2 * width - item_offset
    )
    pairs = lookup_join(pairs, items.select("item", "item_words"), ["item"], "inner")
    pairs = pairs.withColumns(
        {"length": F.size("item_words"), "item_words": item_slice}
    )
    distinct_passages = passages.select("passage", "words").dropDuplicates(["passage"])
    pairs = lookup_join(pairs, distinct_passages, ["passage"], "inner")

    passage_offset = F.greatest(F.col("low") - 2 * length, F.lit(0))
    passage_slice = F.slice(
        "words", passage_offset + 1, F.col("high") + 2 * length - passage_offset
    )
    alignment = smith_waterman.asNondeterministic()("item_words", passage_slice)
    return (
        pairs.withColumn("best", alignment)
        .where(F.col("best.score") >= sensitivity.least_score(length))
        .select(
            "passage",
            "item",
            "best.score",
            (F.col("best.score") / (MATCH * length)).alias("similarity"),
            (passage_offset + F.col("best.first")).alias("first"),
            (passage_offset + F.col("best.last")).alias("last"),
        )
    )
