"""Threshold-scaled sketches: every shingle hash of a text that lies below a fixed fraction.

Unlike a sketch of fixed length, this one grows with its text, and whether a shingle is kept does
not depend on the text around it. So the sketch of a part lies within the sketch of the whole,
however unequal the two are, and sketches merge by union. See Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash and minimum metagenome covers" (2022).

A text of a few words may have no hash that low. It keeps its smallest one instead, so that such
texts are not all alike: two of them agree with a chance equal to their Jaccard similarity.

A sketch is a sorted array of distinct, non-negative hashes. Only built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.spans import bind
from stridelake.llm.texts import text_or_empty

SHINGLE_SIZE = 5

# One hash in this many is kept.
SCALE = 8

MAX_HASH = 2**63 - 1


def sketch(
    text_column: str = "text", scale: int = SCALE, shingle_words: int = SHINGLE_SIZE
) -> Column:
    """The sketch of each whole text. Words are separated by white space, and case is ignored.

    A text with fewer words than a shingle is one shingle, and a repeated shingle counts once. Only
    a null text or one without words has the empty sketch.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")

    def hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        each = F.transform(
            starts, lambda at: _hash_shingle(F.slice(words, at, shingle_words))
        )
        return F.when(F.size(words) > 0, each).otherwise(F.array())

    words = F.regexp_extract_all(F.lower(text_or_empty(text_column)), F.lit(r"\S+"), 0)
    return F.sort_array(F.array_distinct(downsample_sketch(bind(words, hashes), scale)))


def with_sketches(
    docs: DataFrame,
    scale: int = SCALE,
    shingle_words: int = SHINGLE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's `sketch`, as the function of that name defines it. Nothing is shuffled.

    Every row stays, repeated or not, so no rows give no rows. Other columns stay too, except that
    one named `sketch` is replaced.
    """
    return docs.withColumn("sketch", sketch(text_column, scale, shingle_words))


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """The sketch that the same text would have had at a coarser `scale`."""
    if scale < 1:
        raise ValueError("The scale must be at least 1")

    def lowest(every: Column) -> Column:
        threshold = F.greatest(F.array_min(every), F.lit(MAX_HASH // scale))
        return bind(
            threshold, lambda limit: F.filter(every, lambda value: value <= limit)
        )

    return bind(hashes, lowest)


def merge(first: Column, second: Column, scale: int = SCALE) -> Column:
    """The sketch of the shingles of both texts, from theirs at that `scale` or a finer one."""
    return F.sort_array(downsample_sketch(F.array_union(first, second), scale))


def estimate_containment(part: Column, whole: Column, scale: int = SCALE) -> Column:
    """The estimated share of the shingles of `part` that `whole` has too, both at that `scale`.

    It is null where the sketches cannot tell: `part` is so short that it kept only its smallest
    hash, and `whole` would not have kept that one. A finer scale then helps. An empty sketch gives
    1 against another empty one, and otherwise 0.
    """
    share = _overlap_ratio(
        F.size(F.array_intersect(part, whole)), F.size(part), part, whole
    )
    smallest = F.get(part, 0)
    unsampled = (smallest > MAX_HASH // scale) & (smallest > F.get(whole, 0))
    return F.when(unsampled, None).otherwise(share)


def estimate_jaccard(first: Column, second: Column) -> Column:
    """The estimated Jaccard similarity of two texts' shingles. Two empty sketches give 1."""
    shared = F.size(F.array_intersect(first, second))
    return _overlap_ratio(
        shared, F.size(first) + F.size(second) - shared, first, second
    )


def sketch_to_hex(hashes: Column) -> Column:
    """The sketch as text, with 16 lower-case hexadecimal digits for each hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda each: F.lpad(F.hex(each), 16, "0")), "")
    )


def merge_sketches(sketched: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The merged sketch of each group of rows, or of all rows, with one row for each `hash`.

    A merged sketch grows with its group, so it is never gathered into one value.
    """
    return sketched.select(*group, F.explode("sketch").alias("hash")).distinct()


def estimate_corpus_containment(
    sketched: DataFrame, merged: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Per id, the estimated share of its shingles that a whole collection holds, as `containment`.

    `merged` comes from `merge_groups`. Rows with equal ids count as one document, and an empty
    sketch gives 0.
    """
    own = sketched.select(
        F.col(id_column).alias("doc_id"), F.explode_outer("sketch").alias("own")
    )
    held = merged.select("hash").distinct()
    # The null-safe form is shuffled for the join itself, so a very common hash can be split.
    joined = own.distinct().join(held, F.col("own").eqNullSafe(F.col("hash")), "left")
    return joined.groupBy("doc_id").agg(
        (F.count("hash") / F.count("*")).alias("containment")
    )


def _hash_shingle(shingle: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(shingle), 1)


def _overlap_ratio(
    shared: Column, total: Column, first: Column, second: Column
) -> Column:
    return F.coalesce(F.try_divide(shared, total), (first == second).cast("double"))
