"""Tests for threshold-scaled (FracMinHash) sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from stridelake.llm import sketches
from stridelake.llm.sketches import (
    estimate_containment,
    merge,
    estimate_jaccard,
    sketch,
    with_sketches,
)
from stridelake.session import create_dataframe
from tests.comparing import get_final_plan, collect_sorted
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns


def reference_shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def make_text_pairs(spark, *rows):
    return create_dataframe(spark, rows, "first string, second string")


def test_estimates_containment_and_jaccard_at_100x_size_ratio(spark):
    shared_text = generate_text("quoted", 1500)
    short_text = f"{shared_text} {generate_text('own', 500)}"
    long_text = f"{generate_text('before', 150_000)} {shared_text.upper()} {generate_text('after', 50_000)}"
    left = reference_shingles(short_text)
    right = reference_shingles(long_text)
    exact = len(left & right) / len(left), len(left & right) / len(left | right)

    def compute_estimates(scale: int) -> tuple:
        sketches_df = make_text_pairs(spark, (short_text, long_text)).select(
            sketch("first", scale), sketch("second", scale)
        )
        first, second = F.col("first"), F.col("second")
        metrics = estimate_containment(first, second, scale), estimate_jaccard(
            first, second
        )
        return tuple(sketches_df.toDF("first", "second").select(*metrics).first())

    assert compute_estimates(1) == pytest.approx(exact, rel=1e-12)
    assert compute_estimates(8) == pytest.approx(exact, rel=0.15)


def test_sketch_contains_all_hashes_below_threshold(spark):
    docs = make_documents(spark, [generate_text(1, 4000)])
    columns = (
        sketch(scale=1),
        sketch(scale=8),
        sketches.downsample_sketch(sketch(scale=2), 8),
    )
    all_hashes, sampled, downsampled = docs.select(*columns).first()
    assert (
        sampled
        == downsampled
        == sorted(value for value in all_hashes if value < 2**63 / 8)
    )
    assert len(sampled) == pytest.approx(len(all_hashes) / 8, rel=0.15)


def test_merged_sketches_of_overlapping_halves_match_full_sketch(spark):
    words = generate_text(2, 1000).split()
    halves = " ".join(words[:504]), " ".join(words[500:])
    full_df = with_sketches(make_documents(spark, [" ".join(words)]))
    (merged,) = (
        make_text_pairs(spark, halves)
        .select(merge(sketch("first"), sketch("second")))
        .first()
    )
    assert merged == full_df.first().sketch

    corpus_sketch_df = sketches.merge_sketches(
        with_sketches(make_documents(spark, list(halves)))
    )
    assert collect_sorted(corpus_sketch_df) == [(value,) for value in merged]
    queries_df = with_sketches(
        make_documents(spark, [" ".join(words), generate_text(3, 500), None])
    )
    assert collect_sorted(
        sketches.estimate_corpus_containment(queries_df, corpus_sketch_df)
    ) == [(0, 1), (1, 0), (2, 0)]


def test_short_text_sketches_are_distinct_and_merge_exactly(spark):
    word_lists = [generate_text(seed, 6).split() for seed in range(200)]
    pairs_df = make_text_pairs(
        spark, *((" ".join(words[:5]), " ".join(words[1:])) for words in word_lists)
    )
    first, second = sketch("first"), sketch("second")
    metrics = (
        F.size(first),
        estimate_jaccard(first, first),
        estimate_jaccard(first, second),
    )
    assert {tuple(row) for row in pairs_df.select(*metrics).collect()} == {(1, 1, 0)}

    full_df = with_sketches(
        make_documents(spark, [" ".join(words) for words in word_lists])
    )
    merged_df = pairs_df.select(merge(first, second).alias("sketch"))
    assert sorted(merged_df.collect()) == sorted(full_df.select("sketch").collect())


def test_sketches_edge_case_rows_without_python_udf_or_shuffle(spark):
    rows = [
        (None, "A\tb"),
        (1, None),
        (2, ""),
        (3, " a B "),
        (3, " a B "),
        (4, "a b " * 50),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    sketches_df = with_sketches(docs, scale=1)
    actual = [hashes for _, hashes in collect_sorted(sketches_df, "doc_id", "sketch")]
    assert sketches_df.columns == docs.columns
    assert [*map(len, actual)] == [1, 0, 0, 1, 1, 2] and actual[0] == actual[
        3
    ] == actual[4]
    hex_rows = collect_sorted(
        sketches_df.select("doc_id", sketches.sketch_to_hex(F.col("sketch")))
    )
    assert [text for _, text in hex_rows] == [
        "".join(f"{n:016x}" for n in hashes) for hashes in actual
    ]
    assert not {"Python", "Exchange"} & set(get_final_plan(sketches_df).split())
    assert with_sketches(docs.limit(0)).collect() == []


def test_empty_sketches_match_only_other_empty_sketches(spark):
    first = sketch("first", scale=1)
    second = sketch("second", scale=1)
    pairs_df = make_text_pairs(spark, (None, ""), ("", "word"), ("word", ""))
    result_df = pairs_df.select(
        "first", estimate_containment(first, second), estimate_jaccard(first, second)
    )
    assert collect_sorted(result_df) == [(None, 1, 1), ("", 0, 0), ("word", 0, 0)]


def test_containment_has_no_false_negatives_for_texts_too_short_for_scale(spark):
    short_texts = [generate_text(seed, 6) for seed in range(100)]
    pairs_df = make_text_pairs(
        spark, *((text, f"{text} {generate_text('rest', 400)}") for text in short_texts)
    )
    result_df = pairs_df.select(estimate_containment(sketch("first"), sketch("second")))
    assert {containment for (containment,) in result_df.collect()} == {1, None}
