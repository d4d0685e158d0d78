"""Tests comparing seeded alignment with brute-force alignment of all document-item pairs."""

import random
import re
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm import decontamination, jobs
from stridelake.llm.alignment import GAP, MATCH, MISMATCH, align
from stridelake.llm.decontamination import decontaminate, find_contamination
from stridelake.llm.words import BloomFilter, WordTokenizer
from stridelake.session import create_dataframe
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_table_rows,
    read_texts_by_id,
    with_clashing_columns,
)

BENCHMARK_TEXT = generate_text("item", 40)
BENCHMARK_WORDS = BENCHMARK_TEXT.split()


def make_benchmark(spark, rows):
    return create_dataframe(spark, rows, "item_id bigint, text string")


@pytest.fixture
def searched(monkeypatch):
    """Capture the `passages` and `seeds` that the latest search passed to the alignment step."""
    captured = SimpleNamespace()
    original_aligned = decontamination._aligned

    def spy_aligned(passages, seeds, *args):
        captured.passages, captured.seeds = passages.collect(), seeds.collect()
        return original_aligned(passages, seeds, *args)

    monkeypatch.setattr(decontamination, "_aligned", spy_aligned)
    return captured


def reference_score(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[i + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=15), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, first, last = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[first : last + 1])
    )
    assert not score or reference_score(item, passage[first + 1 :]) < score


def test_word_hashes_ignore_case_punctuation_and_position():
    tokenizer = WordTokenizer()
    words = tokenizer.read(
        ["Straße,  “don’t” 中文".encode(), b"", "x STRASSE don t 中 文".encode()]
    )
    assert words.offsets.tolist() == [0, 5, 5, 11]
    assert words.hashes[:5].tolist() == words.hashes[6:].tolist()
    assert len(set(words.hashes)) == 6
    assert words.ngrams(range(3))[0].tolist() == [0, 1, 2, 5, 6, 7, 8]
    assert words.ngrams([0, 1, 3, 4])[0].tolist() == [0, 5, 6]

    # Offsets refer to the original text, so case folding must never split a word.
    code_points = (cp for cp in range(sys.maxunicode) if not 0xD800 <= cp < 0xE000)
    foldable_texts = [
        f"a{chr(cp)}b {chr(cp)}".encode()
        for cp in code_points
        if chr(cp).casefold() != chr(cp)
    ]
    word_counts = np.diff(tokenizer.read(foldable_texts).offsets).tolist()
    assert word_counts == [len(tokenizer.bounds(text)[0]) for text in foldable_texts]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 200_000)
    df = create_dataframe(
        spark, [(value,) for value in hashes[:1000].tolist()], "own bigint"
    )
    hit_indices = BloomFilter(df, "own").passing(hashes).tolist()
    assert hit_indices[:1000] == list(range(1000)) and len(hit_indices) < 1003


def test_detects_edited_copies_and_ignores_clean_texts(spark):
    copies = [
        ", ".join(BENCHMARK_WORDS).upper(),
        " ".join(
            "other" if i % 4 == 3 else word for i, word in enumerate(BENCHMARK_WORDS)
        ),
        " ".join(word for i, word in enumerate(BENCHMARK_WORDS) if i % 5),
        " ".join(
            word + " and so" * (i % 6 == 5) for i, word in enumerate(BENCHMARK_WORDS)
        ),
        " ".join(BENCHMARK_WORDS[20:] + BENCHMARK_WORDS[:20]),
        " ".join(BENCHMARK_WORDS[10:23]),
    ]
    clean_texts = [
        " ".join(BENCHMARK_WORDS[:9]),
        " ".join(random.Random(1).sample(BENCHMARK_WORDS, 40)),
        "",
    ]
    snippets = enumerate(copies + clean_texts)
    texts = [
        f"😀 {generate_text(n, 300)} x {snippet} x {generate_text(-n, 300)}"
        for n, snippet in snippets
    ]
    matches = collect_sorted(
        find_contamination(
            make_documents(spark, texts), make_benchmark(spark, [(7, BENCHMARK_TEXT)])
        )
    )

    scores = [
        reference_score(BENCHMARK_WORDS, re.findall(r"\w+", text.lower()))
        for text in texts
    ]
    assert [row[:4] for row in matches] == [
        (n, 7, scores[n], scores[n] / 80) for n in range(6)
    ]
    assert texts[0][matches[0][4] : matches[0][5]] == copies[0]


def test_detects_copies_with_no_shared_trigram(spark):
    copies = [
        " ".join(
            "other" if i % 3 == 2 else word for i, word in enumerate(BENCHMARK_WORDS)
        ),
        " ".join(word for i, word in enumerate(BENCHMARK_WORDS) if i % 3 != 2),
        " ".join(word + " so" * (i % 2) for i, word in enumerate(BENCHMARK_WORDS)),
    ]
    texts = [
        f"{generate_text(n, 100)} x {copy} x {generate_text(-n, 100)}"
        for n, copy in enumerate(copies)
    ]
    matches = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, [(7, BENCHMARK_TEXT)])
    )
    scores = [reference_score(BENCHMARK_WORDS, text.split()) for text in texts]
    assert collect_sorted(matches, "doc_id", "score") == list(enumerate(scores))


def test_seeds_and_matches_for_common_words_are_independent_of_corpus_size(
    spark, searched
):
    words = [f"w{n}" for n in range(30)]
    copy = " ".join("other" if i % 3 == 2 else word for i, word in enumerate(words))
    clean_text = " ".join(
        word for i, word in enumerate(words[::-1]) for _ in range(2 + i * 3 % 7)
    )
    items = make_benchmark(spark, [(7, " ".join(words))])
    seeds = []
    for repeats in (1, 5000):
        matches = find_contamination(
            make_documents(spark, [(0, copy), (1, clean_text)] * repeats), items
        )
        assert collect_sorted(matches, "doc_id", "score") == [
            (0, reference_score(words, copy.split()))
        ]
        seeds.append(sorted(searched.seeds))
    assert seeds[0] == seeds[1]


def test_removes_all_documents_containing_widely_leaked_item(spark):
    texts = [f"{generate_text(n, 3)} {BENCHMARK_TEXT}" for n in range(600)] + [
        generate_text("clean", 50)
    ]
    clean_docs = decontaminate(
        make_documents(spark, texts), make_benchmark(spark, [(0, BENCHMARK_TEXT)])
    )
    assert collect_sorted(clean_docs, "doc_id") == [(600,)]


def test_boilerplate_does_not_inflate_candidate_pairs(spark, searched):
    boilerplate = generate_text("phrase", 9)
    items = [
        (n, f"{boilerplate} {generate_text(('item', n), 30, 'de')}") for n in range(50)
    ]
    texts = [f"{generate_text(n, 20, 'es')} {boilerplate}" for n in range(40)] + [
        items[3][1]
    ]
    matches = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert collect_sorted(matches, "doc_id", "item_id", "similarity") == [(40, 3, 1)]
    candidate_pairs = {
        (passage.doc_id, seed.item)
        for passage in searched.passages
        for seed in searched.seeds
        if seed.seed in passage.seeds
    }
    assert len(candidate_pairs) < 5


def test_detects_text_shared_by_many_items_when_it_meets_threshold(spark):
    def make_variant(variant_id: int) -> str:
        return " ".join(
            word if i % 5 else f"{variant_id}x{i}"
            for i, word in enumerate(BENCHMARK_WORDS)
        )

    context = generate_text("context", 13, "es")
    items = [(n, make_variant(n)) for n in range(20)]
    items += [(n, f"{context} {generate_text(n, 30, 'de')}") for n in range(20, 40)]
    matches = find_contamination(
        make_documents(spark, [make_variant(99), context]), make_benchmark(spark, items)
    )
    assert collect_sorted(matches, "doc_id", "item_id") == [
        (n // 20, n) for n in range(40)
    ]


def test_long_item_does_not_widen_passages_for_short_items(spark, searched):
    essay = generate_text("essay", 5000, "de").split()
    excerpt = " ".join(essay[3000:3030])
    texts = [
        f"{generate_text('a', 4000, 'es')} {BENCHMARK_TEXT} {generate_text('b', 4000, 'es')}",
        f"x {excerpt} x {BENCHMARK_TEXT}",
    ]
    items = make_benchmark(spark, [(0, BENCHMARK_TEXT), (1, " ".join(essay))])
    matches = find_contamination(make_documents(spark, texts), items)
    assert collect_sorted(matches, "doc_id", "item_id", "score", "start") == [
        (0, 0, 80, texts[0].index(BENCHMARK_TEXT)),
        (1, 0, 80, texts[1].index(BENCHMARK_TEXT)),
        (1, 1, 60, 2),
    ]
    passage_word_count = sum(
        len(passage.words) for passage in searched.passages if passage.doc_id == 0
    )
    assert passage_word_count <= 10 * len(BENCHMARK_WORDS)


def test_job_matches_all_pairs_alignment(spark, small_snapshot):
    def hash_words(text: str) -> np.ndarray:
        return np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", text.casefold())]
        )

    doc_hashes = {
        doc_id: hash_words(text)
        for doc_id, text in read_texts_by_id(small_snapshot).items()
    }
    benchmark_rows = read_table_rows(small_snapshot, "benchmark")
    item_hashes = {row["item_id"]: hash_words(row["text"]) for row in benchmark_rows}
    expected = [
        (doc_id, item_id, score)
        for doc_id, doc in doc_hashes.items()
        for item_id, item in item_hashes.items()
        if (score := align(item, doc).score) >= min(max(len(item), 16), 26)
    ]
    matches = jobs.benchmark_contamination(spark, small_snapshot)
    assert expected and collect_sorted(matches, "doc_id", "item_id", "score") == sorted(
        expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    essay = generate_text("essay", 1500)
    long_text = generate_text("long", 250_000, "de")
    items = [
        (None, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (2, None),
        (3, ""),
        (4, "two words"),
        (5, essay),
    ]
    rows = [
        (None, BENCHMARK_TEXT),
        (1, None),
        (2, ""),
        (3, "two words"),
        (3, "two words"),
    ]
    rows += [
        (4, f"{BENCHMARK_TEXT} {BENCHMARK_TEXT}"),
        (4, f"{BENCHMARK_TEXT} {BENCHMARK_TEXT}"),
        (4, "clean"),
        (5, f"{long_text} {essay}"),
    ]
    docs, items = map(
        with_clashing_columns,
        (make_documents(spark, rows), make_benchmark(spark, items)),
    )
    assert collect_sorted(
        find_contamination(docs, items), "doc_id", "item_id", "similarity", "start"
    ) == [
        (None, None, 1, 0),
        (None, 1, 1, 0),
        (4, None, 1, len(BENCHMARK_TEXT) + 1),
        (4, 1, 1, len(BENCHMARK_TEXT) + 1),
        (5, 5, 1, len(long_text) + 1),
    ]
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_sorted(clean_docs, "doc_id", "text") == [*rows[1:5], (4, "clean")]


@pytest.mark.parametrize(
    "texts, items", [([], [(0, BENCHMARK_TEXT)]), ([BENCHMARK_TEXT], [])]
)
def test_empty_input_produces_no_matches(spark, texts, items):
    clean_docs = decontaminate(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert [row.text for row in clean_docs.collect()] == texts
