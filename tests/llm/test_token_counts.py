"""Tests for WordPiece counts against a longest-match-first reference and the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stridelake.llm import jobs
from stridelake.llm.token_counts import (
    COUNT_COLUMNS,
    WordPieceAutomaton,
    count_tokens,
    read_word_pieces,
)
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents, read_texts_by_id, with_clashing_columns

WORD_PIECES_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)


def reference_token_count(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int | None:
    count, candidates = 0, initial_pieces
    while word:
        matches = [piece for piece in candidates if word.startswith(piece)]
        if not matches:
            return None
        word, count, candidates = (
            word[max(map(len, matches)) :],
            count + 1,
            continuation_pieces,
        )
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    WORD_PIECES_STRATEGY,
    WORD_PIECES_STRATEGY,
    st.sets(st.sampled_from("abc")),
    st.lists(st.text("abc", max_size=14)),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, letters, words
):
    initial_pieces, continuation_pieces = (
        initial_pieces | letters,
        continuation_pieces | letters,
    )
    automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
    for word in [
        *words,
        *(piece[:-1] + word for piece in initial_pieces for word in words),
    ]:
        assert automaton.count(word) == reference_token_count(
            word, initial_pieces, continuation_pieces
        )


def test_word_piece_counts_job_matches_tokenizers_library(spark, medium_snapshot):
    pieces = ["[UNK]", *read_word_pieces(jobs.tokenizer_file(jobs.WORD_PIECE_FILE))]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = read_texts_by_id(medium_snapshot)
    expected = [
        (doc_id, len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for doc_id, encoding in zip(texts, tokenizer.encode_batch(list(texts.values())))
    ]
    assert collect_sorted(jobs.word_piece_counts(spark, medium_snapshot)) == sorted(
        expected
    )


@pytest.fixture
def automaton(tmp_path):
    (tmp_path / "pieces.txt").write_text("a\nabcdx\n!\n##a\n##b\n##c\n##cdy\n##dz\n")
    return WordPieceAutomaton.from_pieces(read_word_pieces(tmp_path / "pieces.txt"))


def test_counts_tokens_in_edge_case_rows_and_preserves_columns(spark, automaton):
    rows = [
        (None, "abcdz!"),
        (1, None),
        (2, ""),
        (3, "abq a😀\u3000a"),
        (4, "a"),
        (4, "a"),
    ]
    docs = with_clashing_columns(make_documents(spark, [*rows, (5, "a" * 1_500_000)]))
    counts_df = count_tokens(docs, automaton)
    assert set(counts_df.columns) == {*docs.columns, *COUNT_COLUMNS}
    assert collect_sorted(counts_df, "doc_id", *COUNT_COLUMNS) == [
        (None, 2, 5, 0),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 3, 3, 2),
        (4, 1, 1, 0),
        (4, 1, 1, 0),
        (5, 1, 1_500_000, 0),
    ]


def test_empty_input_returns_no_rows(spark, automaton):
    assert count_tokens(make_documents(spark, []), automaton).collect() == []
