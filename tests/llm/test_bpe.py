"""Tests comparing byte-pair encoding and decoding with the reference `tokenizers` library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridelake.llm import bpe, jobs
from stridelake.llm.texts import WordCache
from stridelake.session import create_dataframe
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tests.samples import sha256

FRAGMENTS = [
    *"aA'stΣςİßé1²_!<|>\x00\x1c\x85\xa0\u2028\u3000\u0301\u0323\ufeff😀中각\u1161 \t\r\n",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "  ",
        "aaaa",
        "the",
        "ing",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = jobs.tokenizer_file(request.param)
    return bpe.BytePairCodec.from_file(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def lossless():
    return bpe.BytePairCodec.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))


def assert_matches_reference(tokenizer_pair, texts: list[str]) -> None:
    codec, reference = tokenizer_pair
    expected_ids = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode_texts([text.encode() for text in texts], codec.word_cache())
    assert ids.to_pylist() == expected_ids
    expected_texts = reference.decode_batch(expected_ids, skip_special_tokens=False)
    assert codec.decode_lists(ids).to_pylist() == expected_texts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_edge_case_texts_match_reference(both, texts):
    assert_matches_reference(both, texts)


def test_common_script_characters_match_reference(both):
    code_points = [
        *range(0x530),
        *range(0x1E00, 0x2070),
        *range(0x3000, 0x3100),
        *range(0xFF00, 0xFFEF),
    ]
    assert_matches_reference(both, [f"A{chr(cp)}b {chr(cp)}'s" for cp in code_points])


def test_long_words_and_texts_match_reference(both):
    assert_matches_reference(
        both,
        [
            "a" * 100_001,
            generate_text(1, 30_000).replace(" ", ""),
            generate_text(2, 100_000),
        ],
    )


def test_job_digests_match_reference(spark, small_snapshot):
    reference = Tokenizer.from_file(str(jobs.tokenizer_file(jobs.BPE_FILE)))
    expected = []
    for doc_id, text in sorted(read_texts_by_id(small_snapshot).items()):
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted(jobs.bpe_round_trip(spark, small_snapshot)) == expected


def in_two_steps(docs, codec):
    return bpe.decode(bpe.encode(docs, codec), codec)


@pytest.mark.parametrize("round_trip", [bpe.round_trip, in_two_steps])
def test_round_trip_handles_edge_cases_and_preserves_columns(
    spark, lossless, round_trip
):
    rows = [
        (None, " x\n\ny "),
        (1, ""),
        (2, None),
        (3, "é😀"),
        (3, "é😀"),
        (4, generate_text(3, 300_000)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = round_trip(docs, lossless)
    assert result.columns == [*docs.columns, "decoded_text"]
    assert collect_sorted(result, "doc_id", "decoded_text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert round_trip(docs.limit(0), lossless).collect() == []


def test_decode_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark, lossless):
    rows = [(0, None), (1, []), (2, [64, None, -5, 10**6, 65]), (3, [127])]
    decoded = bpe.decode(
        create_dataframe(spark, rows, "n int, token_ids array<int>"), lossless
    )
    assert collect_sorted(decoded, "n", "decoded_text") == [
        (0, ""),
        (1, ""),
        (2, "ab"),
        (3, "\ufffd"),
    ]
    assert lossless.decode_lists(pa.array([[]], pa.list_(pa.int32()))).to_pylist() == [
        ""
    ]


def test_word_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(WordCache, "CAPACITY", 2)
    cache = WordCache(bytes.upper)
    assert [cache[word] for word in (b"a", b"b", b"c", b"d" * 99)][:3] == [
        b"A",
        b"B",
        b"C",
    ]
    assert list(cache) == [b"c"]


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unknown_tokenizer_component(part):
    definition = json.loads(
        jobs.tokenizer_file(jobs.BPE_FILE).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="Unknown"):
        bpe.BytePairCodec({**definition, part: {"type": "Metaspace"}})
