"""Tests for each corpus pipeline stage, using documents with one injected defect each."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stridelake.llm import jobs
from stridelake.session import create_dataframe
from tests.comparing import collect_sorted
from tests.llm.corpus import SYLLABLES, generate_text, with_clashing_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_DOCUMENTS = [
    (generate_text(seed, 400, lang), lang) for lang in SYLLABLES for seed in range(12)
]

# The password is a dummy value for this test.
EDGE_CASE_DOCUMENTS = {
    100: (None, "en"),
    101: ("", None),
    102: ("12345 !!!", "en"),
    103: CLEAN_DOCUMENTS[0],
    104: (f"{CLEAN_DOCUMENTS[1][0].upper()} more", "en"),
    105: (
        f"{generate_text('leak', 200)} {BENCHMARK_TEXT.replace(' ', ' so ', 2)}",
        "en",
    ),
    106: (f"{generate_text('key', 200)} password = not-a-real-one", None),
    107: (generate_text("long", 200_000, "de"), "de"),
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        *enumerate(CLEAN_DOCUMENTS),
        (5, CLEAN_DOCUMENTS[5]),
        (None, (generate_text("x", 99), "en")),
        *EDGE_CASE_DOCUMENTS.items(),
    ]
    rows = [(doc_id, text, lang, None, None) for doc_id, (text, lang) in documents]
    create_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(snapshot_dir / "documents.parquet")
    )
    benchmark_df = create_dataframe(
        spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(snapshot_dir / "benchmark.parquet"))
    return str(snapshot_dir)


def test_each_stage_affects_only_its_target_defects(spark, snapshot):
    docs = input_df = with_clashing_columns(
        jobs.read_table(spark, snapshot, "documents")
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs, snapshot).checkpoint()
        assert output_df.dtypes == input_df.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append([doc_id for (doc_id,) in collect_sorted(dropped_df)])
        docs = output_df
    assert dropped_ids == [[100, 101, 102], [5, 103, 104], [105], []]
    redacted_text = f"{generate_text('key', 200)} [SECRET]"
    changed_df = docs.join(input_df.select("text"), "text", "left_anti")
    assert collect_sorted(changed_df, "doc_id", "text", "n_chars") == [
        (106, redacted_text, len(redacted_text))
    ]


def test_pipeline_returns_token_ids_for_retained_documents(spark, snapshot):
    tokenizer = Tokenizer.from_file(str(jobs.tokenizer_file(jobs.BPE_FILE)))
    token_ids_by_doc = dict(
        collect_sorted(corpus_pipeline.run(spark, snapshot), "doc_id", "token_ids")
    )
    assert list(token_ids_by_doc) == [None, *range(len(CLEAN_DOCUMENTS)), 106, 107]
    assert (
        token_ids_by_doc[106]
        == tokenizer.encode(f"{generate_text('key', 200)} [SECRET]").ids
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input_and_all_null_rows(spark, snapshot, stage):
    assert (
        stage(spark, create_dataframe(spark, [], DOCUMENT_SCHEMA), snapshot).collect()
        == []
    )
    nulls_df = with_clashing_columns(
        create_dataframe(spark, [(None,) * 5] * 2, DOCUMENT_SCHEMA)
    )
    expected_counts = {
        corpus_pipeline.keep_known_languages: 0,
        corpus_pipeline.keep_one_of_each_group: 1,
    }
    assert len(stage(spark, nulls_df, snapshot).collect()) == expected_counts.get(
        stage, 2
    )
