"""Tests for language identification, including GRU gradients and held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.llm import gru, jobs
from stridelake.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
    detect_language_spans,
)
from stridelake.session import create_dataframe
from tests.comparing import get_final_plan, collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def make_labelled_texts(spark, rows):
    return create_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return make_labelled_texts(
        spark, [*rows, (None, "xx"), ("", "xx"), ("123", "xx"), ("unlabelled", None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(param.astype(np.float64) for param in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(3, size=(4, 6))
    labels = np.array([0, 1, 2, 1])
    windows[1, 4:] = gru.PADDING

    def compute_loss() -> float:
        true_class_probs = gru.predict_proba(network, windows)[:, labels, np.arange(4)]
        return -np.log(true_class_probs[windows.T != gru.PADDING]).mean()

    for weights, gradients in zip(
        network, gru.compute_gradients(network, windows, labels)
    ):
        assert gradients.any()
        for index in zip(*np.nonzero(gradients)):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-6
            )
            weights[index] -= 1e-7


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(2, 4, np.random.default_rng(2))
    baseline, first_changed, last_changed = gru.predict_proba(
        network, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]])
    ).transpose(2, 0, 1)
    assert (baseline != first_changed).all() and (baseline != last_changed).all()
    padded = gru.predict_proba(
        network, np.array([[1, 2, 3, gru.PADDING, gru.PADDING]])
    )[..., 0]
    assert padded[:3] == pytest.approx(baseline, abs=1e-6) and not padded[3:].any()


def test_identifies_language_of_held_out_documents(spark, medium_snapshot):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(medium_snapshot, "documents")
    }
    predictions = jobs.language_predictions(spark, medium_snapshot).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_training_ignores_row_order_and_duplicates(examples, model):
    shuffled = (
        examples.union(examples.filter("lang = 'de'"))
        .orderBy(F.hash("text"))
        .repartition(5)
    )
    retrained = fit_language_model(shuffled, steps=60)
    assert retrained.languages == model.languages == ["de", "en", "es"]
    assert all(map(np.array_equal, retrained.network, model.network))


def test_identify_language_handles_edge_cases_and_preserves_columns(spark, model):
    # The long text switches to Spanish only after the first 100,000 characters.
    long_text = (
        f"{generate_text('a', 20_000, 'en')} {generate_text('b', 200_000, 'es')}"
    )
    german = generate_text("c", 20, "de")
    rows = [
        (None, german),
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, german),
        (4, german),
        (5, long_text),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    predictions = identify_language(docs, model)
    assert predictions.columns == docs.columns
    _, languages, scores = zip(
        *collect_sorted(predictions, "doc_id", "lang_pred", "score")
    )
    assert languages == ("de", "und", "und", "und", "de", "de", "es")
    assert scores[1:4] == (0, 0, 0) and scores[0] == scores[4] == scores[5] > 0.8
    assert identify_language(docs.limit(0), model).collect() == []


def test_splits_multilingual_text_at_language_boundaries(spark, model):
    languages = ["de", "es", "en", "de"]
    segments = [
        f"{generate_text(seed, 120, lang)} " for seed, lang in enumerate(languages)
    ]
    spans = (
        detect_language_spans(make_documents(spark, ["".join(segments)]), model)
        .first()
        .language_spans
    )
    span_languages, starts, ends = map(list, zip(*spans))
    assert span_languages == languages and starts == [0, *ends[:-1]]
    assert ends == pytest.approx(np.cumsum([*map(len, segments)]).tolist(), abs=30)


def test_edge_case_rows_produce_one_full_span_or_none(spark, model):
    german = f"😀 {generate_text('c', 40, 'de')}"
    long_text = generate_text("b", 50_000, "es")
    rows = [
        (None, german),
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, german),
        (4, german),
        (5, long_text),
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "language_spans", F.lit(0)
    )
    docs_with_spans = detect_language_spans(docs, model)
    assert docs_with_spans.columns == docs.columns and docs_with_spans.count() == len(
        rows
    )
    assert collect_sorted(
        docs_with_spans.select("doc_id", F.inline("language_spans"))
    ) == [
        *((doc_id, "de", 0, len(german)) for doc_id in (None, 4, 4)),
        (5, "es", 0, len(long_text)),
    ]
    assert detect_language_spans(docs.limit(0), model).collect() == []


def test_filter_keeps_only_texts_mostly_in_an_allowed_language(spark, model):
    monolingual_texts = [generate_text("d", 50, lang) for lang in ("en", "de", "es")]
    docs = with_clashing_columns(
        make_documents(
            spark, [*monolingual_texts, " ".join(monolingual_texts), None, "42"]
        )
    )
    filtered_docs = filter_by_language(docs, model)
    assert collect_sorted(filtered_docs) == collect_sorted(docs.filter("doc_id < 3"))
    assert get_final_plan(filtered_docs).count("ArrowEvalPython") == 1
    assert collect_sorted(filter_by_language(docs, model, ["de"]), "doc_id") == [(1,)]


@pytest.mark.parametrize(
    "rows, wanted", [([], ("und", 0)), ([("only", "en")], ("en", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, wanted):
    model = fit_language_model(make_labelled_texts(spark, rows))
    docs = make_documents(spark, ["any text", None])
    assert collect_sorted(identify_language(docs, model).filter("doc_id = 0")) == [
        (0, "any text", *wanted)
    ]
    assert collect_sorted(filter_by_language(docs, model)) == [(0, "any text")]
    spans = detect_language_spans(docs, model).select(F.inline("language_spans"))
    assert collect_sorted(spans) == [(lang, 0, 8) for _, lang in rows]
