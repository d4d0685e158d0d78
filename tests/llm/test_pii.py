"""Tests for PII and disclosing-term redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stridelake.llm import jobs, pii, spans
from stridelake.llm.pii import EntityPattern, entity_spans, sanitise
from tests.comparing import get_final_plan, collect_sorted
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tests.samples import sha256


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    values = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(v, 10)) for v in values) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_mentions(text: str) -> list[tuple[str, int, int]]:
    mentions = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(mentions, key=lambda span: span[1])


def listed(found: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in found)


def reference_term_spans(
    texts: list[str], min_texts: int = 1
) -> dict[str, list[tuple]]:
    """Return the disclosing-term spans for each text, using the default threshold."""

    def expand_forms(terms) -> set[str]:
        return {*terms, *(f"{term[:2]}*" for term in terms if len(term) > 2)}

    words, entity_terms = {}, {}
    for text in set(texts):
        mentions = reference_mentions(text)
        masked = text.lower()
        for _, start, end in mentions:
            masked = masked[:start] + " " * (end - start) + masked[end:]
        words[text], entity_terms[text] = list(re.finditer(r"[^\W_]+", masked)), {}
        for kind, start, end in mentions:
            value = (
                text[start:end].lower()
                if kind == "email"
                else str(extract_digits(text[start:end]))
            )
            entity_terms[text][kind, value] = {word[0] for word in words[text]}

    def get_pairs(text: str) -> list[tuple]:
        return [
            (entity, form)
            for entity, terms in entity_terms[text].items()
            for form in expand_forms(terms)
        ]

    form_counts = Counter(
        f for text in texts for f in expand_forms(re.findall(r"[^\W_]+", text.lower()))
    )
    entity_counts = Counter(entity for text in texts for entity in entity_terms[text])
    pair_counts = Counter(pair for text in texts for pair in get_pairs(text))
    support = Counter(pair for text in set(texts) for pair in get_pairs(text))

    def discloses(entity, form) -> bool:
        prior = entity_counts[entity] / len(texts)
        pmi = math.log(pair_counts[entity, form] / form_counts[form] / prior)
        return support[entity, form] >= min_texts and pmi > 0.9 * -math.log(prior)

    spans_by_text = {text: [] for text in texts}
    for text, word in (
        (text, word)
        for text in spans_by_text
        for word in words[text]
        if entity_terms[text]
    ):
        term = word[0]
        disclosed = [
            e
            for e, terms in entity_terms[text].items()
            if term in terms and discloses(e, term)
        ]
        if disclosed:
            is_safe = len(term) > 2 and not any(
                discloses(e, f"{term[:2]}*") for e in disclosed
            )
            spans_by_text[text].append(
                ("generalised" if is_safe else "removed", *word.span())
            )
    return spans_by_text


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    parts = [
        *"@.+- ()é😀a7",
        "a@b.c",
        "1.2",
        "255.",
        "256",
        "0000000000001",
        "4111 1111",
        "1" * 8,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    result_df = make_documents(spark, texts).select(
        "doc_id", spans.format_spans(entity_spans(F.col("text")))
    )
    expected = [reference_mentions(text) for text in texts]
    assert {span[0] for mentions in expected for span in mentions} == set(
        REFERENCE_PATTERNS
    )
    assert collect_sorted(result_df) == list(enumerate(map(listed, expected)))


def test_sanitise_with_min_texts_two_matches_reference(spark, medium_snapshot):
    texts = read_texts_by_id(medium_snapshot)
    # Add reposts so that some entities appear in a second distinct text.
    texts |= {
        -1 - doc_id: f"Reposted: {text}"
        for doc_id, text in texts.items()
        if doc_id % 3 == 0
    }
    term_spans = reference_term_spans(list(texts.values()), min_texts=2)
    sanitised_df = sanitise(make_documents(spark, list(texts.items())), min_texts=2)
    actual = dict(
        sanitised_df.select("doc_id", spans.format_spans(F.col("spans"))).collect()
    )
    assert any(term_spans.values()) and actual == {
        doc_id: listed(
            sorted(
                reference_mentions(text) + term_spans[text], key=lambda span: span[1]
            )
        )
        for doc_id, text in texts.items()
    }


def test_personal_data_spans_job_matches_reference(
    spark, medium_snapshot, python_steps
):
    texts = read_texts_by_id(medium_snapshot)
    term_spans = reference_term_spans(list(texts.values()))
    report_df = jobs.personal_data_spans(spark, medium_snapshot)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    assert (
        rows_by_id.keys() == texts.keys()
        and any(term_spans.values())
        and not python_steps(report_df)
    )
    for doc_id, text in texts.items():
        row, mentions = rows_by_id[doc_id], reference_mentions(text)
        assert row.base_sha256 == sha256(listed(mentions))
        assert row.spans == listed(
            sorted(mentions + term_spans[text], key=lambda span: span[1])
        )
        assert all(
            row[f"n_{kind}"] == listed(mentions).count(kind)
            for kind in REFERENCE_PATTERNS
        )


@pytest.fixture(scope="module")
def letters(spark):
    pii_texts = [
        "Write to Zyxwa, the harpist, at ann@example.com. ZYXWA says thanks.",
        "ANN@example.com is Zyxwa the harpist",
        *["Quorv is at bob@example.com"] * 3,
    ]
    clean_texts = [
        f"the harbour is at hand, write to say thanks {i}" for i in range(40)
    ]
    return make_documents(spark, [*pii_texts, *clean_texts, *["a drummer"] * 9])


def test_disclosing_terms_are_generalised_if_safe_otherwise_removed(letters):
    result_df = sanitise(letters, min_texts=2)
    assert collect_sorted(
        result_df.filter("doc_id IN (0, 1, 2, 5)"), "sanitised_text"
    ) == [
        ("Quorv is at [EMAIL]",),
        ("Write to [REMOVED], the ha*, at [EMAIL]. [REMOVED] says thanks.",),
        ("[EMAIL] is [REMOVED] the ha*",),
        ("the harbour is at hand, write to say thanks 0",),
    ]


def test_redacts_name_linked_to_entity_in_single_text(spark):
    clean_texts = [f"write to the office at number {i}" for i in range(40)]
    result_df = sanitise(
        make_documents(spark, ["Write to Quorv at bob@example.com", *clean_texts])
    )
    assert collect_sorted(result_df.filter("size(spans) > 0"), "sanitised_text") == [
        ("Write to [REMOVED] at [EMAIL]",)
    ]


def test_redacts_name_regardless_of_distance_from_email(spark):
    body = "thanks for the letter " * 500
    pii_texts = [
        f"Dear Zyxwa, {body} ann@example.com",
        "Dear Quorv, bob@example.com",
        f"Dear Quorv, {body} bob@example.com",
        f"bob@example.com {body} Quorv",
    ]
    clean_texts = [f"dear {i}, thanks for the letter" for i in range(40)]
    result_df = sanitise(make_documents(spark, pii_texts + clean_texts)).filter(
        "size(spans) > 0"
    )
    assert collect_sorted(result_df, "doc_id", "sanitised_text") == [
        (0, f"Dear [REMOVED], {body} [EMAIL]"),
        (1, "Dear [REMOVED], [EMAIL]"),
        (2, f"Dear [REMOVED], {body} [EMAIL]"),
        (3, f"[EMAIL] {body} [REMOVED]"),
    ]


def test_email_directory_pairs_span_partitions_and_exclude_common_terms(
    spark, monkeypatch
):
    captured_pairs = []
    original_disclosures = pii._disclosures

    def spy_disclosures(pairs_df, min_texts):
        captured_pairs.extend(
            pairs_df.withColumn("task", F.spark_partition_id()).collect()
        )
        return original_disclosures(pairs_df, min_texts)

    monkeypatch.setattr(pii, "_disclosures", spy_disclosures)
    entries = [f"member n{i} u{i}@example.com" for i in range(300)]
    texts = [" ".join(entries), *entries[:150], *["a member"] * 40]
    term_spans = reference_term_spans(texts)
    result_df = sanitise(make_documents(spark, texts)).select(
        "doc_id", spans.format_spans(F.col("spans"))
    )
    assert len(term_spans[texts[0]]) == len(entries) and collect_sorted(result_df) == [
        (
            doc_id,
            listed(
                sorted(
                    reference_mentions(text) + term_spans[text],
                    key=lambda span: span[1],
                )
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    directory_pairs = [
        pair for pair in captured_pairs if pair.digest.hex() == sha256(texts[0])
    ]
    assert len({pair.task for pair in directory_pairs}) > 1 and "member" not in {
        pair.form for pair in directory_pairs
    }
    # Addresses that appear only in the directory are scored as a single entity.
    assert len({pair.entity for pair in directory_pairs}) == 151


def test_term_occurrences_are_not_shuffled(letters, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffles = re.findall(
        r"Exchange hashpartitioning.*", get_final_plan(sanitise(letters))
    )
    assert shuffles and not any("term#" in keys for keys in shuffles)


def test_supports_custom_entity_patterns_and_taxonomy(letters):
    taxonomy = F.create_map(*map(F.lit, ["harpist", "musician", "drummer", "musician"]))
    name_patterns = [EntityPattern("name", "(?i)zyxwa")]
    result_df = sanitise(letters, name_patterns, generalise=lambda term: taxonomy[term])
    expected = "[REMOVED]@example.com is [NAME] the musician"
    assert collect_sorted(result_df.filter("doc_id = 1"), "sanitised_text") == [
        (expected,)
    ]


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = f"{'a' * 300_000} @ {'1 ' * 200_000} {'1.' * 3}{'9' * 100_000} {generate_text(1, 50_000)}"
    many_emails = " ".join(f"u{i}@example.com 😀" for i in range(20_000))
    # The phone number's digits also form a valid card number.
    ambiguous_text = "call +3056 9309 0259 04 now"
    rows = [
        (None, "10.0.0.1"),
        (1, None),
        (2, ""),
        (3, ambiguous_text),
        (3, ambiguous_text),
    ]
    docs = make_documents(
        spark, [*rows, (4, f"{long_text} a@{'b.' * 50_000}c"), (5, many_emails)]
    )
    result_df = sanitise(with_clashing_columns(docs), min_texts=2)
    assert collect_sorted(
        result_df.select("doc_id", F.size("spans"), "sanitised_text")
    ) == [
        (None, 1, "[IP]"),
        (1, 0, None),
        (2, 0, ""),
        *[(3, 2, "call [PHONE] now")] * 2,
        (4, 1, f"{long_text} [EMAIL]"),
        (5, 20_000, " ".join(["[EMAIL] 😀"] * 20_000)),
    ]


def test_redacts_disclosing_terms_in_edge_case_rows(spark):
    rows = [
        (None, "Quorv 10.0.0.1"),
        (1, None),
        (2, ""),
        *[(3, "😀 Zyxwa 10.0.0.2")] * 2,
    ]
    result_df = sanitise(with_clashing_columns(make_documents(spark, rows)))
    assert collect_sorted(result_df, "doc_id", "sanitised_text") == [
        (None, "[REMOVED] [IP]"),
        (1, None),
        (2, ""),
        *[(3, "😀 [REMOVED] [IP]")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents(spark, [])).collect() == []
