"""Tests for secret scanning and the scan ledger. All keys, tokens and passwords are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from stridelake.llm import jobs, spans
from stridelake.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    SecretLedger,
    redact_secrets,
    scan_secrets,
)
from stridelake.session import create_dataframe
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tests.samples import sha256

# Each value is (pattern, capture group to check, minimum length of that group).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def secrets_by_hand(text: str) -> str:
    findings = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return ",".join(
        span for _, span in sorted(findings, key=lambda finding: finding[0])
    )


@pytest.fixture
def ledger(spark, tmp_path):
    """Return a factory that reopens the same ledger on each call to simulate separate runs."""
    return lambda rules=RULES: SecretLedger(spark, str(tmp_path / "ledger"), rules)


def test_base_rules_match_reference_patterns(spark, ledger):
    rng = random.Random(1)
    parts = [
        *"=: \"'é😀-",
        "token",
        "API_Key",
        "ſecret",
        "AKIA",
        "Z9Z9Z9Z9",
        "0123456789ab",
        "abc",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    result_df = scan_secrets(make_documents(spark, texts), ledger(BASE_RULES))
    expected = [*map(secrets_by_hand, texts)]
    assert all(kind in "".join(expected) for kind in REFERENCE_PATTERNS)
    assert collect_sorted(
        result_df.select("doc_id", spans.format_spans("secrets"))
    ) == list(enumerate(expected))


def test_secret_spans_job_matches_reference(spark, medium_snapshot, python_steps):
    report_df = jobs.secret_spans(spark, medium_snapshot)
    expected = []
    for doc_id, text in sorted(read_texts_by_id(medium_snapshot).items()):
        formatted_spans = secrets_by_hand(text)
        counts = map(formatted_spans.count, REFERENCE_PATTERNS)
        expected.append(
            (doc_id, *counts, sha256(formatted_spans), formatted_spans, sha256(text))
        )
    assert collect_sorted(report_df) == expected and not python_steps(report_df)


def test_detects_common_secret_formats(spark, ledger):
    samples = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nA-b\nxyz\n-----END EC PRIVATE KEY-----",
        "web_token": f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}",
        "bearer": f"Bearer {'x' * 20}==",
        "url_login": "://nobody:nothing@",
        "service_token": f"ghp_{'x' * 36}",
    }
    docs = make_documents(spark, [f"é {sample} " for sample in samples.values()])
    result_df = scan_secrets(docs, ledger()).select(F.inline("secrets"))
    assert collect_sorted(result_df) == sorted(
        (kind, 2, 2 + len(sample)) for kind, sample in samples.items()
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    def make_history(*rows):
        return create_dataframe(spark, rows, "path string, version int, text string")

    def scan_incrementally(history_df, *rules) -> list[tuple]:
        entries_df = ledger(rules).update(history_df)
        return collect_sorted(
            entries_df.select(F.lower(F.hex("blob")), F.explode("rule_versions"))
        )

    pin = Rule("pin", "[0-9]{4}")
    longer_pin = Rule("pin", "[0-9]{6}")
    key = Rule("key", "key-x+")
    initial_rows = [("a", 1, "1234 key-x"), ("a", 2, "clean"), ("b", 1, "1234 key-x")]
    updated_df = make_history(*initial_rows, ("a", 3, "1234 key-x"), ("c", 1, "123456"))
    assert len(scan_incrementally(make_history(*initial_rows), pin, key)) == 4
    assert scan_incrementally(updated_df, pin, key) == [
        (sha256("123456"), rule.version) for rule in (key, pin)
    ]
    assert scan_incrementally(updated_df, pin, key) == []
    assert [
        version for _, version in scan_incrementally(updated_df, longer_pin, key)
    ] == [longer_pin.version] * 3

    result_df = scan_secrets(updated_df, ledger([longer_pin, key]))
    assert collect_sorted(
        result_df.select("path", "version", spans.format_spans("secrets"))
    ) == [
        ("a", 1, "key:5:10"),
        ("a", 2, ""),
        ("a", 3, "key:5:10"),
        ("b", 1, "key:5:10"),
        ("c", 1, "pin:0:6"),
    ]
    assert ledger().entries().count() == 6


def test_redacts_edge_case_rows_and_preserves_columns(spark, ledger):
    long_text = f"{generate_text(1, 200_000)} {'eyJ' * 100_000} token{' ' * 100_000}"
    nested_secret = f'😀 token = "{"ab" * 20}" end'
    rows = [
        (None, "f" * 24),
        (1, None),
        (2, ""),
        (3, nested_secret),
        (3, nested_secret),
        (4, long_text + "0" * 10**6),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    redacted_df = redact_secrets(docs, ledger())
    assert redacted_df.columns == scan_secrets(docs, ledger()).columns == docs.columns
    assert collect_sorted(redacted_df, "doc_id", "text", "blob") == [
        (None, "[SECRET]", "extra"),
        (1, None, "extra"),
        (2, "", "extra"),
        *[(3, '😀 [SECRET]" end', "extra")] * 2,
        (4, f"{long_text}[SECRET]", "extra"),
    ]


def test_empty_input_returns_no_rows(spark, ledger):
    assert scan_secrets(make_documents(spark, []), ledger()).collect() == []
