"""Job entry points that take `(spark, data_dir)` and run corpus operators with production settings.

The snapshot in `data_dir` contains the Parquet tables `documents` (doc_id, text, lang), `benchmark`
(item_id, text) and `pages` (page_id, url, html). When an operator produces texts, ids or files, its
job reports their counts and digests so that runs can be compared.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import bpe, language, pii, secret_scan, spans, token_counts, warc
from stridelake.llm.decontamination import find_contamination
from stridelake.llm.sharding import plan_shards
from stridelake.llm.simhash import near_duplicate_groups
from stridelake.session import new_scratch_path, checkpoint_rows, apply_tuning
from stridelake.sources.snapshot import Snapshot

NUM_SHARDS = 8
BPE_FILE = "word_bpe_49k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
NUM_FOLDS = 5

# Reference query (DuckDB dialect) for the expected output of `warc_round_trip`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
judged AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM judged
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_tuning(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of `name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise LookupError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def secret_ledger(spark: SparkSession, data_dir: str) -> secret_scan.SecretLedger:
    """Open the ledger in the session's state directory, or a new one if none is configured."""
    return secret_scan.SecretLedger(
        spark, Snapshot(spark, data_dir).state_folder("secret_ledger")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that copy a benchmark item, and report the item, score and match position."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight contiguous shards of similar byte size."""
    return plan_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "offset",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(tokenizer_file(BPE_FILE))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), codec).selectExpr(
        "doc_id",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of each document's PII and of the terms that could disclose it."""
    sanitised = pii.sanitise(read_table(spark, data_dir, "documents"))
    detected_spans = F.col("spans")
    return sanitised.select(
        "doc_id",
        *_span_report(detected_spans, [pattern.kind for pattern in pii.PII_PATTERNS]),
        *_span_counts(detected_spans, [pii.GENERALISED, pii.REMOVED]),
        F.sha2(F.coalesce("sanitised_text", F.lit("")), 256).alias("sanitised_sha256"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    pieces = token_counts.read_word_pieces(tokenizer_file(WORD_PIECE_FILE))
    automaton = token_counts.WordPieceAutomaton.from_pieces(pieces)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), automaton
    )
    return counts.select("doc_id", *token_counts.COUNT_COLUMNS)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets. Scans are incremental if a state directory is configured."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secret_scan.scan_secrets(docs, secret_ledger(spark, data_dir))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return scanned.select("doc_id", *_span_report(F.col("secrets"), kinds), "blob")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and report record metadata and payload metrics."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    metrics = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(metrics)
    record_metadata = records.select(
        "page_id", "record_type", "record_id", "refers_to_record", *metrics
    )
    resolved = warc.resolve_revisits(checkpoint_rows(record_metadata), list(metrics))
    return resolved.select("page_id", *metrics, "record_type", "refers_to")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _span_counts(detected_spans: Column, kinds: Sequence[str]) -> list[Column]:
    return [
        F.size(spans.filter_by_kind(detected_spans, [kind]))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in kinds
    ]


def _span_report(detected_spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    formatted_base_spans = spans.format_spans(
        spans.filter_by_kind(detected_spans, base_kinds)
    )
    return [
        *_span_counts(detected_spans, base_kinds),
        F.sha2(formatted_base_spans, 256).alias("base_sha256"),
        spans.format_spans(detected_spans).alias("spans"),
    ]
