"""Pipeline stages that prepare a training corpus, from raw documents to token ids.

Each stage takes `(spark, docs, sf_dir)` and processes the output of the previous stage. `sf_dir`
is the snapshot directory containing the `documents` and `benchmark` tables. Every stage except the
last returns the `documents` schema, and handles edge cases as documented by the operator it calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import bpe, jobs
from stridelake.llm.decontamination import decontaminate
from stridelake.llm.language import fit_language_model, filter_by_language
from stridelake.llm.secret_scan import redact_secrets
from stridelake.llm.simhash import drop_near_duplicates
from stridelake.session import checkpoint_rows, apply_tuning


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Null and empty texts are dropped. Filtering ignores a document's own label, even if it is null.
    """
    apply_tuning(spark)
    return filter_by_language(
        docs, fit_language_model(docs.filter(~jobs.is_held_out()))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    apply_tuning(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited benchmark item. Keep null and empty texts."""
    return decontaminate(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    redacted_df = redact_secrets(docs, jobs.secret_ledger(spark, sf_dir))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a hash of the decoded text. Null texts have no tokens."""
    codec = bpe.BytePairCodec.from_file(jobs.tokenizer_file(jobs.BPE_FILE))
    return bpe.round_trip(docs, codec).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "BIGINT(size(token_ids)) AS n_tokens",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, checkpointing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_rows(stage(spark, docs, sf_dir))
    return docs
