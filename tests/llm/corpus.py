"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.session import create_dataframe

SYLLABLES = {
    "en": "th he in er an re nd ing ly wh ea".split(),
    "de": "sch ei ung keit ach zu ü ö pf tz".split(),
    "es": "ción ñ que os ll ado í ja rr ue".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "arrival blob digest edits fingerprint found item key lang_pred n_tokens offset original part "
    "payload root row row_key score secrets shard size sketch slot spans token_ids words"
).split()


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    rng = random.Random(str(seed))
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, or from texts numbered from zero."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_dataframe(spark, pairs, "doc_id bigint, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    clashing_columns = {name: F.lit("extra") for name in CLASHING_NAMES}
    return rows.withColumns({**clashing_columns, "odd.name": F.lit(None)})


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }
