"""Tests for span functions against Python string and regex operations."""

import operator
import random
import re
from itertools import accumulate

from pyspark.sql import functions as F

from stridelake.llm import spans
from stridelake.session import create_dataframe
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents


def test_prefix_scan_computes_cumulative_sums_for_short_arrays(spark):
    rows = [(length, list(range(3, 3 + length))) for length in range(35)]
    input_df = create_dataframe(spark, rows, "length int, numbers array<int>")
    result_df = input_df.withColumn(
        "numbers", spans.prefix_scan(F.col("numbers"), operator.add)
    )
    assert collect_sorted(result_df) == [
        (length, list(accumulate(numbers))) for length, numbers in rows
    ]


def test_spans_use_code_point_offsets_and_replace_merges_overlaps(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab1 é😀\ufeff\n", k=length)) for length in range(120)]
    patterns = {"x": "[ab]+", "y": "[b1😀]{2,3}"}
    text_col = F.col("text")
    spans_col = F.concat(*(spans.find(text_col, *item) for item in patterns.items()))
    spans_df = make_documents(spark, texts).withColumn(
        "found", spans.sort_spans(spans_col, list(patterns))
    )
    masked_col = spans.replace(
        text_col,
        spans_df.found,
        lambda span: F.repeat(F.lit("#"), span.end - span.start),
    )
    result_df = spans_df.select(
        "doc_id", spans.format_spans(spans_df.found), masked_col
    )

    for doc_id, formatted_spans, masked_text in result_df.collect():
        text = texts[doc_id]
        expected = sorted(
            (match.start(), kind, match.end())
            for kind, pattern in patterns.items()
            for match in re.finditer(pattern, text)
        )
        masked_offsets = {i for start, _, end in expected for i in range(start, end)}
        assert formatted_spans == ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in expected
        )
        assert masked_text == "".join(
            "#" if i in masked_offsets else char for i, char in enumerate(text)
        )
