"""Tests that shards are contiguous, balanced and gapless regardless of input partitioning."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stridelake.llm import jobs
from stridelake.llm.sharding import plan_shards, write_shards
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents, read_texts_by_id, with_clashing_columns

EDGE_CASE_ROWS = [(2, "é"), (2, "é"), (2, ""), (None, "abc"), (1, None), (3, "😀" * 5)]


def reference_shard_plan(rows: list[tuple], num_shards: int) -> list[tuple]:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    row_stats = [
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_rows
    ]
    total_size = sum(size for _, size, _ in row_stats)
    global_offset = 0
    slots, offsets, plan = Counter(), Counter(), []
    for doc_id, size, checksum in sorted(
        row_stats, key=lambda row: (row[0] is not None, row)
    ):
        shard = (2 * global_offset + size) * num_shards // (2 * total_size)
        plan.append((doc_id, size, checksum, shard, slots[shard], offsets[shard]))
        slots[shard] += 1
        offsets[shard] += size
        global_offset += size
    return plan


def test_balanced_shards_job_matches_reference(
    spark, medium_snapshot, configure, python_steps
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    plan_df = jobs.balanced_shards(spark, medium_snapshot)
    expected = reference_shard_plan(list(read_texts_by_id(medium_snapshot).items()), 8)
    assert collect_sorted(plan_df.drop("law", "grown_shard")) == expected
    assert not python_steps(plan_df)

    sizes = [size for _, size in collect_sorted(plan_df.groupBy("shard").sum("size"))]
    max_row_size = max(row[1] for row in expected)
    assert len(sizes) == 8 and all(
        abs(size - sum(sizes) / 8) <= max_row_size for size in sizes
    )


def test_handles_nulls_ties_duplicates_and_clashing_columns(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted(
        plan_shards(docs, 3).drop("text_hash")
    ) == reference_shard_plan(EDGE_CASE_ROWS, 3)


def test_duplicate_rows_are_distributed_across_all_shards(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(7, "same")] * 900
    plan_df = plan_shards(make_documents(spark, rows), 4)
    assert collect_sorted(plan_df.drop("text_hash")) == reference_shard_plan(rows, 4)


def test_oversized_text_is_not_split_across_shards(spark):
    plan_df = plan_shards(make_documents(spark, ["a", "b" * 3_000_000, "c"]), 5)
    assert collect_sorted(plan_df, "shard", "slot") == [(0, 0), (2, 0), (4, 0)]


def test_empty_input_writes_no_shards_and_zero_shard_count_raises(spark, tmp_path):
    empty_df = make_documents(spark, [])
    plan_df = plan_shards(empty_df, 8)
    write_shards(empty_df, plan_df, str(tmp_path / "shards"))
    assert plan_df.isEmpty() and not list(tmp_path.glob("shards/shard=*"))
    with pytest.raises(ValueError):
        plan_shards(empty_df, 0)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(doc_id, "x" * (doc_id % 7)) for doc_id in range(10, 200)]
    docs = make_documents(spark, rows)
    write_shards(docs, plan_shards(docs, 3), str(tmp_path / "shards"))

    written_rows = []
    for shard_dir in sorted(tmp_path.glob("shards/shard=*")):
        files = sorted(shard_dir.glob("*.parquet"))
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert len(files) > 1 and [row["slot"] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert Counter(written_rows) == Counter(rows)


def test_writes_both_texts_when_id_size_and_checksum_collide(spark, tmp_path):
    rows = [(None, "buckeroo"), (None, "plumless")]
    assert len({zlib.crc32(text.encode()) for _, text in rows}) == 1
    docs = make_documents(spark, rows)
    path = str(tmp_path / "shards")
    write_shards(docs, plan_shards(docs, 2), path)
    assert collect_sorted(spark.read.parquet(path), "doc_id", "text") == rows
