"""Tests for warehouse tables: atomic writes, upserts, retries, and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from stridelake.session import create_dataframe, checkpoint_rows, get_shared_folder
from stridelake.sources.tables import MAX_MERGED_PARTS, MissingTableError, Table
from tests.comparing import collect_sorted


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_dataframe(spark, rows, "k int, v string")


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table on each call to simulate a separate process."""
    return lambda **options: Table(spark, str(tmp_path / "table"), **options)


def test_table_is_missing_before_first_write_and_after_drop(open_table, pairs):
    with pytest.raises(MissingTableError):
        open_table().read()
    open_table().add(pairs((1, "a")))
    assert open_table().exists()
    open_table().drop()
    assert not open_table().exists()
    assert open_table(schema="k int, v string").read().isEmpty()


def test_previous_version_remains_readable_after_replace(open_table, pairs):
    previous_df = open_table().replace(pairs((1, "a")))
    open_table().replace(previous_df.selectExpr("k + 1 AS k", "v"))
    assert collect_sorted(previous_df) == [(1, "a")]
    assert collect_sorted(open_table().read()) == [(2, "a")]


@pytest.mark.parametrize("write", [Table.replace, Table.add])
def test_partially_failed_write_leaves_table_unchanged(spark, open_table, pairs, write):
    open_table().replace(pairs((1, "a")))
    four_partition_df = spark.range(0, 4, 1, 4)
    failing_df = four_partition_df.selectExpr(
        "INT(id) AS k", "IF(id = 3, raise_error('x'), '') AS v"
    )
    with pytest.raises(SparkRuntimeException):
        write(open_table(), failing_df)
    assert collect_sorted(open_table().read()) == [(1, "a")]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(open_table, pairs):
    options = {"key": ["k"], "inherited": pairs((1, "old"), (2, "old"), (None, "old"))}
    open_table(**options).add(pairs((2, "first"), (3, "first")))
    open_table(**options).add(pairs((3, None), (None, "second")))
    expected = [(None, "second"), (1, "old"), (2, "first"), (3, None)]
    assert collect_sorted(open_table(**options).read()) == expected
    assert open_table().unused_folders() == []

    open_table(**options).compact()
    assert collect_sorted(open_table(key=["k"]).read()) == expected
    assert len(open_table().unused_folders()) == 2


def test_retried_load_replaces_first_attempt(open_table, pairs):
    open_table().add(pairs((1, "a")), "monday")
    open_table().add(pairs((2, "b")), "2025-03-04")
    open_table().add(pairs((2, "b"), (3, "c")), "2025-03-04")
    assert collect_sorted(open_table().read()) == [(1, "a"), (2, "b"), (3, "c")]
    assert open_table().has_load("2025-03-04") and not open_table().has_load("tuesday")


def test_parts_merged_on_read_stay_bounded_after_many_upserts(open_table, pairs):
    expected = {}
    for i in range(20):
        expected |= (updates := {i % 7: str(i), 100 + i: "new"})
        open_table(key=["k"]).add(pairs(*updates.items()), f"load{i}")
        folders = {
            Path(uri).parent for uri in open_table(key=["k"]).read().inputFiles()
        }
        assert len(folders) <= MAX_MERGED_PARTS
    open_table(key=["k"]).add(pairs((0, "a very late retry")), "load0")
    assert dict(collect_sorted(open_table(key=["k"]).read())) == expected


def test_deleted_rows_do_not_reappear_when_parts_are_merged(open_table, pairs):
    options = {"inherited": pairs(*((key, "old") for key in range(8)), (0, "old"))}
    for key in range(6):
        delete_keys_df = pairs((key, None), (key - 2, None)).select("k")
        open_table(**options).add(pairs((key, "new")), retiring=delete_keys_df)
    assert collect_sorted(open_table(**options).read()) == [
        (4, "new"),
        (5, "new"),
        (6, "old"),
        (7, "old"),
    ]


def test_compaction_preserves_partitioning(open_table, pairs):
    open_table().replace(pairs((1, "a")), partition_by=["k"])
    open_table().add(pairs((2, "b")))
    compacted_df = open_table().compact()
    assert collect_sorted(compacted_df) == [(1, "a"), (2, "b")]
    assert {Path(uri).parent.name for uri in compacted_df.inputFiles()} == {
        "k=1",
        "k=2",
    }


def test_cleanup_deletes_only_unused_folders_from_current_run(
    open_table, pairs, tmp_path
):
    other_run_folder = tmp_path / "table" / "00000000-earlier"
    other_run_folder.mkdir(parents=True)
    for value in "ab":
        open_table().replace(pairs((1, value)))
    assert (
        open_table().free_replaced()
        == open_table().unused_folders()
        == [str(other_run_folder)]
    )
    assert collect_sorted(open_table().read()) == [(1, "b")]


def test_checkpoint_files_are_written_to_shared_folder(spark, pairs):
    files = [
        Path(uri.removeprefix("file://"))
        for uri in checkpoint_rows(pairs((1, "a"))).inputFiles()
    ]
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    assert files and all(file.is_relative_to(folder) for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
