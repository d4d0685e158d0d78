"""Tests for passing text to Python workers: bounded slices, no shuffle and code serialisation."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from stridelake.llm import jobs
from stridelake.llm.golay import GolayKeys
from stridelake.llm.texts import SLICE_BYTES, slices
from tests.comparing import get_final_plan


def test_slices_keep_texts_intact_and_end_after_oversized_text():
    sizes = [0, 1, 3 * SLICE_BYTES, 0, SLICE_BYTES // 2, SLICE_BYTES // 2, 5]
    texts = pa.array([b"x" * size for size in sizes])
    assert list(slices(texts)) == [slice(0, 3), slice(3, 6), slice(6, 7)]
    assert list(slices(texts[:0])) == []


def test_token_counting_prunes_columns_and_avoids_shuffle(spark, small_snapshot):
    plan = get_final_plan(jobs.word_piece_counts(spark, small_snapshot))
    assert "struct<doc_id:bigint,text:string>" in plan
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_pickled_task_runs_without_library_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda: len(GolayKeys(0).keys(pa.array([1]).to_numpy())[0])
    )
    worker_script = (
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)(), *sys.modules)"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=pickled_task, cwd=tmp_path
    )
    assert stdout.startswith(b"3 ") and b"stridelake" not in stdout
