"""Tests for data quality checks, the check suite, and validation before publishing."""

import re
from collections import Counter

import pytest

from stridelake.jobs.checks import quality_suite
from stridelake.models.build import read_stored_models
from stridelake.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Unique,
    RowCheckObserver,
    evaluate,
)
from stridelake.quality.publish import ChecksFailedError, publish_deviations
from stridelake.quality.suite import SUITE, run_suite
from stridelake.session import create_dataframe
from stridelake.sources.snapshot import STATE_SETTING, Snapshot
from tests import odd_tables
from tests.comparing import assert_same_rows, get_final_plan, collect_sorted
from tests.samples import make_activity_row, march_date, make_staged_activity


@pytest.fixture
def numbers(spark):
    return create_dataframe(
        spark, [(n,) for n in (None, None, 0, 1, 1, 1, 2, 3, 3)], "n int"
    )


@pytest.mark.parametrize(
    "check, failures",
    [
        (NotNull("n"), [(None,), (None,)]),
        (Unique("n"), [(1, 3), (3, 2)]),
        (Unique("n", where="n > 1"), [(3, 2)]),
        (AcceptedRange("n", 1, 2), [(0,), (3,), (3,)]),
        (AcceptedRange("n", minimum=1), [(0,)]),
        (AcceptedRange("n", maximum=3), []),
        (AcceptedValues("n", (0, 1)), [(2, 1), (3, 2)]),
    ],
    ids=repr,
)
def test_check_returns_expected_failures(numbers, check, failures):
    assert collect_sorted(check.failures(numbers)) == failures


def test_accepted_range_requires_at_least_one_bound():
    with pytest.raises(ValueError):
        AcceptedRange("n")


def test_all_35_checks_are_reported_even_for_empty_models(spark, empty_snapshot):
    report = quality_suite(spark, empty_snapshot).collect()
    assert {(row.rows_tested, row.failures, row.passed) for row in report} == {
        (0, 0, True)
    }
    check_counts = Counter(row.check_name for row in report)
    assert check_counts == {
        "not_null": 24,
        "unique": 5,
        "accepted_range": 5,
        "accepted_values": 1,
    }


def test_suite_runs_remaining_checks_after_failure(numbers, warehouse):
    checks = (NotNull("n"), Unique("n"), AcceptedRange("n", 1, 2, where="n IN (1, 2)"))
    result = run_suite({"m": numbers}, warehouse["report"], {"m": checks})
    assert (result.failed, result.exit_code) == (["m.n not_null", "m.n unique"], 1)
    assert collect_sorted(warehouse["report"].read().drop("model", "column_name")) == [
        ("accepted_range", 4, 0, True),
        ("not_null", 9, 2, False),
        ("unique", 9, 2, False),
    ]
    assert (
        run_suite({"m": numbers.limit(0)}, warehouse["report"], {"m": checks}).exit_code
        == 0
    )


def test_suite_reads_only_key_columns_from_marts(spark, odd_snapshot, monkeypatch):
    reports = []

    def evaluate_and_record(*args):
        reports.append(evaluate(*args))
        return reports[-1]

    monkeypatch.setattr("stridelake.quality.suite.evaluate", evaluate_and_record)
    quality_suite(spark, odd_snapshot)
    assert Counter(
        re.findall("ReadSchema: struct<(.*)>", get_final_plan(*reports))
    ) == {
        "user_day_id:string": 4,
        "metric_date:date": 1,
        # The sleep view is not materialized, so its metrics cannot be observed during a write.
        "id:bigint,sleepday:string": 1,
    }


def test_suite_report_matches_scan_of_stored_models(
    spark, odd_snapshot, configure, tmp_path
):
    configure(STATE_SETTING, tmp_path)
    report_df = quality_suite(spark, odd_snapshot)
    stored_models = read_stored_models(
        Snapshot(spark, odd_snapshot).warehouse("raw_activity", "raw_sleep")
    )
    assert_same_rows(report_df, evaluate(stored_models, SUITE))


def test_observed_write_reports_nulls_duplicates_and_filtered_checks(
    numbers, warehouse
):
    checks = {"m": (NotNull("n"), Unique("n"), AcceptedRange("n", 1, 2, where="n > 0"))}
    observer = RowCheckObserver(checks)
    model_names = ("m", "unchecked")
    stored_models = {
        name: warehouse[name].replace(observer.watch(name, numbers))
        for name in model_names
    }
    assert collect_sorted(
        evaluate(stored_models, checks, observer.counted()).drop("model", "column_name")
    ) == [
        ("accepted_range", 6, 2, False),
        ("not_null", 9, 2, False),
        ("unique", 9, 2, False),
    ]


def test_every_row_is_published_or_withheld_with_a_reason(spark, warehouse):
    rows = odd_tables.build_edge_case_tables()["raw_activity"]
    published_df = publish_deviations(
        make_staged_activity(spark, rows, "landed_at"), warehouse
    )
    withheld_counts = dict(
        warehouse["withheld_activity"].read().groupBy("reason").sum("copies").collect()
    )
    assert set(withheld_counts) == {
        "bad_user",
        "bad_date",
        "out_of_range",
        "superseded",
        "no_baseline",
    }
    assert published_df.count() + sum(withheld_counts.values()) == len(rows)


def test_failed_check_leaves_published_rows_unchanged(spark, warehouse):
    def publish(steps: int) -> None:
        staged_df = make_staged_activity(
            spark, [make_activity_row(1, march_date(1), steps)], "landed_at"
        )
        publish_deviations(
            staged_df, warehouse, [AcceptedRange("total_steps", maximum=10)]
        )

    publish(10)
    with pytest.raises(ChecksFailedError, match="total_steps accepted_range"):
        publish(11)
    assert collect_sorted(warehouse["published_deviation"].read(), "total_steps") == [
        (10,)
    ]
