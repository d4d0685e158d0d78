"""Tests for direct load: write modes, the manifest, and failures between data and manifest writes."""

import pytest

from stridelake.ingest import direct
from stridelake.ingest.landing import read_landed
from stridelake.models import adhoc
from tests.comparing import collect_sorted
from tests.samples import drop_files, march_date, sleep_csv


@pytest.fixture
def load(spark, warehouse):
    """Provide a loader that ingests a one-row sleep file per entry and returns all landed sleep minutes."""

    def run(minutes_by_file: dict[str, int], **options) -> list[int]:
        files = {
            f"sleep_{name}.csv": sleep_csv((1, march_date(1), n))
            for name, n in minutes_by_file.items()
        }
        direct.ingest(drop_files(spark, files), warehouse.reopened(), **options)
        return sorted(
            int(row.totalminutesasleep) for row in warehouse["sleep"].read().collect()
        )

    return run


def test_replace_append_and_fail_modes(load):
    assert load({"a": 1, "b": 2}, mode="fail") == [1, 2]
    assert load({"a": 1}, mode="append") == [1, 1, 2]
    with pytest.raises(direct.TableExistsError):
        load({"c": 3}, mode="fail")
    assert load({"a": 4, "B": 5}, last_file_wins=True) == [4]
    with pytest.raises(ValueError):
        load({"a": 1}, mode="merge")


def test_replace_preserves_rows_from_skipped_files(load):
    load({"a": 1, "b": 2}, use_manifest=True)
    assert load({"a": 1, "b": 3}, use_manifest=True) == [1, 3]


@pytest.mark.parametrize(
    "compacted", [(), ("ingest_manifest", "ingest_report", "sleep")]
)
def test_retry_is_idempotent_after_failure_before_manifest_write(
    load, monkeypatch, warehouse, compacted
):
    def raise_interrupted(report):
        raise InterruptedError

    options = {"mode": "append", "use_manifest": True}
    load({"a": 1}, **options)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(direct, "manifest_rows", raise_interrupted)
        load({"a": 1, "b": 2}, **options)
    assert collect_sorted(warehouse["ingest_manifest"].read(), "source_filename") == [
        ("sleep_a.csv",)
    ]
    for name in compacted:
        warehouse[name].compact()
    assert load({"a": 1, "b": 2}, **options) == [1, 2]
    assert load({"a": 1, "b": 2}, **options) == [1, 2]


def test_unrecognized_files_load_into_tables_named_by_filename(spark, warehouse):
    heart_rate_files = {
        "Heart Rate.csv": "Id,Value\n1,60\n",
        "heart-rate.csv": "Zone,Id\nlow,2\n",
    }
    direct.ingest(
        drop_files(spark, {**heart_rate_files, "weight.csv": "Kg\n70\n"}), warehouse
    )
    direct.ingest(drop_files(spark, {"weight.csv": "Kg\n71\n"}), warehouse)
    heart_rate_rows = collect_sorted(
        read_landed(warehouse, "heart_rate"), "Id", "Value", "Zone"
    )
    assert heart_rate_rows == [("1", "60", None), ("2", None, "low")]
    assert collect_sorted(read_landed(warehouse, "weight"), "Kg") == [("71",)]
    with pytest.raises(direct.TableExistsError, match="weight"):
        direct.ingest(
            drop_files(spark, {"Weight.csv": "Kg\n72\n"}), warehouse, mode="fail"
        )


def test_tables_from_unrecognized_files_are_queryable_and_replaced_independently(
    spark, warehouse
):
    files = {"Heart Rate.csv": "Id,Value,Id\n1,60,2\n", "weight.csv": "Kg,Day\n"}
    direct.ingest(drop_files(spark, files), warehouse)
    heart_rate_df, weight_df = (
        adhoc.query(warehouse, f"FROM {name}") for name in ("heart_rate", "WEIGHT")
    )
    assert (heart_rate_df.columns, collect_sorted(heart_rate_df)) == (
        ["Id", "Value"],
        [("1", "60")],
    )
    assert (weight_df.columns, collect_sorted(weight_df)) == (["Kg", "Day"], [])

    new_files_df = drop_files(spark, {"weight.csv": "Kg\n72\n"})
    with pytest.raises(direct.TableExistsError, match="weight"):
        direct.ingest(new_files_df, warehouse, mode="fail")
    for mode in ("replace", "append"):
        direct.ingest(new_files_df, warehouse, mode=mode)
    assert collect_sorted(read_landed(warehouse, "weight")) == [("72",), ("72",)]
    assert (
        read_landed(warehouse, "heart_rate").inputFiles() == heart_rate_df.inputFiles()
    )


def test_ingest_raises_when_no_csv_files_found(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        direct.ingest(drop_files(spark, {"sleep.CSV": "Id\n1\n"}), warehouse)
