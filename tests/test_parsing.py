"""Test value and CSV parsing. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stridelake.functions import file_names
from stridelake.functions.parsing import parse_count, parse_date, parse_decimal
from stridelake.session import create_dataframe
from stridelake.sources import csv_text
from tests.comparing import collect_sorted
from tests.samples import drop_files, sha256


def parse_texts(spark, texts, parse_expr) -> dict:
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parse_expr).collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_date_accepts_month_first_dates_and_returns_null_otherwise(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = dict.fromkeys(
        ["1/2/2026", "01/02/2026", "  1/02/2026 "], date(2026, 1, 2)
    )
    expected["2/29/2024"] = date(2024, 2, 29)
    expected |= dict.fromkeys([None, "", "2/29/2025", "13/1/2026"])
    expected |= dict.fromkeys(["2026-01-02", "1/2/26", "1/2/2026\n"])
    assert parse_texts(spark, expected, parse_date("text")) == expected


def test_sleep_date_requires_valid_time_but_ignores_its_value(spark):
    valid_texts = [
        "1/20/2026 12:00:00 AM",
        "1/20/2026 11:30:00 PM",
        " 01/20/2026 1:05:09 pm ",
    ]
    invalid_texts = [
        "1/20/2026",
        "1/20/2026 13:00:00 PM",
        "1/20/2026 0:00:00 AM",
        "1/20/2026 1:00 AM",
    ]
    expected = dict.fromkeys(valid_texts, date(2026, 1, 20)) | dict.fromkeys(
        invalid_texts
    )
    assert parse_texts(spark, expected, parse_date("text", with_time=True)) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_count_returns_null_on_malformed_input_or_overflow(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = {
        "8450.0": 8450,
        " +7 ": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "0" * 60 + "1": 1,
    }
    expected |= dict.fromkeys(
        ["", "N/A", "1,234", "1e3", ".5", "5.", "\t4", "2147483648", "9" * 60]
    )
    assert parse_texts(spark, expected, parse_count("text", "int")) == expected


def test_rounding_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(1)
    fractional_parts = ["5", "50", "005", "0049", "995"]
    fractional_parts += ["5" + "0" * 45 + "1", "4" + "9" * 45, "004" + "9" * 45]
    texts = [
        f"{rng.randint(-30, 30)}.{rng.choice(fractional_parts)}" for _ in range(300)
    ]
    expected_counts = {
        text: int(Decimal(text).quantize(1, ROUND_HALF_EVEN)) for text in texts
    }
    expected_distances = {
        text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) for text in texts
    }
    assert parse_texts(spark, texts, parse_count("text", "int")) == expected_counts
    assert (
        parse_texts(spark, texts, parse_decimal("text", "decimal(10,2)"))
        == expected_distances
    )


def test_maps_fields_by_header_name_and_preserves_extra_columns(spark):
    files_df = drop_files(
        spark, {"1": "a,b\n1,2\n", "2": "b,x,a,a\n3,4,5,6\n", "3": "A,b\n7\n"}
    )
    parsed_df = csv_text.parse_csv_rows(files_df, {"first": "a", "second": "b"})
    assert collect_sorted(
        parsed_df, "file_name", "first", "second", "extra_columns"
    ) == [
        ("1", "1", "2", None),
        ("2", "5", "3", {"x": "4"}),
        ("3", None, None, {"A": "7"}),
    ]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(2)

    def make_random_field() -> str:
        return "".join(rng.choices("ab ,\"é\\$'", k=rng.randint(0, 4)))

    contents, expected = {}, []
    for name in map(str, range(40)):
        records = [
            {column: make_random_field() for column in "xyz"}
            for _ in range(rng.randint(0, 8))
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample("xyz", 3),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n", "\n  \n"]),
        )
        writer.writeheader()
        writer.writerows(records)
        contents[name] = rng.choice(["", "\ufeff"]) + buffer.getvalue()
        expected += [
            (name, *(record[column] or None for column in "xyz")) for record in records
        ]

    parsed_df = csv_text.parse_csv_rows(
        drop_files(spark, contents), {column: column for column in "xyz"}
    )
    assert sorted(collect_sorted(parsed_df, "file_name", *"xyz"), key=repr) == sorted(
        expected, key=repr
    )


def test_line_with_malformed_quotes_parses_as_one_row(spark):
    files_df = drop_files(spark, {"1": 'a,b\n"1,2\n3,4\n5"5,6"\n'})
    assert csv_text.parse_csv_rows(files_df, {"a": "a"}).count() == 3
    assert (
        csv_text.with_header(files_df).select(csv_text.data_row_count()).first()[0] == 3
    )


def test_large_file_is_fully_parsed_across_multiple_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_count = 200_000
    files_df = drop_files(
        spark, {"long": "n\r\n" + "\r\n".join(map(str, range(row_count)))}
    )
    parsed_df = csv_text.parse_csv_rows(files_df, {"n": "n"}).withColumn(
        "task", F.spark_partition_id()
    )
    stats = parsed_df.selectExpr(
        "count(*)", "sum(BIGINT(n))", "count(DISTINCT task) AS tasks"
    ).first()
    assert stats[:2] == (row_count, sum(range(row_count)))
    assert stats.tasks > 4


def test_landing_table_is_derived_from_file_name(spark):
    expected = {
        "Activity-DAILY.csv": "daily_activity",
        "daily_sleep_activity.csv": "daily_activity",
        " My--Sleep (1) .csv": "sleep",
        " Heart--Rate (1).csv": "heart_rate_1",
        "activity.csv": "activity",
        "--.csv": None,
        "sleep.CSV": None,
    }
    assert parse_texts(spark, expected, file_names.landing_table("text")) == expected


def test_checksum_matches_sha256_of_raw_bytes(spark):
    contents = [
        "a,b\n1,2\n",
        "a,b\n1,3\n",
        "a,b\r\n1,2\r\n",
        "\ufeffa,b\n1,2\n",
        "é",
        "",
    ]
    expected = {body: sha256(body) for body in contents}
    assert parse_texts(spark, contents, file_names.checksum("text")) == expected
