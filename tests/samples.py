"""Builders for small test inputs. All users, files and runs are synthetic."""

import hashlib
import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stridelake.datasets import ACTIVITY, SCHEMAS, SLEEP
from stridelake.models.staging import stage
from stridelake.session import create_dataframe

ACTIVITY_HEADER = ",".join(ACTIVITY.headers)
SLEEP_HEADER = ",".join(SLEEP.headers)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def march_date(day: int) -> date:
    """Return the given day of March 2025. Out-of-range days roll over into other months."""
    return date(2025, 3, 1) + timedelta(day - 1)


def march_timestamp(hours: float) -> datetime:
    """Return the UTC timestamp `hours` hours after the start of March 2025."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def format_tracker_date(day: date | str | None, time_suffix: str = "") -> str | None:
    """Format a date as in tracker exports. Strings and None are returned unchanged."""
    return f"{day:%m/%d/%Y}{time_suffix}" if isinstance(day, date) else day


def make_activity_row(
    user,
    day,
    steps,
    distance=1.0,
    minutes=(1, 2, 3, 4),
    calories=2000,
    landed=march_timestamp(0),
):
    return user, format_tracker_date(day), steps, distance, *minutes, calories, landed


def make_sleep_row(
    user, day, minutes_asleep, minutes_in_bed, landed=march_timestamp(0)
):
    return (
        user,
        format_tracker_date(day, " 12:00:00 AM"),
        1,
        minutes_asleep,
        minutes_in_bed,
        landed,
    )


def activity_csv(*rows: tuple) -> str:
    """Build activity CSV content from (user, day, steps) tuples."""
    lines = (
        f"{user},{format_tracker_date(day)},{steps},6.2,32,18,210,610,2350"
        for user, day, steps in rows
    )
    return "\n".join([ACTIVITY_HEADER, *lines]) + "\n"


def sleep_csv(*rows: tuple) -> str:
    """Build sleep CSV content from (user, day, minutes asleep) tuples."""
    lines = (
        f"{user},{format_tracker_date(day, ' 12:00:00 AM')},1,{minutes_asleep},465"
        for user, day, minutes_asleep in rows
    )
    return "\n".join([SLEEP_HEADER, *lines]) + "\n"


def step_line(run_id: str, step: str, status: str, **extra_fields) -> str:
    return json.dumps(
        {"run_id": run_id, "step": step, "status": status, **extra_fields}
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, SCHEMAS[name])


def make_staged_activity(
    spark: SparkSession, rows: list[tuple], *passthrough_columns: str
) -> DataFrame:
    return stage(table(spark, "raw_activity", rows), ACTIVITY, *passthrough_columns)


def make_staged_sleep(
    spark: SparkSession, rows: list[tuple], *passthrough_columns: str
) -> DataFrame:
    return stage(table(spark, "raw_sleep", rows), SLEEP, *passthrough_columns)


def drop_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    return table(
        spark,
        "drop_files",
        [(name, body, march_timestamp(0)) for name, body in files.items()],
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, body in files.items():
        (folder / name).write_bytes(body.encode())
    return str(folder)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        (column, ARROW_TYPES[type_name]) for column, type_name in columns
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_snapshot(folder: Path, **tables: list[tuple]) -> str:
    """Write a snapshot, splitting each table round-robin across three files. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            write_table(folder / f"{name}.parquet" / f"{part}.parquet", name, rows)
    return str(folder)
