"""Tests for published tables as seen from another session, and for their underlying storage."""

import pytest

from stridelake.datasets import ACTIVITY, SLEEP
from stridelake.models.catalog import (
    PUBLISHED_TABLES,
    describe_published,
    rebuild_and_publish,
)
from tests.comparing import get_final_plan, collect_sorted
from tests.samples import make_activity_row, march_date, table

DATABASE = "described"


@pytest.fixture
def describe(spark, warehouse):
    """Publish a duplicate row, rows with null keys or steps, and an empty sleep table."""
    activity_rows = [
        *[make_activity_row(1, march_date(1), 10)] * 2,
        make_activity_row(None, march_date(1), 5),
        make_activity_row(2, None, None),
    ]
    raw_tables = {
        ACTIVITY: table(spark, "raw_activity", activity_rows),
        SLEEP: table(spark, "raw_sleep", []),
    }
    rebuild_and_publish(raw_tables, warehouse, DATABASE)
    return lambda: describe_published(spark.newSession(), warehouse, DATABASE)


def test_describe_scans_each_published_table_once(describe):
    stats_df = describe()
    assert get_final_plan(stats_df).count("FileScan") == len(PUBLISHED_TABLES)
    assert collect_sorted(stats_df) == [
        ("daily_activity", 4, 25, 4),
        ("daily_user_summary", 3, 25, 3),
        ("mart_daily_health_metrics", 3, 25, 3),
        ("mart_data_volume_anomaly", 2, None, 2),
        ("sleep", 0, None, 0),
        ("user_activity_deviation", 4, 25, 4),
        ("user_baseline_activity", 2, None, 2),
        ("user_daily_activity", 4, 25, 4),
    ]


def test_stored_row_count_includes_unpublished_versions(spark, warehouse, describe):
    for copies in (2, 3):
        unpublished_df = table(
            spark, "raw_activity", [make_activity_row(3, march_date(2), 7)] * copies
        )
        warehouse["daily_activity"].replace(unpublished_df)
    assert collect_sorted(describe())[0] == ("daily_activity", 4, 25, 4 + 2 + 3)
