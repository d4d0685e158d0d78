"""Definitions of the two tracker datasets, and schemas for the file and run metadata tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A dataset field: its CSV header, staged column name and staged type."""

    header: str
    name: str
    type: str

    @property
    def landed(self) -> str:
        """The column's name in a landing table."""
        return self.header.lower()


@dataclass(frozen=True)
class Dataset:
    """A tracker dataset with an expected grain of one row per user and day."""

    table: str
    lake_folder: str
    user: Field
    date: Field
    measures: tuple[Field, ...]
    date_has_time: bool = False

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.user, self.date, *self.measures)

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def measure_names(self) -> list[str]:
        return [field.name for field in self.measures]

    @property
    def view(self) -> str:
        """The name of the dataset's staging view."""
        return f"stg_{self.table}"


# The column headers of the trackers' CSV exports, with their staged names and types.
ACTIVITY = Dataset(
    table="daily_activity",
    lake_folder="activity",
    user=Field("Id", "user_id", "bigint"),
    date=Field("ActivityDate", "activity_date", "date"),
    measures=(
        Field("TotalSteps", "total_steps", "int"),
        Field("TotalDistance", "total_distance", "decimal(10,2)"),
        Field("VeryActiveMinutes", "very_active_minutes", "int"),
        Field("FairlyActiveMinutes", "fairly_active_minutes", "int"),
        Field("LightlyActiveMinutes", "lightly_active_minutes", "int"),
        Field("SedentaryMinutes", "sedentary_minutes", "int"),
        Field("Calories", "calories", "int"),
    ),
)
SLEEP = Dataset(
    table="sleep",
    lake_folder="sleep",
    user=Field("Id", "user_id", "bigint"),
    date=Field("SleepDay", "sleep_date", "date"),
    measures=(
        Field("TotalSleepRecords", "total_sleep_records", "int"),
        Field("TotalMinutesAsleep", "total_minutes_asleep", "int"),
        Field("TotalTimeInBed", "total_time_in_bed", "int"),
    ),
    date_has_time=True,
)
DATASETS = (ACTIVITY, SLEEP)

USER_DAY = ("user_id", "activity_date")

# Daily step counts above this limit are treated as sensor faults.
MAX_DAILY_STEPS = 100_000

SCHEMAS = {
    "raw_activity": (
        "id bigint, activitydate string, totalsteps int, totaldistance double, "
        "veryactiveminutes int, fairlyactiveminutes int, lightlyactiveminutes int, "
        "sedentaryminutes int, calories int, landed_at timestamp"
    ),
    "raw_sleep": (
        "id bigint, sleepday string, totalsleeprecords int, totalminutesasleep int, "
        "totaltimeinbed int, landed_at timestamp"
    ),
    "drop_files": "file_name string, body string, modified_at timestamp",
    "lake_objects": (
        "object_key string, body string, sha256_meta string, etag string, last_modified timestamp"
    ),
    "upload_manifest": (
        "object_key string, source_filename string, checksum string, etag string, "
        "uploaded_at timestamp, byte_size bigint"
    ),
    "ingest_manifest": (
        "source_filename string, checksum string, ingested_at timestamp, row_count bigint, "
        "status string"
    ),
    "run_ledger": (
        "run_id string, started_at timestamp, finished_at timestamp, status string, "
        "error_summary string"
    ),
    "step_log": "log_id bigint, logged_at timestamp, message string",
}

_STAGED_ACTIVITY_SCHEMA = ", ".join(
    f"{field.name} {field.type}" for field in ACTIVITY.fields
)
_SUM_COLUMNS_SCHEMA = ", ".join(
    f"{field.name} {'bigint' if field.type == 'int' else 'decimal(20,2)'}"
    for field in (*ACTIVITY.measures, *SLEEP.measures)
)

# Tables populated as data arrives. Until then, they are treated as empty rather than missing.
STREAMED_SCHEMAS = {
    "other_files": (
        "table_name string, source_file string, extra_columns map<string,string>, "
        "header array<string>"
    ),
    "distinct_activity": _STAGED_ACTIVITY_SCHEMA,
    "user_day_totals": (
        f"user_id bigint, activity_date date, {_SUM_COLUMNS_SCHEMA}, activity_rows bigint, sleep_rows bigint"
    ),
    "baseline_state": (
        "user_id bigint, baseline_start_date date, baseline_end_date date, "
        "baseline_active_days bigint, baseline_steps double, "
        "window_rows array<struct<activity_date:date,total_steps:int>>"
    ),
    "mart_data_volume_anomaly": (
        "metric_date date, row_count bigint, trailing_avg_row_count double, "
        "row_count_anomaly_flag boolean"
    ),
    "deviation_alerts": (
        "user_id bigint, activity_date date, total_steps int, baseline_steps double, "
        "steps_pct_of_baseline double"
    ),
    "hourly_quality": (
        "window_start timestamp, row_count bigint, null_users bigint, null_dates bigint, "
        "steps_out_of_range bigint, bad_rows bigint"
    ),
    "run_status": (
        "run_id string, first_seen timestamp, last_seen timestamp, status string, "
        "failed_step string, total_duration_ms bigint"
    ),
}
