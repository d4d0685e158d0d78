"""Extract and aggregate JSON step events from the mixed log output of tracked runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.calendar import utc_date
from stridelake.functions.parsing import pushdown_barrier
from stridelake.operators.joins import null_safe_join
from stridelake.operators.quantiles import exact_quantiles
from stridelake.session import checkpoint_rows, run_concurrently
from stridelake.sources.warehouse import Warehouse

# Step name used for run-level events.
PIPELINE_STEP = "pipeline"

STRING_FIELDS = ("run_id", "step", "status")
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_lines(log_df: DataFrame) -> DataFrame:
    """Add the parsed step fields and an `is_step` flag to each log line. Supports streaming.

    A step event is a single JSON object whose run ID, step and status are strings. `duration_ms`
    is null unless it is a 64-bit integer. Fields are parsed as variants to check their JSON types.
    """
    # The JSON parser ignores trailing content. Wrap the message in an array followed by a
    # sentinel, so it is only accepted if it is exactly one object.
    sentinel = "xxhash64(message)"
    wrapped = F.expr(f"""concat('[', message, ',{{"marker":', {sentinel}, '}}]')""")
    fields = ", ".join(
        f"{name}: variant" for name in (*STRING_FIELDS, "duration_ms", "marker")
    )
    values = F.from_json(wrapped, f"array<struct<{fields}>>", STRICT_JSON_OPTIONS)
    parsed = log_df.withColumn("_values", pushdown_barrier(values))

    def extract_field(name: str, data_type: str) -> str:
        value = f"get(_values, 0).{name}"
        has_type = f"schema_of_variant({value}) = '{data_type}'"
        return f"IF({has_type}, try_cast({value} AS {data_type}), NULL) AS {name}"

    typed = parsed.selectExpr(
        *log_df.columns,
        *(extract_field(name, "STRING") for name in STRING_FIELDS),
        extract_field("duration_ms", "BIGINT"),
        f"try_cast(get(_values, 1).marker AS BIGINT) <=> {sentinel} AS is_step",
    )
    has_required_fields = " AND ".join(f"{name} IS NOT NULL" for name in STRING_FIELDS)
    return typed.withColumn("is_step", F.expr(f"is_step AND {has_required_fields}"))


def parse_step_events(log_df: DataFrame) -> DataFrame:
    """Return the step events in a log, including duplicates."""
    return _select_step_events(parse_lines(log_df))


def store_events(log_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `step_events` with deduplicated events, and `other_log_lines` with other lines."""
    lines = checkpoint_rows(
        parse_lines(log_df).withColumn("message", F.expr("IF(is_step, NULL, message)"))
    )
    other_lines = lines.filter("NOT is_step").select(*log_df.columns)
    events, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse["step_events"].replace(_select_step_events(lines).distinct()),
        lambda: warehouse["other_log_lines"].replace(other_lines),
    )
    return events


def compute_duration_stats(events: DataFrame) -> DataFrame:
    """Compute completion and failure counts and exact duration percentiles per day and step."""
    terminal_events = events.filter(
        "status IN ('success', 'failure') AND duration_ms IS NOT NULL"
    )
    # Events may be logged twice, so keep only the earliest terminal event per run and step.
    first_event = F.expr("min(struct(logged_at, log_id, status, duration_ms)) AS first")
    earliest = terminal_events.groupBy("run_id", "step").agg(first_event)
    log_date = utc_date("first.logged_at").alias("log_date")
    finished = checkpoint_rows(
        earliest.select(log_date, "step", "first.status", "first.duration_ms")
    )
    group_cols = ["log_date", "step"]
    counts = finished.groupBy(*group_cols).agg(
        F.expr("count(*) AS finished"),
        F.expr("count_if(status = 'failure') AS failures"),
        F.expr("max(duration_ms) AS max_ms"),
    )
    quantiles = {"median_ms": 0.5, "p95_ms": 0.95}
    percentiles = exact_quantiles(finished, group_cols, "duration_ms", quantiles)
    return null_safe_join(counts, percentiles, group_cols).select(
        *group_cols, "finished", "failures", "median_ms", "p95_ms", "max_ms"
    )


def compute_step_states(events: DataFrame) -> DataFrame:
    """Compute one state per run and step, unaffected by duplicate events. Supports streaming."""
    return events.groupBy("run_id", "step").agg(
        F.expr("min(logged_at) AS first_seen"),
        F.expr("max(logged_at) AS last_seen"),
        F.expr("bool_or(status = 'failure') AS failed"),
        F.expr("bool_or(status = 'success') AS succeeded"),
        F.expr("max(duration_ms) AS duration_ms"),
    )


def compute_run_states(step_states: DataFrame) -> DataFrame:
    """Aggregate step states into one state per run. Failure takes precedence over success."""
    return step_states.groupBy("run_id").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr(f"""
            CASE WHEN bool_or(failed) THEN 'failure'
                 WHEN bool_or(succeeded AND step = '{PIPELINE_STEP}') THEN 'success'
                 ELSE 'running'
            END AS status"""),
        F.expr("min(step) FILTER (WHERE failed) AS failed_step"),
        F.expr("try_sum(duration_ms) AS total_duration_ms"),
    )


def _select_step_events(lines: DataFrame) -> DataFrame:
    return lines.filter("is_step").select(
        "log_id", "logged_at", *STRING_FIELDS, "duration_ms"
    )
