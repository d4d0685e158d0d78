"""Incremental mart updates for new and late-arriving rows.

Each update takes one load of staged rows and its name, and touches only the affected dates or
users. Loads whose name the table has already recorded are skipped, so retries are idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.datasets import ACTIVITY, USER_DAY
from stridelake.models.baselines import (
    BASELINE_COLUMNS,
    baseline_aggregates,
    select_baseline_window,
    compute_deviations,
)
from stridelake.models.daily import (
    USER_DAY_NOT_NULL,
    add_up_totals,
    with_user_day_id,
    summarize_totals,
)
from stridelake.operators.joins import null_safe_join, semi_join, union_all, anti_join
from stridelake.session import checkpoint_rows
from stridelake.sources.sliced_tables import PartitionedTable
from stridelake.sources.tables import Table
from stridelake.sources.warehouse import Warehouse

# The `user_day_totals` versions in which a user-day first had activity and was last modified.
# Rows with no version belong to the table's first version.
VERSION_AGGREGATES = {
    "inserted_in": "min(coalesce(inserted_in, 1)) FILTER (WHERE activity_rows > 0)",
    "changed_in": "max(changed_in)",
}


def merge_totals(warehouse: Warehouse, records: DataFrame, load: str) -> DataFrame:
    """Merge a load of `union_activity_and_sleep` rows into the daily summary's stored totals.

    Returns the increment for each user-day, or an empty DataFrame if the load was already applied.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        version_aggs = (
            F.expr(sql).alias(name)
            for name, sql in VERSION_AGGREGATES.items()
            if name in df.columns
        )
        return add_up_totals(df, *version_aggs)

    table = warehouse["user_day_totals"]
    version = F.lit(table.version() + 1)
    insert_version = F.when(F.col("activity_rows") > 0, version)
    return _merge_increments(
        table, records, aggregate, load, inserted_in=insert_version, changed_in=version
    )


def get_summary_changes(totals: DataFrame, since: int) -> DataFrame:
    """Return the daily summary with each row's `change` type relative to totals version `since`."""
    missing_cols = {
        name: F.lit(None) for name in VERSION_AGGREGATES if name not in totals.columns
    }
    change = F.expr(f"""
        CASE WHEN coalesce(inserted_in, 1) > {since} THEN 'inserted'
             WHEN changed_in > {since} THEN 'updated'
             ELSE 'kept'
        END""")
    return summarize_totals(
        totals.withColumns(missing_cols).withColumn("change", change), "change"
    )


def refresh_baselines(warehouse: Warehouse, activity: DataFrame, load: str) -> None:
    """Update the stored baselines of users whose baseline window is changed by the load.

    Each baseline is stored with its window rows. No other history is needed, because a row that
    falls outside the window can never re-enter it.
    """
    table = warehouse["baseline_state"]
    if not table.has_load(load):
        table.add(_revised_baselines(table, activity), load)


def refresh_deviations(warehouse: Warehouse, activity: DataFrame, load: str) -> None:
    """Apply a load to `deviation_state`, restating rows only for users whose baseline changed.

    Each row records the `change` type and `load` of its last write. Baselines are written last,
    so that a retry can still detect which of them changed.
    """
    mart = warehouse["deviation_state"]
    baseline_table = warehouse["baseline_state"]
    if baseline_table.has_load(load):
        return
    incoming = with_user_day_id(
        activity.select(*(field.name for field in ACTIVITY.fields))
    )
    revised = checkpoint_rows(
        _revised_baselines(baseline_table, incoming.filter("user_id IS NOT NULL"))
    )
    if not mart.has_load(load):
        before = read_current_baselines(warehouse)
        changed = checkpoint_rows(
            anti_join(revised.select(*before.columns), before, before.columns)
        )
        after = anti_join(before, changed, ["user_id"]).unionByName(changed)
        upserts = incoming.withColumn("change", F.lit("inserted"))
        if mart.exists():
            restated = semi_join(mart.read(), changed, ["user_id"]).select(
                *incoming.columns
            )
            upserts = upserts.unionByName(
                restated.withColumn("change", F.lit("updated"))
            )
            # A skewed user may account for much of the mart. A hash join avoids sorting those rows.
            after = after.hint("shuffle_hash")
        upserts = compute_deviations(upserts, after).withColumn("load", F.lit(load))
        mart.add(upserts, load, retiring=changed.select("user_id"))
    baseline_table.add(revised, load)


def get_deviation_changes(warehouse: Warehouse, loads: Sequence[str]) -> DataFrame:
    """Return the deviation mart with each row's `change` type for the given loads."""
    df = warehouse["deviation_state"].read()
    change = F.when(F.col("load").isin(*loads), F.col("change")).otherwise("kept")
    return df.select(*df.drop("change", "load").columns, change.alias("change"))


def read_current_baselines(warehouse: Warehouse) -> DataFrame:
    return warehouse["baseline_state"].read().select("user_id", *BASELINE_COLUMNS)


def get_baseline_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserted and updated baselines, along with their previous baseline steps."""
    struct_sql = f"struct({', '.join(BASELINE_COLUMNS)})"
    previous = before.selectExpr("user_id", f"{struct_sql} AS old")
    joined = null_safe_join(after, previous, ["user_id"], "left")
    return joined.filter(f"NOT (old <=> {struct_sql})").selectExpr(
        *after.columns,
        "old.baseline_steps AS old_baseline_steps",
        "IF(old IS NULL, 'inserted', 'updated') AS change",
    )


def upsert_latest(warehouse: Warehouse, activity: DataFrame, load: str) -> None:
    """Upsert the latest row for each user-day and quarantine rows with a null key."""
    valid_rows = activity.filter(USER_DAY_NOT_NULL).withColumn("versions", F.lit(1))
    null_key_rows = activity.filter(f"NOT ({USER_DAY_NOT_NULL})")
    warehouse["keyless_activity"].add(null_key_rows, load)
    _merge_increments(warehouse["latest_activity"], valid_rows, latest_rows, load)


def latest_rows(activity: DataFrame) -> DataFrame:
    """Deduplicate by user-day, keeping the entire latest row by `landed_at` and summing `versions`.

    Ties are broken by the highest measures in column order, so load order does not matter.
    """
    latest = F.max(F.struct("landed_at", *ACTIVITY.measure_names)).alias("newest")
    deduplicated = activity.groupBy(*USER_DAY).agg(
        latest, F.sum("versions").alias("versions")
    )
    value_cols = (f"newest.{name}" for name in (*ACTIVITY.measure_names, "landed_at"))
    return deduplicated.select(*USER_DAY, *value_cols, "versions")


def _revised_baselines(table: Table, activity: DataFrame) -> DataFrame:
    """Return the new baseline state for users whose window rows are changed by the load."""
    candidates = select_baseline_window(activity).drop("active_day_rank")
    if not table.exists():
        return _build_baseline_state(candidates)
    candidates = checkpoint_rows(candidates)
    stored = semi_join(
        table.read(), candidates.select(*table.key).distinct(), table.key
    )
    stored_rows = stored.select("user_id", F.inline("window_rows"))
    revised = _build_baseline_state(
        select_baseline_window(stored_rows.unionByName(candidates))
    )
    # Force a sort-merge join: windows compress so well on disk that Spark would broadcast them.
    return anti_join(revised, stored.hint("merge"), ["user_id", "window_rows"])


def _build_baseline_state(window_rows: DataFrame) -> DataFrame:
    window_array = F.expr(
        "sort_array(collect_list(struct(activity_date, total_steps))) AS window_rows"
    )
    return window_rows.groupBy("user_id").agg(*baseline_aggregates(), window_array)


def _merge_increments(
    table: PartitionedTable,
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    load: str,
    **audit_cols: Column,
) -> DataFrame:
    """Aggregate `df` per user-day, merge the resulting increments into the table and return them.

    `audit_cols` are added to the written increments only if the table already exists.
    """
    if table.has_load(load):
        return aggregate(df.filter("false"))
    if not table.exists():
        return table.rewrite(aggregate(df), load)
    increments = checkpoint_rows(aggregate(df))
    incoming = increments.withColumns(audit_cols)
    is_late = table.in_stored_slice()
    # Increments for new dates have no stored rows to merge with, so they skip the shuffle.
    parts = [incoming.filter(~is_late)]
    # Late rows may touch every partition. Aggregating half the dates at a time keeps tasks small.
    for bucket in (0, 1):
        late_rows = incoming.filter(is_late).filter(
            f"pmod(hash(activity_date), 2) = {bucket}"
        )
        parts.append(
            aggregate(
                table.beside(late_rows).unionByName(late_rows, allowMissingColumns=True)
            )
        )
    table.rewrite(union_all(parts), load)
    return increments
