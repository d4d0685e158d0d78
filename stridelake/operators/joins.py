"""Join helpers for nullable or skewed keys, and a union of multiple DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality, keeping the key columns from `left`."""
    aliases = {column: f"_right_{column}" for column in join_keys}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have a matching join key in `right`."""
    return null_safe_join(left, right.select(*join_keys), join_keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have no matching join key in `right`."""
    return null_safe_join(left, right.select(*join_keys), join_keys, "left_anti")


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table that has one row per join key.

    Null keys never match. Adaptive query execution broadcasts `lookup` if its runtime size allows,
    and otherwise splits skewed partitions across tasks. Splitting requires both sides to be
    shuffled for the join itself, but a plain equi-join would reuse the shuffle from the
    aggregation that produced `lookup`. The null-safe comparison hashes differently, which prevents
    that reuse.
    """
    non_null_lookup = lookup.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in join_keys)
    )
    return null_safe_join(df, non_null_lookup, join_keys, how)


def label_changes(
    before: DataFrame,
    after: DataFrame,
    join_keys: Sequence[str],
    updated: str = "updated",
) -> DataFrame:
    """Return `after` with a `change` column labeling each row as inserted, updated or kept."""
    row_expr = f"struct({', '.join(after.columns)})"
    previous = before.selectExpr(*join_keys, f"{row_expr} AS _earlier")
    return null_safe_join(after, previous, join_keys, "left").selectExpr(
        *after.columns,
        f"CASE WHEN _earlier IS NULL THEN 'inserted' WHEN _earlier = {row_expr} THEN 'kept'"
        f" ELSE '{updated}' END AS change",
    )
