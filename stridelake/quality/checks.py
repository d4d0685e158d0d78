"""Declarative single-column data quality checks and their evaluation.

Nulls fail only `NotNull`. Any check can be limited to the rows that match a SQL predicate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from stridelake.operators.joins import union_all
from stridelake.session import create_dataframe

CHECK_COUNTS_SCHEMA = (
    "model string, column_name string, check_name string, position int, "
    "rows_tested bigint, failures bigint"
)


@dataclass(frozen=True)
class Check:
    """Base class for a check on `column`. It passes when `failures` returns no rows."""

    name: ClassVar[str]

    column: str
    where: str = field(default="true", kw_only=True)

    def failures(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


class RowCheck(Check):
    """A check evaluated on each row independently. `failures` returns the violating rows."""

    def violation(self) -> str:
        """Return a SQL predicate that matches rows violating the check."""
        raise NotImplementedError

    def failures(self, df: DataFrame) -> DataFrame:
        return df.filter(self.where).filter(self.violation())


class ValueCheck(Check):
    """A check on distinct values. `failures` returns each `bad_value` with its `n_records`."""

    def is_bad(self) -> Column:
        raise NotImplementedError

    def failures(self, df: DataFrame) -> DataFrame:
        filtered = df.filter(self.where).filter(F.isnotnull(self.column))
        grouped = filtered.groupBy(F.col(self.column).alias("bad_value"))
        return grouped.agg(F.count("*").alias("n_records")).filter(self.is_bad())


class NotNull(RowCheck):
    name = "not_null"

    def violation(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Check that values lie within inclusive bounds. At least one bound is required."""

    name = "accepted_range"

    minimum: float | None = None
    maximum: float | None = None

    def __post_init__(self):
        if self.minimum is None and self.maximum is None:
            raise ValueError(f"The range of {self.column} needs a minimum or a maximum")

    def below(self) -> str:
        return "false" if self.minimum is None else f"{self.column} < {self.minimum}"

    def above(self) -> str:
        return "false" if self.maximum is None else f"{self.column} > {self.maximum}"

    def violation(self) -> str:
        return f"{self.below()} OR {self.above()}"


class Unique(ValueCheck):
    name = "unique"

    def is_bad(self) -> Column:
        return F.expr("n_records > 1")


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    name = "accepted_values"

    values: Sequence[object]

    def is_bad(self) -> Column:
        return ~F.col("bad_value").isin(*self.values)


class RowCheckObserver:
    """Collects row check metrics while models are written, avoiding a second scan."""

    def __init__(self, checks: Mapping[str, Sequence[Check]]):
        self._checks = checks
        self._observed: dict[str, Observation] = {}

    def watch(self, model: str, df: DataFrame) -> DataFrame:
        """Attach check metrics to `df`. The result must be written next, with no further shuffle.

        Spark counts a retried write task once, but counts every rerun upstream of a shuffle.
        """
        if not self._checks.get(model):
            return df
        self._observed[model] = Observation()
        return df.observe(
            self._observed[model], _check_count_array(model, self._checks[model])
        )

    def counted(self) -> dict[str, list[Row]]:
        """Return each observed model's counts for `evaluate`. Blocks until all writes finish."""
        return {
            model: observation.get["entries"]
            for model, observation in self._observed.items()
        }


def evaluate(
    models: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]],
    observed_counts: Mapping[str, Sequence[Row]] | None = None,
) -> DataFrame:
    """Return one report row per check. All row checks of a model share a single scan.

    That scan is skipped for models in `observed_counts`, which must come from a
    `RowCheckObserver` configured with the same checks.
    """
    count_dfs = []
    for model, model_checks in checks.items():
        df = models[model]
        if observed_counts and model in observed_counts:
            count_dfs.append(
                create_dataframe(
                    df.sparkSession, observed_counts[model], CHECK_COUNTS_SCHEMA
                )
            )
        else:
            count_dfs.append(
                df.select(_check_count_array(model, model_checks)).select(
                    F.inline("entries")
                )
            )
        count_dfs += [
            check.failures(df).selectExpr(
                *_check_id_exprs(model, position, check),
                "0L AS rows_tested",
                "count(*) AS failures",
            )
            for position, check in enumerate(model_checks)
            if isinstance(check, ValueCheck)
        ]
    return (
        union_all(count_dfs)
        .groupBy("model", "column_name", "check_name", "position")
        .agg(
            F.expr("sum(rows_tested) AS rows_tested"),
            F.expr("sum(failures) AS failures"),
        )
        .withColumn("passed", F.expr("failures = 0"))
        .drop("position")
    )


def _check_id_exprs(model: str, position: int, check: Check) -> list[str]:
    return [
        f"'{model}' AS model",
        f"'{check.column}' AS column_name",
        f"'{check.name}' AS check_name",
        f"{position} AS position",
    ]


def _check_count_array(model: str, checks: Sequence[Check]) -> Column:
    entries = ", ".join(
        _check_count_expr(model, *indexed) for indexed in enumerate(checks)
    )
    return F.expr(f"array({entries})").alias("entries")


def _check_count_expr(model: str, position: int, check: Check) -> str:
    """Build a check's aggregates for the shared scan. Value checks count failures separately."""
    violation = check.violation() if isinstance(check, RowCheck) else "false"
    # Avoid count_if: in an observed write it adds its conditions as columns and copies rows twice.
    count_exprs = [
        f"count(IF({check.where}, 1, NULL)) AS rows_tested",
        f"count(IF(({check.where}) AND ({violation}), 1, NULL)) AS failures",
    ]
    return f"struct({', '.join(_check_id_exprs(model, position, check) + count_exprs)})"
