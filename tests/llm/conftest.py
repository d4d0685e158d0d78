"""Fixtures for the corpus operator tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def python_steps(monkeypatch):
    """Return a function listing the Python operators in a plan and in earlier Parquet writes."""
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        write_plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    def list_python_operators(df) -> list[str]:
        final_plan = df._jdf.queryExecution().executedPlan().toString()
        return re.findall(
            r"\w*(?:Python|Pandas|InArrow)\w*", "\n".join([*write_plans, final_plan])
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return list_python_operators
