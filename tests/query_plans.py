"""Helpers for inspecting a DataFrame's physical plan."""

import re

from pyspark.sql import DataFrame

ALL_PAIRS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_UDF_OPERATOR = "BatchEvalPython"
_OPERATOR_PATTERN = re.compile(r"^\(\d+\) (\w+)", re.MULTILINE)


def get_formatted_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` text via the JVM, as capturing stdout is not thread-safe."""
    explain_string = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain_string(df._jdf.queryExecution(), "formatted")


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names in bottom-up order."""
    return _OPERATOR_PATTERN.findall(get_formatted_plan(df))


def assert_scalable_plans(*plans: str) -> None:
    for plan in plans:
        operators = set(_OPERATOR_PATTERN.findall(plan))
        assert operators.isdisjoint({*ALL_PAIRS_JOINS, PYTHON_UDF_OPERATOR})
        assert "Window" not in operators or "SinglePartition" not in plan
