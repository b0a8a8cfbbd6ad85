"""Helpers for counting shuffled rows and sorts in an executed physical plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, field: str) -> int:
    """Collect a small DataFrame and count the rows written by shuffles that include `field`."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _steps(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
        and f"{field}:" in node.schema().catalogString()
    )


def count_sorts(df: DataFrame, field: str) -> int:
    """Collect a small DataFrame and count the Sort nodes whose schema includes `field`."""
    df.collect()
    return sum(
        node.nodeName() == "Sort" and f"{field}:" in node.schema().catalogString()
        for node in _steps(df._jdf.queryExecution().executedPlan())
    )


def _steps(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _steps(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _steps(node.plan())
    for index in range(node.children().size()):
        yield from _steps(node.children().apply(index))
