"""Helpers to read execution metrics from a query's physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_plan_metric(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute `df` and return `metric` for each plan node whose description contains `operator`."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        n.metrics().apply(metric).value()
        for n in nodes
        if operator in n.simpleString(25)
    ]


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute `df` and return the column names and row count of each shuffle."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        (
            set(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def _walk_plan(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        yield node
        children = map(node.children().apply, range(node.children().size()))
    for child in children:
        yield from _walk_plan(child)
