"""Helpers for inspecting Spark physical plans and execution metrics."""

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_executed_nodes(df: DataFrame) -> Iterator:
    """Yield the physical plan nodes of an already collected DataFrame, including those inside AQE query stages."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def get_operator_metrics(
    dfs: Iterable[DataFrame], operator_name: str, metric_name: str
) -> list[int]:
    """Return the metric's value for each operator with the given name. The DataFrames must already be collected."""
    nodes = (
        node
        for df in dfs
        for node in iter_executed_nodes(df)
        if node.nodeName() == operator_name
    )
    return [node.metrics().apply(metric_name).value() for node in nodes]


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    df.collect()
    shuffles = (
        node for node in iter_executed_nodes(df) if node.nodeName() == "Exchange"
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def max_avg_rows_per_task(*dfs: DataFrame) -> float:
    """Return the highest mean output rows per task of any Generate, Expand or Join node in collected DataFrames."""
    nodes = (node for df in dfs for node in iter_executed_nodes(df))
    return max(
        node.metrics().apply("numOutputRows").value()
        / max(node.execute().getNumPartitions(), 1)
        for node in nodes
        if node.nodeName().endswith(("Generate", "Expand", "Join"))
    )


def count_jobs_started(spark: SparkSession, action: Callable[[], object]) -> int:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
