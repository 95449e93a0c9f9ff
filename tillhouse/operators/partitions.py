"""Partition sizing by row count, for steps where shuffle size is a poor predictor of memory use."""

from math import ceil

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000


def task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core, with at most about `ROWS_PER_TASK` rows per task.

    AQE coalesces partitions by compressed size, regardless of how many rows a task produces from
    them. It doesn't coalesce a shuffle with an explicit partition count.
    """
    return max(spark.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))
