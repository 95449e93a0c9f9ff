"""Runs independent writes concurrently, so that small writes don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_WRITES = 8


def run_concurrently(spark: SparkSession, writes: Iterable[Callable[[], None]]) -> None:
    """Run `writes` in a thread pool. If any fails, raise its error after all have finished."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()
