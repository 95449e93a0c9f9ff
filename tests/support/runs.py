"""Helpers to run jobs concurrently, inject failures and inspect job output."""

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import Job
from tillhouse.sources.tables import Table, TableSpec
from tillhouse.sources.warehouse import Warehouse


def run_jobs_concurrently(
    spark: SparkSession, jobs: Mapping[str, Job], source_dir: str
) -> dict[str, Future]:
    """Return a completed future per job. Small jobs mostly wait, so they run in a thread pool."""

    def run_job(job: Job) -> pa.Table:
        return job(spark, str(source_dir)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


@contextmanager
def stopped(
    spec: TableSpec, method: str = "_overwrite", skip: int = 0
) -> Iterator[None]:
    """Make a table's `method` raise on entry after `skip` calls, and assert that the job fails."""
    original, calls = getattr(Table, method), []

    def inject_failure(table: Table, *args, **kwargs):
        if table.spec.name == spec.name:
            calls.append(method)
            if len(calls) > skip:
                raise RuntimeError("simulated stop")
        return original(table, *args, **kwargs)

    with patch.object(Table, method, inject_failure), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "simulated stop" in f"{exc_info.value} {exc_info.value.__cause__}"


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table_path(warehouse: Warehouse, spec: TableSpec) -> Path:
    return Path(urlparse(warehouse.root.path).path, f"{spec.name}.parquet")


def list_data_files(
    warehouse: Warehouse, spec: TableSpec, partition: str = ""
) -> list[Path]:
    return sorted((table_path(warehouse, spec) / partition).rglob("part-*.parquet"))


def assert_files_sorted(warehouse: Warehouse, spec: TableSpec, *columns: str) -> None:
    files = list_data_files(warehouse, spec)
    assert files
    for file in files:
        rows = pq.ParquetFile(file).read(list(columns)).to_pylist()
        keys = [tuple(row[name] for name in columns) for row in rows]
        assert keys == sorted(keys), file


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final AQE plan once an action has run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
