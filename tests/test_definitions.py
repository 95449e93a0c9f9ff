"""Test each job against its reference SQL on the supplied, fuzzed and empty datasets."""

import pytest

from tests.support.comparison import (
    assert_same_rows,
    get_column_types,
    run_duckdb_query,
)
from tests.support.runs import run_jobs_concurrently
from tests.support.shops import SourceFolder
from tests.support.tangle import write_fuzz_tables
from tillhouse.definitions import get_reference_sql
from tillhouse.jobs import discover_jobs

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module", params=["supplied", "tangled", "empty"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def folder(kind, data_dir, tmp_path_factory) -> str:
    if kind == "supplied":
        return str(data_dir / "sf0.01")
    source = SourceFolder(tmp_path_factory.mktemp(kind))
    return (write_fuzz_tables(source) if kind == "tangled" else source).path


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_jobs_concurrently(spark, JOBS_WITH_SQL, folder)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, results, folder, kind):
    expected = run_duckdb_query(get_reference_sql(JOBS_WITH_SQL[name]), folder)
    assert expected.num_rows or kind == "empty", "the input doesn't exercise this job"
    actual = results[name].result()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
