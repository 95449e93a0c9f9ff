"""Test that jobs without reference SQL handle fuzzed, minimal and empty input."""

import math

import pytest

from tests.support.comparison import as_dicts
from tests.support.runs import run_jobs_concurrently
from tests.support.shops import SourceFolder, line, make_order
from tests.support.tangle import write_fuzz_tables
from tillhouse.definitions import get_reference_sql
from tillhouse.jobs import discover_jobs

JOBS_WITHOUT_SQL = {
    name: job for name, job in discover_jobs().items() if not get_reference_sql(job)
}


@pytest.fixture(scope="module", params=["tangled", "two orders", "empty"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(spark, kind, tmp_path_factory):
    shop = SourceFolder(tmp_path_factory.mktemp("shop"))
    if kind == "tangled":
        write_fuzz_tables(shop)
    elif kind == "two orders":
        shop.land(
            "raw_orders",
            [make_order("early", "2025-03-01"), make_order("late", "2025-12-20")],
        )
        shop.land("raw_order_items", [line("early"), line("late")])
    return run_jobs_concurrently(spark, JOBS_WITHOUT_SQL, shop.path)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_returns_finite_values_and_no_spurious_rows(name, results, kind):
    # Run summaries also list empty tables with a row count of 0, so exclude those rows.
    rows = [
        row for row in as_dicts(results[name].result()) if row.get("row_count") != 0
    ]
    float_values = [
        value for row in rows for value in row.values() if isinstance(value, float)
    ]
    assert all(map(math.isfinite, float_values))
    if kind != "two orders":
        assert bool(rows) == (kind == "tangled")
