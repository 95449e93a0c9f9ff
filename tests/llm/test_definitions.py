"""Test corpus jobs that can be expressed in SQL against their reference queries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.comparison import (
    assert_same_rows,
    get_column_types,
    run_duckdb_query,
)
from tillhouse.definitions import get_reference_sql
from tillhouse.llm.jobs import near_duplicate_groups, url_verdicts

# Synthetic URLs for this test.
URLS = (
    None,
    "",
    "example.com/en/",
    "https://example.com",
    "https://EXAMPLE.com/en/a?to=http://b.net/es/",
    "https://a.www.example.com/en/#top",
    "https://notexample.com/en/",
    "https://example.com/EN/",
    "https://example.net:8080/es/",
    "https://É.example.net/fr/",
)


def make_numbered_text(start: int, num_shingles: int) -> str:
    """Build a text of consecutively numbered words with `num_shingles` five-word shingles."""
    return " ".join(f"w{i}" for i in range(start, start + num_shingles + 4))


@pytest.fixture(scope="module", params=["supplied", "borderline"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "supplied":
        return str(data_dir / "sf0.01")
    at_threshold = make_numbered_text(0, 100), make_numbered_text(0, 85)
    below_threshold = make_numbered_text(200, 100), make_numbered_text(200, 84)
    chain = [make_numbered_text(400 + 8 * step, 100) for step in range(5)]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        "ONE",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "pages": {"page_id": range(len(URLS)), "url": URLS},
    }
    corpus_dir = tmp_path_factory.mktemp("borderline")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("job", [near_duplicate_groups, url_verdicts])
def test_job_matches_reference_sql(spark, folder, job):
    expected = run_duckdb_query(get_reference_sql(job), folder)
    actual = job(spark, folder).toArrow()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
