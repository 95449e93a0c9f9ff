"""Test URL verdicts against a brute-force reference implementation. All URLs are synthetic."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support.comparison import values
from tillhouse.llm.jobs import DEFAULT_URL_RULES, url_verdicts
from tillhouse.llm.urls import apply_url_rules

RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    verdict, rule = max(matches)[2:] if matches else ("allow", None)
    return host, path, rule, verdict


def collect_url_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "rule", "prefix", "best"], pages_df.page_id)
    )
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return [
        row[1:]
        for row in values(
            apply_url_rules(pages_df, rules_df, **options), *RESULT_COLUMNS
        )
    ]


def test_sample_pages_match_reference(spark, data_dir):
    urls = values(pq.read_table(data_dir / "sf0.1/pages.parquet"), "page_id", "url")
    expected = [
        (page_id, *reference_url_verdict(url, DEFAULT_URL_RULES))
        for page_id, url in urls
    ]
    assert (
        values(url_verdicts(spark, str(data_dir / "sf0.1")), *RESULT_COLUMNS)
        == expected
    )


def test_edge_case_urls_match_reference(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "x://example.com",
            "x://example.com?/en/",
        ),
        *(
            "x://WWW.Example.com/en/a#b",
            "x://notexample.com/en/",
            "x://example.com/EN/",
        ),
        *(
            "x://example.com:80/en/",
            "x://É.net/es/\n?q=y://com/",
            "x://net/fr",
            "x://.net/fr/",
        ),
        f"x://{'a.' * 50_000}example.com/en/{'b/' * 50_000}",
    ] * 2
    expected = [reference_url_verdict(url, DEFAULT_URL_RULES) for url in urls]
    assert collect_url_verdicts(spark, urls, DEFAULT_URL_RULES) == expected
    assert expected[6] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_large_rule_set_matches_reference_despite_hash_collisions(spark, prefix_bytes):
    rng = Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = ["https://" + "".join(random_host_and_path()) for _ in range(1_500)]
    expected = [reference_url_verdict(url, rules) for url in urls]
    assert (
        collect_url_verdicts(spark, urls, rules, prefix_bytes=prefix_bytes) == expected
    )


def test_handles_incomplete_rules_and_empty_inputs(spark):
    rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("b", "/", None),
        ("A", None, "allow"),
    ]
    verdicts = collect_url_verdicts(
        spark, ["x://a/", "x://b/", None], rules, default="block"
    )
    assert [row[2:] for row in verdicts] == [
        ("a", "allow"),
        (None, "block"),
        (None, "block"),
    ]
    assert collect_url_verdicts(spark, ["x://a/"], []) == [("a", "/", None, "allow")]
    assert collect_url_verdicts(spark, [], rules) == []
