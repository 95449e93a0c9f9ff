"""Test near-duplicate detection against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    reference_connected_components,
    prose,
    replace_random_words,
)
from tests.support.comparison import values
from tests.support.runs import settings
from tillhouse.llm import families, links
from tillhouse.llm.forest import MAX_DEPTH, LSHForestConfig, candidate_pairs
from tillhouse.llm.jobs import near_duplicate_groups
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tillhouse.llm.shingles import hash_multipliers, shingle_sets, signature
from tillhouse.sources.scratch import create_scratch_folder

SMALL_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def reference_near_duplicates(
    rows: list[tuple[int, str]], threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    )
    components = reference_connected_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), components[n], components[n] == n) for n in shingles
    )


def collect_components(result) -> list[tuple]:
    return values(result, "doc_id", "n_shingles", "component_id", "kept")


def test_sample_corpus_groups_match_brute_force(spark, data_dir):
    rows = values(
        pq.read_table(data_dir / "sf0.01/documents.parquet"), "doc_id", "text"
    )
    assert collect_components(
        near_duplicate_groups(spark, str(data_dir / "sf0.01"))
    ) == reference_near_duplicates(rows, 85)


def test_near_threshold_cluster_and_transitive_chain_match_brute_force(spark):
    rng = Random(1)
    base_text = prose(rng, 150)
    passage = prose(rng, 60)
    chain = [prose(rng, 100)]
    cluster = [
        replace_random_words(rng, base_text, f"x{n}", rng.randint(0, 5))
        for n in range(400)
    ]
    for step in range(60):
        chain.append(replace_random_words(rng, chain[-1], f"y{step}"))
    shared_prefix_texts = [
        f"{passage} {prose(rng, rng.randint(3, 80))}" for _ in range(300)
    ]
    texts = [*cluster, *chain, *shared_prefix_texts]
    rng.shuffle(texts)
    with settings(spark, SMALL_TASKS_CONF):
        result = near_duplicates(documents(spark, enumerate(texts)), block_weight=40)
    assert collect_components(result) == reference_near_duplicates(
        [*enumerate(texts)], 80
    )


@pytest.mark.parametrize(
    "percent, own_words, block_weight", [(85, 16, 1_000), (80, 24, 5_000)]
)
def test_finds_duplicate_pair_among_partially_similar_pages(
    spark, percent, own_words, block_weight
):
    rng = Random(3)
    forest = LSHForestConfig(percent / 100)
    num_pages = 3_000
    template = prose(rng, 204)
    multipliers = hash_multipliers(forest.symbols)
    pages = [f"{template} {prose(rng, 150)}" for _ in range(num_pages)]
    # Any two of these are near-duplicates. Pick the pair with the least similar signatures, which
    # is the farthest apart in an LSH tree.
    short_pages = [f"{template} {prose(rng, own_words)}" for _ in range(100)]
    signatures = np.array(
        [
            list(signature(shingles, multipliers))
            for shingles in shingle_sets(pa.array(short_pages), 5)
        ]
    )
    match_counts = (signatures[:, None] == signatures).sum(axis=2)
    pair = [
        short_pages[i]
        for i in np.unravel_index(match_counts.argmin(), match_counts.shape)
    ]
    assert match_counts.min() >= forest.least_agreement(forest.symbols)

    rows = [*enumerate([*pages, *pair])]
    result = near_duplicates(
        documents(spark, rows), percent / 100, block_weight=block_weight
    )
    assert collect_components(result)[num_pages:] == reference_near_duplicates(
        rows[num_pages:], percent
    )
    assert values(result.filter("NOT kept"), "doc_id", "component_id") == [
        (num_pages + 1, num_pages)
    ]


def test_comparison_cost_is_linear_for_near_duplicates_and_templated_pages(
    spark, monkeypatch
):
    rng = Random(2)
    base_text = prose(rng, 300)
    template = prose(rng, 160)
    duplicates = [replace_random_words(rng, base_text, f"x{i}") for i in range(1_500)]
    pages = [f"{template} {prose(rng, 32)}" for _ in range(1_500)]
    texts = [*duplicates, *pages, *(f"{page} again" for page in pages[:500])]

    tile_counts = []
    original_compare = families._compared

    def compare_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(families, "_compared", compare_spy)
    result = near_duplicates(documents(spark, enumerate(texts)), 0.85, block_weight=50)
    assert values(result.filter("kept"), "doc_id") == [0, *range(1_500, 3_000)]
    assert sum(tile_counts) < len(texts)


def test_handles_threshold_boundaries_and_edge_case_texts(spark):
    words = [f"w{i}" for i in range(24)]
    long_text = prose(Random(0), 150_000)
    texts = [
        *(" ".join(words[:count]) for count in (24, 21)),
        " ".join(words[4:]),
        *(
            None,
            None,
            "",
            " \n",
            "Few  WORDS",
            "few\twords",
            "words few",
            "É",
            "é",
            "a\xa0b",
        ),
        *(long_text, long_text + " more", long_text[:9_000]),
    ]
    rows = [(10 - i, text) for i, text in enumerate(texts)]
    result = collect_components(
        near_duplicates(documents(spark, rows, "kept", "pivot", "digest"), 0.85)
    )
    assert result == reference_near_duplicates(rows, 85)
    assert result[-3:] == [(8, 16, 8, True), (9, 17, 9, True), (10, 20, 9, False)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = (prose(Random(seed), 200) for seed in (0, 1))
    rows = [
        (5, text),
        (2, text + " end"),
        (2, text + " end"),
        (None, text),
        (7, other_text),
        (8, None),
    ]
    source_df = documents(spark, rows, "kept", "count")
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, 2, 7, 8]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_identical_signatures_are_connected_with_linear_candidate_count(spark):
    forest = LSHForestConfig(0.8, trees=1)
    num_docs = 2_000
    rows = [(doc_id, bytes(forest.symbols)) for doc_id in range(num_docs)]
    signatures_df = spark.createDataFrame(rows, "doc_id long, signature binary")
    with settings(spark, SMALL_TASKS_CONF), create_scratch_folder(
        spark, "test"
    ) as scratch_dir:
        pairs = values(
            candidate_pairs(signatures_df, forest, scratch_dir), "low", "high"
        )
    assert len(pairs) <= 2 * forest.neighbours * num_docs
    assert set(reference_connected_components(range(num_docs), pairs).values()) == {0}


def test_neighbour_search_widens_only_for_sparse_prefixes():
    def get_neighbour_pairs(*prefixes: str) -> set:
        keys = [bytes(9) + prefix.encode().ljust(MAX_DEPTH - 8) for prefix in prefixes]
        leaves = pa.record_batch({"key": keys, "doc_id": range(len(keys))})
        return set(
            zip(*LSHForestConfig(0.8, neighbours=2).neighbouring(leaves).values())
        )

    assert get_neighbour_pairs("a", "a", "b") == {(0, 1), (1, 2), (0, 2)}
    assert get_neighbour_pairs(*"aaabbb") == {
        *combinations(range(3), 2),
        (2, 3),
        *combinations(range(3, 6), 2),
    }


def test_signature_match_counts_have_binomial_mean_and_variance():
    rng = np.random.default_rng(0)
    multipliers = hash_multipliers(192)
    match_counts = []
    for shingles in rng.integers(2**63, size=(2_000, 50), dtype=np.uint64):
        left, right = (
            signature(subset, multipliers) for subset in (shingles[:45], shingles[5:])
        )
        match_counts.append(sum(map(int.__eq__, left, right)))
    assert np.mean(match_counts) == pytest.approx(192 * 0.8, rel=0.01)
    assert np.var(match_counts) == pytest.approx(192 * 0.8 * 0.2, rel=0.15)


@pytest.mark.parametrize("at_once", [50, 1_000])
def test_components_are_independent_of_contraction_batch_size(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr(links, "CONTRACTED_AT_ONCE", at_once)
    edges = [sorted(Random(seed).sample(range(-500, 500), 2)) for seed in range(600)]
    expected = reference_connected_components(np.ravel(edges).tolist(), edges)
    with settings(spark, SMALL_TASKS_CONF), create_scratch_folder(
        spark, "test"
    ) as scratch_dir:
        result = links.groups(
            spark.createDataFrame(edges, links.EDGE_SCHEMA), scratch_dir
        )
        assert dict(values(result, "node", "component")) == expected


def test_small_graph_is_contracted_by_multiple_tasks(spark, monkeypatch):
    task_count = spark.sparkContext.accumulator(0)
    original_spanning_stars = links.spanning_stars

    def spanning_stars_spy(*endpoints):
        task_count.add(1)
        return original_spanning_stars(*endpoints)

    monkeypatch.setattr(links, "spanning_stars", spanning_stars_spy)
    edges = [(node, node + 1) for node in range(200) if node % 4 < 3]
    with settings(spark, SMALL_TASKS_CONF), create_scratch_folder(
        spark, "test"
    ) as scratch_dir:
        result = links.groups(
            spark.createDataFrame(edges, links.EDGE_SCHEMA), scratch_dir
        )
        assert values(result, "node", "component") == [
            (n, n - n % 4) for n in range(200)
        ]
    assert task_count.value > 1


def test_component_split_across_tasks_contracts_to_spanning_tree(spark, monkeypatch):
    rng, num_nodes = Random(7), 1_000
    edges = [(0, node) for node in range(1, num_nodes)]
    edges += [
        (rng.randrange(node), node) for node in range(1, num_nodes) for _ in range(20)
    ]
    edge_counts = []
    original_connected_components = links.connected_components

    def connected_components_spy(contracted_df):
        edge_counts.append(contracted_df.distinct().count())
        return original_connected_components(contracted_df)

    monkeypatch.setattr(links, "connected_components", connected_components_spy)
    with settings(spark, SMALL_TASKS_CONF), create_scratch_folder(
        spark, "test"
    ) as scratch_dir:
        result = links.groups(
            spark.createDataFrame(edges, links.EDGE_SCHEMA), scratch_dir
        )
        assert values(result, "node", "component") == [
            (node, 0) for node in range(num_nodes)
        ]
    assert edge_counts == [num_nodes - 1]
