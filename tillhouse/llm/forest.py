"""Generate candidate pairs with a sort-based LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is sorted by a key taken from a different offset in the MinHash signatures, so the leaves
under any node are contiguous and similar sets share long prefixes. Each leaf ascends from its
deepest node until the node contains `neighbours` other leaves. Dense regions are thus searched at
depth and sparse ones near the root, which bounds the candidates per leaf for any cluster size.
Less similar leaves can still separate a true pair in sort order, so nodes with more than
`neighbours` leaves are also passed on in full for exact comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import flatten_bytes
from tillhouse.llm.links import EDGE_SCHEMA
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize_to_parquet

# Signature offset between consecutive trees, so that their upper levels are independent.
OWN_SYMBOLS = 8
MAX_DEPTH = 32
SWEEP_SCHEMA = pa.schema({"low": pa.int64(), "high": pa.int64(), "key": pa.binary()})


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters for finding pairs with Jaccard similarity of at least `threshold`.

    `miss` is the false negative probability for a pair exactly at the threshold. It applies
    separately to the minimum prefix depth and to the minimum number of matching symbols.
    """

    threshold: float
    trees: int = 24
    neighbours: int = 4
    miss: float = 1e-5

    @property
    def symbols(self) -> int:
        return max(self.trees * OWN_SYMBOLS, MAX_DEPTH)

    @property
    def least_depth(self) -> int:
        """The minimum prefix length that a candidate pair must share."""
        miss_probs = {
            d: (1 - self.threshold**d) ** self.trees for d in range(1, OWN_SYMBOLS + 1)
        }
        return max(
            (depth for depth, prob in miss_probs.items() if prob <= self.miss),
            default=1,
        )

    def least_agreement(self, n_symbols: int) -> int:
        """Return the matches required out of `n_symbols`, given the false negative rate `miss`."""
        t = self.threshold
        pmf = (
            math.comb(n_symbols, k) * t**k * (1 - t) ** (n_symbols - k)
            for k in range(n_symbols)
        )
        return sum(tail <= self.miss for tail in accumulate(pmf))

    def neighbouring(self, leaves: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Find candidate pairs among leaves sorted by `key` (tree index followed by symbols)."""
        keys = flatten_bytes(leaves["key"])[0].reshape(-1, 1 + MAX_DEPTH)
        ids = leaves["doc_id"].to_numpy()
        n_leaves = len(keys)
        lags = range(1, min(self.neighbours, n_leaves - 1) + 1)
        lcp_next, lcp_prev = np.full((2, self.neighbours, n_leaves), -1, np.int8)
        for lag in lags:
            mismatches = np.ones((n_leaves - lag, MAX_DEPTH + 2), bool)
            np.not_equal(keys[lag:], keys[:-lag], out=mismatches[:, :-1])
            lcp_next[lag - 1, :-lag] = lcp_prev[lag - 1, lag:] = (
                mismatches.argmax(axis=1) - 1
            )

        # Use the longest common prefixes on both sides to find the deepest node with enough neighbours.
        two_sided_depth = np.minimum(lcp_next[:-1], lcp_prev[-2::-1]).max(
            axis=0, initial=-1
        )
        depth = np.maximum(two_sided_depth, np.maximum(lcp_next[-1], lcp_prev[-1]))
        skipped, left = np.nonzero(lcp_next >= self.least_depth)
        right = left + skipped + 1
        is_candidate = (skipped == 0) | (
            lcp_next[skipped, left] >= np.minimum(depth[left], depth[right])
        )
        is_candidate &= (keys[left, 1:] == keys[right, 1:]).sum(
            axis=1
        ) >= self.least_agreement(MAX_DEPTH)
        left = ids[left[is_candidate]]
        right = ids[right[is_candidate]]
        return {"low": np.minimum(left, right), "high": np.maximum(left, right)}


def candidate_pairs(
    signatures: DataFrame, config: LSHForestConfig, folder: Folder
) -> DataFrame:
    """Return id pairs (`low`, `high`) with their `surplus` of matching symbols over the minimum.

    `signatures` has columns `doc_id` and `signature`, and is scanned several times. Leaves are
    range-partitioned with the id as the final sort key, so identical signatures don't cause skew.
    """
    leaves = _leaf_keys(signatures, config, MAX_DEPTH)
    overlap = 2 * config.neighbours

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's candidate pairs, then its boundary leaves with a non-null `key`."""
        head = tail = None
        for batch in batches:
            window = batch if tail is None else pa.concat_batches([tail, batch])
            pairs = config.neighbouring(window)
            yield pa.record_batch(
                pairs | {"key": pa.nulls(len(pairs["low"]))}, SWEEP_SCHEMA
            )
            head = window[:overlap] if head is None or len(head) < overlap else head
            tail = window[-overlap:]
        for boundary in () if head is None else (head, tail):
            yield pa.record_batch(
                [boundary["doc_id"], boundary["doc_id"], boundary["key"]],
                schema=SWEEP_SCHEMA,
            )

    def find_boundary_pairs(group: pa.Table) -> pa.Table:
        sorted_leaves = group.sort_by([("key", "ascending"), ("doc_id", "ascending")])
        return pa.table(
            config.neighbouring(pa.concat_batches(sorted_leaves.to_batches()))
        )

    @F.arrow_udf("long")
    def count_matching_symbols(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = flatten_bytes(left)[0] == flatten_bytes(right)[0]
        return pa.array(matches.reshape(-1, config.symbols).sum(axis=1))

    scanned = leaves.orderBy("key", "doc_id").mapInArrow(
        scan_partition, f"{EDGE_SCHEMA}, key binary"
    )
    scanned = materialize_to_parquet(scanned, folder)
    is_boundary = F.col("key").isNotNull()
    boundaries = (
        scanned.filter(is_boundary)
        .select("key", F.col("low").alias("doc_id"))
        .distinct()
    )
    boundary_pairs = boundaries.groupBy(
        F.substring("key", 1, 1 + config.least_depth)
    ).applyInArrow(find_boundary_pairs, EDGE_SCHEMA)
    pairs = (
        scanned.filter(~is_boundary)
        .drop("key")
        .union(boundary_pairs)
        .filter("low < high")
        .distinct()
    )

    for id_col in ("low", "high"):
        pairs = pairs.join(
            signatures.select("doc_id", "signature").toDF(id_col, f"of_{id_col}"),
            id_col,
        )
    n_matches = count_matching_symbols.asNondeterministic()("of_low", "of_high")
    surplus = (n_matches - config.least_agreement(config.symbols)).alias("surplus")
    return materialize_to_parquet(
        pairs.select("low", "high", surplus).filter("surplus >= 0"), folder
    )


def oversized_node_edges(signatures: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Connect the leaves of each node at `least_depth` that has more than `neighbours` leaves.

    Edges run from the node's minimum id to every other id, regardless of signature similarity, so
    there is at most one per leaf. In smaller nodes, `candidate_pairs` already checks every pair.
    """
    leaves = _leaf_keys(signatures, config, config.least_depth).toDF("key", "high")
    nodes = leaves.groupBy("key").agg(
        F.min("high").alias("low"), F.count("*").alias("leaves")
    )
    oversized = nodes.filter(F.col("leaves") > config.neighbours)
    return (
        lookup_join(leaves, oversized, ["key"])
        .select("low", "high")
        .filter("low < high")
        .distinct()
    )


def _leaf_keys(signatures: DataFrame, config: LSHForestConfig, depth: int) -> DataFrame:
    """Return one row per `doc_id` and tree, with a `key` of the tree index and `depth` symbols."""
    doubled = F.concat("signature", "signature")
    keys = (
        F.concat(
            F.lit(bytes([tree])), F.substring(doubled, tree * OWN_SYMBOLS + 1, depth)
        )
        for tree in range(config.trees)
    )
    return signatures.select(F.explode(F.array(*keys)).alias("key"), "doc_id")
