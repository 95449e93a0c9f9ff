"""Contract verified edges within each partition and compute their connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.components import connected_components
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize_to_parquet

EDGE_SCHEMA = "low long, high long"
CONTRACTED_AT_ONCE = 1_000_000


def spanning_stars(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with edges from its minimum id to the rest."""
    ids, endpoints = np.unique(np.concatenate([one, other]), return_inverse=True)
    parent = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(ids))
    return ids[parent[is_leaf]], ids[is_leaf]


def groups(edges: DataFrame, folder: Folder) -> DataFrame:
    """Label each `node` in the (`low`, `high`) edges with the minimum id of its `component`.

    Each task first contracts its edges in bounded chunks to reduce the number of distributed
    iterations. Partitioning by `high` lets a task see the minimum neighbour of each of its nodes.
    Tasks that share a dense component then choose the same root and emit overlapping edges,
    instead of each producing a different star.
    """
    limit = CONTRACTED_AT_ONCE

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _buffer_batches(batches, limit):
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            yield pa.record_batch(list(spanning_stars(*endpoints)), ["low", "high"])

    edges = materialize_to_parquet(edges, folder)
    return connected_components(
        edges.hint("rebalance", "high").mapInArrow(contract_edges, EDGE_SCHEMA)
    )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= limit:
            yield buffer
            buffer, n_rows = [], 0
    if buffer:
        yield buffer
