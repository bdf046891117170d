"""Group near-duplicates by finding the connected components of their similarity graph.

Near-duplicates have many redundant edges. Each task first reduces its edges to one per node, so
only a spanning forest is stored and shuffled, and the distributed passes start from short paths.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.workers import prepare_workers
from chartlake.operators.graphs import connected_components
from chartlake.operators.groups import with_group_aggregates
from chartlake.sources.scratch import Scratch

_LINK_SCHEMA = "a bigint, b bigint"


def with_component_minimum(
    nodes: DataFrame,
    edges: DataFrame,
    value: Column | str,
    scratch: Scratch,
    links_per_task: int = 500_000,
) -> DataFrame:
    """Add to each materialized ``node`` the ``minimum`` of ``value`` in its connected component.

    ``edges`` has two bigint columns. Each task buffers at most about ``links_per_task`` edges at a
    time. The result is valid only for the lifetime of ``scratch``.
    """
    prepare_workers(nodes.sparkSession)
    compact = partial(_compact_edges, limit=links_per_task)
    forests = scratch.keep(edges.toDF("a", "b").mapInArrow(compact, _LINK_SCHEMA))
    coalesced = forests.coalesce(max(1, math.ceil(forests.count() / links_per_task)))
    roots = connected_components(coalesced.mapInArrow(compact, _LINK_SCHEMA))
    labeled = nodes.join(roots, "node", "left").withColumn(
        "component", F.nvl("component", "node")
    )
    grouped = with_group_aggregates(
        scratch.keep(labeled), ["component"], minimum=F.min(value)
    )
    return grouped.drop("component")


def compute_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` to the smallest node in their connected component.

    Edges are given as pairs ``(src[i], dst[i])``.
    """
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def _compact_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= limit:
            buffer = [_build_spanning_forest(buffer)]
            edge_count = len(buffer[0])
            if 2 * edge_count >= limit:
                yield buffer.pop()
                edge_count = 0
    if buffer:
        yield _build_spanning_forest(buffer)


def _build_spanning_forest(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component."""
    endpoints = np.concatenate(
        [batch[col].to_numpy() for col in "ab" for batch in edge_batches]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[compute_component_roots(len(nodes), *indices.reshape(2, -1))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
