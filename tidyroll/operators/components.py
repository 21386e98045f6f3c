"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every task computes the components of its local edges, and every node takes its root with
the lowest priority as its parent. The graph shrinks by a constant factor in expectation, so even long
chains converge in a logarithmic number of iterations. No step needs all of a node's edges in one partition.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tidyroll.operators.combine import summarise
from tidyroll.operators.lookups import look_up
from tidyroll.storage import materialise

# Arrow batches merged at a time: about two million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 200

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Compute the connected components of an undirected graph from an edge list of two bigint columns.

    Returns `node` and `component`, the ID of a representative node. Edges are coalesced into fewer
    partitions as the graph shrinks, because a task with more edges can merge more nodes.
    """
    edges = edges.toDF("source", "target")
    levels = []
    for seed in count():
        edges = materialise(edges.distinct(), "edges")
        coalesced_edges = edges.coalesce(edges.count() // edges_per_task + 1)
        star_edges = coalesced_edges.mapInArrow(
            partial(_build_star_edges, seed=seed),
            "node bigint, root bigint, priority bigint",
        )
        # A node has at most one root per chunk of edges, regardless of its degree.
        level = summarise(
            star_edges,
            ["node"],
            parent="min_by(root, priority)",
            roots="collect_set(root)",
        )
        levels.append(materialise(level, "components"))
        if levels[-1].where("size(roots) > 1").isEmpty():
            break
        edges = _contract_edges(levels[-1])

    labels = levels.pop().selectExpr("node", "parent AS component")
    for level in reversed(levels):
        parent_labels = look_up(
            level,
            labels.withColumnRenamed("node", "parent"),
            ["parent"],
            ["node"],
            "left",
        )
        labels = parent_labels.selectExpr(
            "node", "ifnull(component, parent) AS component"
        )
    return labels


def _contract_edges(level: DataFrame) -> DataFrame:
    """Return the edges of the contracted graph, whose nodes are this iteration's parents."""
    # Deduplicate root pairs before the join so a giant component does not become a hot key.
    root_pairs = level.selectExpr("parent AS one", "explode(roots) AS root").distinct()
    parents = level.selectExpr("node AS root", "parent AS other")
    parent_edges = root_pairs.join(parents, "root").where("one != other")
    return parent_edges.selectExpr(
        "least(one, other) AS source", "greatest(one, other) AS target"
    )


def _build_star_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, link every node to the lowest-priority node in its local component."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        priorities, first_indices, node_indices = np.unique(
            _node_priority(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = label_local_components(*np.split(node_indices, 2), len(nodes))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
        )


def _node_priority(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Map node IDs to priorities with a seeded 64-bit bijective hash, identical across an iteration's tasks."""
    hashes = nodes.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**64, size=2, dtype=np.uint64
    ) | np.uint64(1):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * multiplier
    return hashes.view(np.int64)


def label_local_components(
    sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Label each node from 0 to `size` - 1 with the smallest node index in its component."""
    roots = np.arange(size)
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots
