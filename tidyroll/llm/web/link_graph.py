"""Compute host trust and distrust scores with personalised PageRank over the link graph.

Trust propagates forward from trusted seeds, since good hosts seldom link to bad ones (Gyongyi,
Garcia-Molina and Pedersen, 2004). Distrust propagates backward from blocked seeds, since a host
that links to a bad one is suspect (Krishnan and Raj, 2006).

Edges are partitioned once into short adjacency lists and cached, so each iteration shuffles only
scores. If an executor is lost, its adjacency lists are recomputed from the materialised edges.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tidyroll.operators.combine import union_with_label, summarise
from tidyroll.operators.lookups import look_up
from tidyroll.session import shuffle_partitions
from tidyroll.storage import materialise

TRUST, DISTRUST = "trust", "distrust"

_SOURCE_KEY = ["signal", "host"]
_ADJACENCY_LIST_KEY = [*_SOURCE_KEY, "list_no"]


class _Graph(NamedTuple):
    """Adjacency `lists` per signal and host, and the high-degree `hubs` that are split across several lists."""

    lists: DataFrame
    hubs: DataFrame
    has_links: bool


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    list_links: int = 512,
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` reachable from a seed.

    `links` has `host` and `target`; links are deduplicated, and self-links and links with a null
    endpoint are dropped. `seeds` has `host` and a `signal` of `TRUST` or `DISTRUST`. The random walk
    follows a link with probability `damping`; otherwise, or at a dangling node, it restarts at a
    seed. Each signal's scores sum to its seed count, so thresholds are independent of graph size.
    Iteration stops once the remaining mass can add at most a `tolerance` fraction of the total.
    `list_links` is the approximate maximum size of an adjacency list. It reduces skew by spreading
    hubs across tasks and does not affect the result.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 up to 1, and tolerance positive")
    initial_mass = (
        seeds.where("host IS NOT NULL")
        .select(_SOURCE_KEY)
        .distinct()
        .withColumn("mass", lit(1.0))
    )
    steps = [materialise(initial_mass, "walks")]
    seed_counts = _total_mass_by_signal(steps[0])
    total_mass = dict(seed_counts)
    with _cached_graph(links, list_links) as graph:
        step_mass = seed_counts if graph.has_links else {}
        while any(
            mass * damping / (1 - damping) > tolerance * total_mass[signal]
            for signal, mass in step_mass.items()
        ):
            steps.append(
                materialise(_propagate_step(steps[-1], graph, damping), "walks")
            )
            step_mass = _total_mass_by_signal(steps[-1])
            total_mass = {
                signal: mass + step_mass.get(signal, 0)
                for signal, mass in total_mass.items()
            }

    # Restarting at a seed repeats the same walks, so restarts only rescale the accumulated mass.
    scales = {
        signal: seed_counts.get(signal, 0) / total_mass.get(signal, 1)
        for signal in (TRUST, DISTRUST)
    }
    score_exprs = {
        signal: f"sum(if(signal = '{signal}', mass, 0)) * {scale!r}D"
        for signal, scale in scales.items()
    }
    return summarise(reduce(DataFrame.unionByName, steps), ["host"], **score_exprs)


@contextmanager
def _cached_graph(links: DataFrame, list_links: int) -> Iterator[_Graph]:
    forward_edges = materialise(
        links.where("host != target").select("host", "target").distinct(), "links"
    )
    edges = union_with_label(
        {TRUST: forward_edges, DISTRUST: forward_edges.toDF("target", "host")}, "signal"
    )
    degrees = summarise(
        edges, _SOURCE_KEY, degree="count(*)", lists=f"ceil(count(*) / {list_links})"
    )
    hubs = materialise(degrees.where("lists > 1"), "hubs")

    edges_with_degree = look_up(
        edges, hubs, _SOURCE_KEY, ["target"], "left", size="degree"
    )
    salted = edges_with_degree.withColumn(
        "list_no", expr("pmod(xxhash64(target), ifnull(lists, 1))")
    )
    partitioned = salted.repartition(
        shuffle_partitions(links.sparkSession), *_ADJACENCY_LIST_KEY
    )
    adjacency = summarise(
        partitioned,
        _ADJACENCY_LIST_KEY,
        degree="ifnull(max(degree), count(*))",
        targets="collect_list(target)",
    )
    adjacency = adjacency.sortWithinPartitions(_ADJACENCY_LIST_KEY).persist()
    try:
        # count() populates the cache; Spark only reuses the partitioning once the cache is populated.
        yield _Graph(adjacency, hubs, adjacency.count() > 0)
    finally:
        adjacency.unpersist()


def _propagate_step(step: DataFrame, graph: _Graph, damping: float) -> DataFrame:
    """Propagate one hop and return the damped `mass` per signal and host."""
    list_no_expr = "explode(sequence(0L, ifnull(lists, 1) - 1)) AS list_no"
    outgoing = step.join(graph.hubs, _SOURCE_KEY, "left").selectExpr(
        *_SOURCE_KEY, "mass", list_no_expr
    )
    contributions = graph.lists.join(outgoing, _ADJACENCY_LIST_KEY).selectExpr(
        "signal", "mass / degree AS share", "explode(targets) AS host"
    )
    return contributions.groupBy(_SOURCE_KEY).agg(
        (damping * F.sum("share")).alias("mass")
    )


def _total_mass_by_signal(step: DataFrame) -> dict[str, float]:
    return dict(step.groupBy("signal").sum("mass").collect())
