"""Near-duplicate embedding detection using spherical-cap filters and exact verification.

Identical vectors collapse into one node. Each node is assigned to the bucket of every filter it
matches, where cosine similarities are computed in bounded tiles. A tile emits link counts and a
spanning forest rather than pairs, and each pair is counted only in the first filter it shares.

An oversized bucket is usually one dense cluster. Vectors within half the threshold angle of its
centre are all linked to each other, so they are counted as a clique and compared only with vectors
outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tidyroll.llm.common.batches import iter_group_batches
from tidyroll.llm.common.columns import bind_once
from tidyroll.llm.common.tiles import TILE_KEY, assign_block, block_count
from tidyroll.llm.dedup.classes import (
    compute_cluster_labels,
    add_cluster_labels,
    find_dominant_labels,
    tiles_across_labels,
)
from tidyroll.llm.dedup.product_code import CapFilters, design_filters, normalise_rows
from tidyroll.operators.combine import summarise
from tidyroll.operators.components import label_local_components
from tidyroll.operators.lookups import look_up
from tidyroll.session import repartition_small_scan
from tidyroll.storage import materialise, temporary_scratch

# A bucket id stores the filter id in this many low bits and the vector dimension in the high bits.
_FILTER_BITS = 42
_DECODE_BATCH_ROWS = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorSimilarity:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    Recall is approximately `recall` for pairs exactly at the threshold, and higher for closer pairs.
    There is one filter per `vectors_per_filter` distinct vectors, so buckets stay small as the table
    grows. `block_rows` limits the tile size and does not affect results.
    """

    threshold: float = 0.9
    recall: float = 0.995
    vectors_per_filter: int = 8
    block_rows: int = 512
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings: DataFrame, similarity: VectorSimilarity = VectorSimilarity()
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity, computed in double precision, meets the threshold.

    Returns each row's `vec_id`, the number of other rows linked to it as `n_links`, the smallest id
    in its connected component as `component_id`, and `kept`, which is true if that id is its own.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    and neither are vectors of different dimensions. Duplicate rows link to each other and get the
    same results. A row with a null id can be linked but is never kept. Other columns are ignored,
    and empty input produces empty output.
    """
    keyed = embeddings.select(
        "vec_id", "embedding", _key(col("embedding")).alias("key")
    )
    with temporary_scratch(embeddings.sparkSession) as persist_result:
        nodes = persist_result(
            _link_nodes(keyed.where("key IS NOT NULL"), similarity), "nodes"
        )
    rows = look_up(
        keyed.drop("embedding"), nodes, ["key"], ["vec_id"], "left"
    ).selectExpr(
        "vec_id",
        "ifnull(copies - 1, 0) + ifnull(links, 0) AS n_links",
        "ifnull(lowest, vec_id) AS component_id",
    )
    return rows.selectExpr("*", "ifnull(vec_id = component_id, false) AS kept")


def _link_nodes(keyed: DataFrame, similarity: VectorSimilarity) -> DataFrame:
    """Return one row per distinct vector `key` with its `copies`, `links` to other rows and component's `lowest` id."""
    distinct_vectors = summarise(
        keyed,
        ["key"],
        embedding="first(embedding)",
        copies="count(*)",
        first_id="min(vec_id)",
    )
    nodes = materialise(
        distinct_vectors.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    links = materialise(
        _compare_candidates(nodes.select("node", "copies", "embedding"), similarity),
        "links",
    )
    labels = compute_cluster_labels(links.where("node != root").select("node", "root"))
    with_link_counts = nodes.drop("embedding").join(
        summarise(links, ["node"], links="sum(links)"), "node", "left"
    )
    nodes = materialise(add_cluster_labels(with_link_counts, labels), "nodes")
    clusters = materialise(
        summarise(nodes, ["label"], lowest="min(first_id)", size="count(*)"), "classes"
    )
    return look_up(nodes, clusters, ["label"], ["node"], size="size")


def _key(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    vector_hash = struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    )
    return when(is_finite & exists(vector, lambda value: value != 0), vector_hash)


def _compare_candidates(nodes: DataFrame, similarity: VectorSimilarity) -> DataFrame:
    """Return each linked `node` per tile or clique, with its number of `links` to rows there and its local component `root`."""
    dimension_counts = (
        nodes.groupBy(size("embedding")).count().where("count > 1").collect()
    )
    build_filters = partial(
        design_filters,
        threshold=similarity.threshold,
        recall=similarity.recall,
        seed=similarity.seed,
    )
    codes = {
        dim: build_filters(dim, num_vectors // similarity.vectors_per_filter)
        for dim, num_vectors in dimension_counts
    }

    vectors = repartition_small_scan(nodes.drop("copies"), "node")
    assignments = materialise(
        vectors.mapInArrow(
            partial(_assign_buckets, codes=codes), "node bigint, bucket bigint"
        ),
        "filters",
    )
    bucket_sizes = materialise(
        summarise(assignments, ["bucket"], size="count(*)").where("size > 1"), "buckets"
    )
    large_buckets = materialise(
        bucket_sizes.where(col("size") > similarity.block_rows), "crowded"
    )
    large_bucket_members = materialise(
        look_up(assignments, large_buckets, ["bucket"], ["node"], size="size"), "crowd"
    )
    cliques = materialise(
        _find_cliques(nodes, large_bucket_members, similarity), "cliques"
    )

    buckets = bucket_sizes.join(
        find_dominant_labels(large_bucket_members.join(cliques, "node")).drop("size"),
        "bucket",
        "left",
    )
    mixed_buckets = materialise(
        buckets.fillna({"main_size": 0}).where("main_size < size"), "mixed"
    )
    members = look_up(assignments, mixed_buckets, ["bucket"], ["node"], size="size")
    members = members.join(
        add_cluster_labels(nodes, cliques.select("node", "label")), "node"
    )
    tiles = tiles_across_labels(members, similarity.block_rows, "copies", "embedding")
    verify = partial(_find_tile_links, codes=codes, threshold=similarity.threshold)

    clique_sizes = materialise(
        summarise(cliques, ["label"], size="count(*)", rows="sum(copies)"), "cliques"
    )
    clique_links = look_up(
        cliques, clique_sizes, ["label"], ["node"], size="size"
    ).selectExpr("node", "rows - copies", "label")
    return tiles.mapInArrow(verify, "node bigint, links bigint, root bigint").union(
        clique_links
    )


def _find_cliques(
    nodes: DataFrame, bucket_members: DataFrame, similarity: VectorSimilarity
) -> DataFrame:
    """Return the nodes near the centre of their largest bucket in `bucket_members`, with a clique `label` per bucket."""
    assigned = summarise(
        bucket_members, ["node"], home="max(struct(size, bucket))"
    ).join(nodes, "node")
    normalised = materialise(
        assigned.select(
            "node",
            "copies",
            "home.*",
            _normalise_vector(col("embedding")).alias("unit"),
        ),
        "homes",
    )

    # Links are valid for any choice of centre, so the mean of a single block of members is sufficient.
    first_block = normalised.where(
        assign_block(block_count(col("size"), similarity.block_rows)) == 0
    )
    sums = summarise(
        first_block.select("bucket", "size", posexplode("unit")),
        ["bucket", "size", "pos"],
        total="sum(col)",
    )
    centres = summarise(
        sums,
        ["bucket", "size"],
        centre="sort_array(collect_list(struct(pos, total))).total",
    )
    centres = materialise(
        centres.withColumn("centre", _normalise_vector(col("centre"))), "centres"
    )
    with_centres = look_up(
        normalised.drop("size"), centres, ["bucket"], ["node"], size="size"
    )
    half_angle_cosine = math.sqrt((1 + similarity.threshold) / 2)
    clique_members = with_centres.where(
        _dot(col("unit"), col("centre")) >= half_angle_cosine + _ROUNDING_TOLERANCE
    )
    return clique_members.selectExpr("node", "copies", "-bucket AS label")


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _normalise_vector(vector: Column) -> Column:
    def divide(values: Column, scalar: Column) -> Column:
        return bind_once(
            scalar,
            lambda divisor: transform(
                values, lambda value: try_divide(value.cast("double"), divisor)
            ),
        )

    scaled = divide(vector, array_max(transform(vector, F.abs)))
    return bind_once(scaled, lambda values: divide(values, sqrt(_dot(values, values))))


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    return normalise_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], codes: dict[int, CapFilters]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dim in codes.keys() & set(dimensions.tolist()):
            same_dim_rows = batch.filter(dimensions == dim)
            for start in range(0, len(same_dim_rows), _DECODE_BATCH_ROWS):
                chunk = same_dim_rows.slice(start, _DECODE_BATCH_ROWS)
                rows, filter_ids = codes[dim].decode(
                    _to_unit_matrix(chunk["embedding"])
                )
                yield pa.record_batch(
                    {
                        "node": chunk["node"].take(rows),
                        "bucket": filter_ids | dim << _FILTER_BITS,
                    }
                )


def _find_tile_links(
    batches: Iterator[pa.RecordBatch], codes: dict[int, CapFilters], threshold: float
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in iter_group_batches(batches, TILE_KEY):
        node, copies, block, bucket, low, high = (
            rows[name].to_numpy() for name in ("node", "copies", "block", *TILE_KEY)
        )
        vectors = rows["embedding"]
        label = rows["label"].to_numpy()
        tile_results = []
        for start, end in pairwise(offsets):
            unit_vectors = _to_unit_matrix(vectors[start:end])
            left, right = _find_similar_pairs(
                unit_vectors, block[start:end], low[start], high[start], threshold
            )
            if len(left):
                dim, filter_id = divmod(int(bucket[start]), 1 << _FILTER_BITS)
                should_count = _is_first_shared_filter(
                    filter_id, codes[dim], unit_vectors, left, right
                )
                should_count &= label[start + left] != label[start + right]
                left = left[should_count]
                right = right[should_count]
                link_counts = np.bincount(
                    np.r_[left, right],
                    copies[start:end][np.r_[right, left]],
                    len(unit_vectors),
                )
                roots = node[start:end][
                    label_local_components(left, right, len(unit_vectors))
                ]
                tile_results.append(
                    np.stack([node[start:end], link_counts.astype(np.int64), roots])[
                        :, link_counts > 0
                    ]
                )
        if tile_results:
            yield pa.record_batch(
                list(np.concatenate(tile_results, axis=1)), ["node", "links", "root"]
            )


def _find_similar_pairs(
    unit_vectors: np.ndarray, blocks: np.ndarray, low: int, high: int, threshold: float
) -> np.ndarray:
    """Return the row index pairs that meet `threshold`, with the earlier row in block `low` and the later in block `high`."""
    low_end = np.searchsorted(blocks, low, side="right")
    high_start = np.searchsorted(blocks, high)
    left, right = np.nonzero(
        unit_vectors[:low_end] @ unit_vectors[high_start:].T >= threshold
    )
    return np.stack([left, right + high_start])[:, left < right + high_start]


def _is_first_shared_filter(
    number: int,
    code: CapFilters,
    unit_vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a mask of the row pairs that share no filter with an id below `number`."""
    is_linked = np.bincount(np.r_[left, right], minlength=len(unit_vectors)) > 0
    rows, filter_ids = code.decode(unit_vectors[is_linked])
    earlier_filters, columns = np.unique(
        filter_ids[filter_ids < number], return_inverse=True
    )
    incidence = np.zeros(
        (np.count_nonzero(is_linked), len(earlier_filters)), np.float32
    )
    incidence[rows[filter_ids < number], columns] = 1
    linked_index = np.cumsum(is_linked) - 1
    return (incidence @ incidence.T)[linked_index[left], linked_index[right]] == 0
