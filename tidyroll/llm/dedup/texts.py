"""Near-duplicate document detection using ProbMinHash, LSH banding and exact verification.

Identical texts collapse into one node, and nodes whose sketches match on a band share a bucket.
Buckets are resolved in two steps, so that a large group of near duplicates costs about one
comparison per member without losing any links:

1. Each member is verified against its bucket's most central member.
2. Members still in different clusters are compared by sketch. A node whose sketch is close to that
   of any member of another cluster is verified against that whole cluster.

Both comparisons run in bounded tiles, which emit cluster labels rather than pairs. Texts that only
share a quoted passage would still be candidates for many clusters, so an exact upper bound prunes
them: if at most fractions a and b of two texts' weight lie in shingles that occur in any other
cluster, their similarity is at most 1 / (1 / a + 1 / b - 1).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    monotonically_increasing_id,
    when,
)

from tidyroll.functions.names import temp_column_name, quote_identifier
from tidyroll.llm.common.arrays import parent_indices
from tidyroll.llm.common.batches import split_batches, iter_group_batches
from tidyroll.llm.common.columns import digest, coalesce_empty
from tidyroll.llm.common.tiles import (
    TILE_KEY,
    assign_block,
    block_count,
    block_range,
    replicate_to_tiles,
)
from tidyroll.llm.dedup.classes import (
    compute_cluster_labels,
    filter_mixed_buckets,
    add_cluster_labels,
    tiles_across_labels,
)
from tidyroll.llm.dedup.probminhash import (
    probability_jaccard,
    compute_sketches,
    compute_weighted_shingles,
)
from tidyroll.operators.combine import union_with_label, summarise
from tidyroll.operators.lookups import look_up, salt_count
from tidyroll.storage import materialise, temporary_scratch

# Skip verification if sketch agreement is more than this many standard deviations below that expected at the threshold.
_SKETCH_DEVIATIONS = 4
_ROUNDING_TOLERANCE = 1e-9
_PROBE_SCHEMA = "node bigint, label bigint"
# Fraction of nodes sampled to detect hot buckets and shingles. Affects task sizes but not results.
_NODE_SAMPLE_FRACTION = 0.05


@dataclass(frozen=True)
class TextSimilarity:
    """Settings for linking texts whose probability Jaccard over `shingle_words`-word shingles is at least `threshold`.

    With the default bands, the false negative rate is about 1 in 10,000 at the threshold and below
    1 in a million at 0.85. `block_rows` limits the tile size and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    block_rows: int = 128

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers

    @property
    def min_agreement(self) -> float:
        """The minimum number of matching sketch registers for a pair to go on to exact verification."""
        expected = self.registers * self.threshold
        return expected - _SKETCH_DEVIATIONS * math.sqrt(
            expected * (1 - self.threshold)
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: TextSimilarity = TextSimilarity()
) -> DataFrame:
    """Cluster rows whose full `text` values are near duplicates, directly or transitively.

    Returns each row's `doc_id`, the smallest id in its cluster as `class_id`, the `class_size`, and
    `kept`, which is true for exactly one row per cluster: the one with the smallest id.

    Case and whitespace are ignored, so null, empty and blank texts form one cluster. Null ids sort
    last, and a cluster with only null ids has a null `class_id`. Only one of a set of duplicate rows
    is kept, and ties on id are broken by text digest. Other columns are ignored, and empty input
    produces empty output.
    """
    with temporary_scratch(docs.sparkSession) as persist_result:
        return persist_result(
            _assign_clusters(docs, similarity).drop("digest"), "classes"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: TextSimilarity = TextSimilarity()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, with all their columns.

    Among rows with the same `doc_id` and `text`, an arbitrary one is kept.
    """
    join_key = temp_column_name("row", docs.columns)
    id_bytes = coalesce_empty("doc_id").cast("binary")
    with temporary_scratch(docs.sparkSession) as persist_result:
        kept_keys = persist_result(
            _assign_clusters(docs, similarity)
            .where("kept")
            .select(concat("digest", id_bytes).alias(join_key)),
            "kept",
        )
    # Deduplicating on the join key reduces rows before the texts are shuffled, and the join reuses that partitioning.
    deduplicated = docs.withColumn(
        join_key, concat(digest(coalesce_empty("text")), id_bytes)
    ).dropDuplicates([join_key])
    return deduplicated.join(kept_keys, join_key).select(
        *map(quote_identifier, docs.columns)
    )


def _assign_clusters(docs: DataFrame, similarity: TextSimilarity) -> DataFrame:
    texts = docs.select("doc_id", coalesce_empty("text").alias("text")).withColumn(
        "digest", digest(col("text"))
    )
    sketch = arrow_udf(_make_sketch_function(similarity), "binary")("text")
    sketched = texts.select("doc_id", "digest", sketch.alias("sketch"))
    rows = materialise(
        sketched.withColumn("row", monotonically_increasing_id()), "sketches"
    )
    first_row_sql = "min(struct(doc_id IS NULL AS nameless, doc_id, digest, row))"
    nodes = materialise(
        summarise(
            rows,
            ["digest", "sketch"],
            node="min(row)",
            copies="count(*)",
            first=first_row_sql,
        ),
        "nodes",
    )

    nodes = add_cluster_labels(
        nodes.drop("sketch"), _link_near_duplicates(nodes, texts, similarity)
    )
    clusters = materialise(
        summarise(nodes, ["label"], head="min(first)", class_size="sum(copies)"),
        "classes",
    )
    nodes = look_up(
        nodes.select("digest", "copies", "label"),
        clusters,
        ["label"],
        ["digest"],
        size="class_size",
    )
    return look_up(
        rows.drop("sketch"),
        materialise(nodes, "nodes"),
        ["digest"],
        ["row"],
        size="copies",
    ).selectExpr(
        "doc_id",
        "head.doc_id AS class_id",
        "class_size",
        "row = head.row AS kept",
        "digest",
    )


def _link_near_duplicates(
    nodes: DataFrame, texts: DataFrame, similarity: TextSimilarity
) -> DataFrame:
    """Return cluster labels for the nodes that have a near duplicate."""
    bucket_members = materialise(_find_shared_buckets(nodes, similarity), "crowd")
    candidate_nodes = nodes.join(
        bucket_members.select("node").distinct(), "node", "semi"
    )
    with_texts = texts.dropDuplicates(["digest"]).join(candidate_nodes, "digest")
    candidates = materialise(with_texts.select("node", "sketch", "text"), "suspects")

    singleton_labels = candidates.selectExpr("node", "node AS label")
    labels = compute_cluster_labels(
        _verified(
            _centre_probes(bucket_members), singleton_labels, candidates, similarity
        )
    )
    unresolved = (
        filter_mixed_buckets(add_cluster_labels(bucket_members, labels))
        .select("node", "label")
        .distinct()
    )
    merge_candidates = _find_candidate_nodes(
        candidates.join(unresolved, "node"), similarity
    )
    members = merge_candidates.join(bucket_members, "node")
    new_links = _verified(
        _cluster_probes(members, similarity),
        merge_candidates.select("node", "label"),
        candidates,
        similarity,
    )
    return (
        labels
        if new_links.isEmpty()
        else compute_cluster_labels(new_links.union(labels))
    )


def _find_shared_buckets(nodes: DataFrame, similarity: TextSimilarity) -> DataFrame:
    """Return the members of all buckets with at least two nodes.

    A node's `centrality` approximates the total size of its buckets.
    """
    width = similarity.band_registers

    def assign_buckets(df: DataFrame) -> DataFrame:
        bands = df.selectExpr(
            "node", "sketch", f"explode(sequence(0, {similarity.bands - 1})) AS band"
        )
        return bands.selectExpr(
            "node",
            f"xxhash64(band, substr(sketch, band * {width} + 1, {width})) AS bucket",
        )

    salted, window = _expand_with_salting(nodes, assign_buckets, "bucket")
    shared = salted.selectExpr("*", f"salts * count(*) {window} AS size").where(
        "size > 1"
    )
    return shared.selectExpr(
        "node", "bucket", "sum(size) OVER (PARTITION BY node) AS centrality"
    )


def _expand_with_salting(
    nodes: DataFrame, expand: Callable[[DataFrame], DataFrame], key: str
) -> tuple[DataFrame, str]:
    """Return the expanded rows and a SQL window clause over `key` that splits each hot key into `salts` partitions."""
    num_salts = salt_count(expand(nodes.sample(_NODE_SAMPLE_FRACTION, seed=0)), [key])
    return (
        expand(nodes).withColumn("salts", num_salts),
        f"OVER (PARTITION BY {key}, pmod(xxhash64(node), salts))",
    )


def _centre_probes(bucket_members: DataFrame) -> DataFrame:
    """Pair each `node` with the most central member of each of its buckets as a candidate `label`."""
    centres = summarise(
        bucket_members,
        ["bucket"],
        label="max(struct(centrality, node)).node",
        size="count(*)",
    )
    probes = look_up(
        bucket_members,
        materialise(centres, "centres"),
        ["bucket"],
        ["node"],
        size="size",
    )
    return probes.where("node != label").select("node", "label")


def _find_candidate_nodes(texts: DataFrame, similarity: TextSimilarity) -> DataFrame:
    """Return the nodes that could still link to another cluster.

    `share` is the fraction of a node's weight in shingles that also occur in other clusters.
    """
    texts = materialise(texts, "unsettled")
    compute_shares = partial(_compute_shingle_shares, width=similarity.shingle_words)

    def explode_shingles(df: DataFrame) -> DataFrame:
        return df.drop("sketch").mapInArrow(
            compute_shares, "node bigint, label bigint, shingle bigint, share double"
        )

    # Assume that a hot shingle occurs in several clusters, which can only loosen the bound.
    salted, window = _expand_with_salting(texts, explode_shingles, "shingle")
    flagged = salted.selectExpr(
        "*", f"salts > 1 OR min(label) {window} < max(label) {window} AS contested"
    )
    shares = summarise(flagged.where("contested"), ["node"], share="sum(share)")
    eligible = shares.where(col("share") >= similarity.threshold - _ROUNDING_TOLERANCE)
    return materialise(texts.drop("text").join(eligible, "node"), "contenders")


def _cluster_probes(members: DataFrame, similarity: TextSimilarity) -> DataFrame:
    """Pair each `node` with the `label` of every other cluster in its buckets that it could link to."""
    tiles = tiles_across_labels(
        filter_mixed_buckets(members), similarity.block_rows, "sketch", "share"
    )
    return tiles.mapInArrow(
        partial(_find_candidate_clusters, similarity=similarity), _PROBE_SCHEMA
    )


def _verified(
    probes: DataFrame,
    classes: DataFrame,
    suspects: DataFrame,
    similarity: TextSimilarity,
) -> DataFrame:
    """Return the `probes` whose node is a near duplicate of at least one node with that label in `classes`."""
    sides = materialise(
        union_with_label({"probe": probes.distinct(), "member": classes}, "side"),
        "sides",
    )
    sizes = summarise(
        sides, ["label"], size="count(*)", probes="count_if(side = 'probe')"
    ).where("probes > 0")
    with_sizes = look_up(
        sides, materialise(sizes, "probed"), ["label"], ["node"], size="size"
    )

    member_blocks = block_count(expr("size - probes"), similarity.block_rows)
    probe_blocks = block_count(col("probes"), similarity.block_rows)
    is_member = col("side") == "member"
    block = when(is_member, assign_block(member_blocks)).otherwise(
        member_blocks + assign_block(probe_blocks)
    )
    partner_blocks = when(
        is_member, block_range(probe_blocks, member_blocks)
    ).otherwise(block_range(member_blocks))
    texts = with_sizes.withColumnRenamed("label", "bucket").join(suspects, "node")
    tiles = replicate_to_tiles(texts, block, partner_blocks, "node", "sketch", "text")
    return materialise(
        tiles.mapInArrow(partial(_verify_probes, similarity=similarity), _PROBE_SCHEMA),
        "links",
    )


def _make_sketch_function(similarity: TextSimilarity):
    def sketch(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})], "text")
        shingle_batches = (
            compute_weighted_shingles(chunk["text"], similarity.shingle_words)
            for chunk in chunks
        )
        return pa.array(
            [
                row.tobytes()
                for batch in shingle_batches
                for row in compute_sketches(batch, similarity.registers)
            ]
        )

    return sketch


def _compute_shingle_shares(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        hashes, weights, offsets = compute_weighted_shingles(batch["text"], width)
        row_indices = parent_indices(offsets)
        exploded = (
            batch.select(["node", "label"])
            .take(row_indices)
            .append_column("shingle", pa.array(hashes.view(np.int64)))
        )
        yield exploded.append_column(
            "share", pa.array(weights / np.bincount(row_indices, weights)[row_indices])
        )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )


def _find_candidate_clusters(
    batches: Iterator[pa.RecordBatch], similarity: TextSimilarity
) -> Iterator[pa.RecordBatch]:
    """Generate probes by comparing rows 1, 2, 3, ... positions apart, vectorised across tiles.

    Each candidate pair yields the later row's `node` and the earlier row's cluster `label`.
    """
    for rows, offsets in iter_group_batches(batches, TILE_KEY):
        node, label, share, block = (
            rows[name].to_numpy() for name in ("node", "label", "share", "block")
        )
        is_diagonal_tile = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
        registers = _decode_registers(rows["sketch"])
        tile_ends = offsets[1:][parent_indices(offsets)]
        active_rows = np.arange(len(rows))
        probe_batches = []
        for distance in count(1):
            active_rows = active_rows[active_rows + distance < tile_ends[active_rows]]
            should_compare = is_diagonal_tile[active_rows] | (
                block[active_rows] != block[active_rows + distance]
            )
            left = active_rows[
                should_compare & (label[active_rows] != label[active_rows + distance])
            ]
            left = left[
                1 / (1 / share[left] + 1 / share[left + distance] - 1)
                >= similarity.threshold - _ROUNDING_TOLERANCE
            ]
            left = left[
                np.sum(registers[left] == registers[left + distance], axis=1)
                >= similarity.min_agreement
            ]
            probe_batches.append(
                pa.record_batch({"node": node[left + distance], "label": label[left]})
            )
            if not len(active_rows):
                break
        distinct_probes = (
            pa.Table.from_batches(probe_batches)
            .group_by(["node", "label"], use_threads=False)
            .aggregate([])
        )
        yield from distinct_probes.to_batches()


def _verify_probes(
    batches: Iterator[pa.RecordBatch], similarity: TextSimilarity
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in iter_group_batches(batches, TILE_KEY):
        registers = _decode_registers(rows["sketch"])
        texts = rows["text"]
        is_member = rows["block"].to_numpy() == rows["low_block"].to_numpy()
        is_match = np.zeros(len(rows), bool)
        for start, end in pairwise(offsets):
            num_members = np.count_nonzero(is_member[start:end])
            is_match[start + num_members : end] = _match_against_members(
                texts[start:end], registers[start:end], num_members, similarity
            )
        yield pa.record_batch({"node": rows["node"], "label": rows["bucket"]}).filter(
            is_match
        )


def _match_against_members(
    texts: pa.Array, registers: np.ndarray, num_members: int, similarity: TextSimilarity
) -> list[bool]:
    """Return whether each probe matches any member. The first `num_members` texts are members and the rest are probes."""
    is_candidate = (
        np.sum(registers[num_members:, None] == registers[:num_members], axis=2)
        >= similarity.min_agreement
    )
    if not is_candidate.any():
        return [False] * len(is_candidate)
    chunks = split_batches([pa.record_batch({"text": texts})], "text")
    shingle_batches = (
        compute_weighted_shingles(chunk["text"], similarity.shingle_words)
        for chunk in chunks
    )
    shingles = [
        batch.of(i) for batch in shingle_batches for i in range(len(batch.bounds) - 1)
    ]
    min_similarity = similarity.threshold - _ROUNDING_TOLERANCE
    return [
        any(
            probability_jaccard(probe, shingles[member]) >= min_similarity
            for member in np.flatnonzero(candidate_mask)
        )
        for probe, candidate_mask in zip(shingles[num_members:], is_candidate)
    ]
