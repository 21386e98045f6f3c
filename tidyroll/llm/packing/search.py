"""Find the top-k BM25 neighbours of seed documents among all unused documents.

Each seed's terms are sent to every shard, and the per-shard results are merged. Terms and partial results
stay on the executors; only the final lists are collected. Each candidate is encoded as one integer, with
its score in the high bits and a tie-breaker in the low bits, so merging just selects the largest values.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, when

from tidyroll.llm.common.arrays import lengths_to_bounds, parent_indices, concat_ranges
from tidyroll.llm.common.batches import limit_arrow_batch_size
from tidyroll.llm.packing.bm25 import (
    CorpusStatistics,
    Queries,
    ShardIndex,
    hash_distinct_terms,
)
from tidyroll.llm.packing.shards import (
    SHARD_SCHEMA,
    Shard,
    filter_shards,
    coalesce_shards,
    build_shards,
)
from tidyroll.storage import materialise, temporary_scratch

_TIE_BITS = 32
_TIE_MASK = (1 << _TIE_BITS) - 1
_MERGED_AT_ONCE = 16
_RANKS_AT_ONCE = 1 << 17
# Results are serialised in slices of about this many candidates, each tagged with the index of its first seed.
_SLICE_CANDIDATES = 1 << 14
_RESULT_SCHEMA = "first bigint, best binary"
# With this hint each task reads the small side directly; a broadcast join would first collect it to the driver.
_CROSS_JOIN_HINT = "shuffle_replicate_nl"
# `monotonically_increasing_id` numbers each partition's rows starting from a multiple of this.
_IDS_PER_PARTITION = 1 << 33


class _SearchRequest(NamedTuple):
    """Parameters for one neighbour search.

    For seed `i`, the text hashes `shunned[bounds[i] : bounds[i + 1]]` rank last, and ties are broken
    by forward distance from `origins[i]`.
    """

    seeds: np.ndarray
    shunned: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    unused: np.ndarray
    depth: int
    statistics: CorpusStatistics
    shard_bytes: int


class NeighbourSearch:
    """Searches a materialised table of `row_id`, `text` and `text_hash`, indexing `shard_bytes` of it at a time."""

    def __init__(
        self, stored: DataFrame, statistics: CorpusStatistics, shard_bytes: int
    ):
        self._stored = stored.select("row_id", "text", "text_hash")
        self._statistics = statistics
        self._shard_bytes = shard_bytes
        self._held: pa.Table | None = None

    def hold(self, row_ids: np.ndarray) -> None:
        """Cache a small set of rows on the driver. Later searches must use only these rows and need no Spark job."""
        if self._held is None:
            row_ids_df = self._stored.sparkSession.createDataFrame(
                pa.table({"row_id": row_ids})
            )
            rows = self._stored.join(broadcast(row_ids_df), "row_id", "semi")
            self._held = rows.toArrow().sort_by("row_id").combine_chunks()

    def best(
        self,
        seeds: np.ndarray,
        seen_hashes: list[set[int]],
        unused_ids: np.ndarray,
        top_k: int,
    ) -> np.ndarray:
        """Return each seed's `top_k` neighbours, best first, as positions in the sorted row ids `unused_ids`.

        Texts in a seed's `seen_hashes` rank last. Ties go to the next row after the seed, wrapping around,
        so that seeds with equal scores do not all compete for the same documents.
        """
        request = _SearchRequest(
            seeds,
            np.array(
                [text_hash for hashes in seen_hashes for text_hash in hashes], np.int64
            ),
            lengths_to_bounds([len(hashes) for hashes in seen_hashes]),
            np.searchsorted(unused_ids, seeds),
            unused_ids,
            min(top_k, len(unused_ids)),
            self._statistics,
            self._shard_bytes,
        )
        return (
            self._ask_all_shards(request)
            if self._held is None
            else self._ask_held_rows(request)
        )

    @cached_property
    def _shards(self) -> DataFrame:
        with limit_arrow_batch_size(self._stored.sparkSession):
            rows = self._stored.mapInArrow(
                partial(build_shards, shard_bytes=self._shard_bytes), SHARD_SCHEMA
            )
            return materialise(rows, "shards")

    def _ask_held_rows(self, request: _SearchRequest) -> np.ndarray:
        texts = (
            self._held["text"]
            .combine_chunks()
            .take(pc.index_in(request.seeds, self._held["row_id"]))
        )
        shards = build_shards(self._held.to_batches(), self._shard_bytes)
        queries = Queries.of(hash_distinct_terms(texts))
        return _candidate_positions(
            _find_top_candidates(shards, queries, np.arange(len(texts)), request),
            request,
        )

    def _ask_all_shards(self, request: _SearchRequest) -> np.ndarray:
        """Search all shards. The seeds are materialised as a single row and attached to each task's first shard."""
        spark = self._stored.sparkSession
        num_tasks = spark.sparkContext.defaultParallelism
        shards = self._shards.coalesce(num_tasks)
        request_bc = spark.sparkContext.broadcast(request)
        try:
            with temporary_scratch(spark), limit_arrow_batch_size(spark):
                seed_shards = materialise(
                    shards.mapInArrow(
                        partial(_gather_seeds, sent=request_bc), SHARD_SCHEMA
                    ),
                    "found",
                )
                seeds = materialise(
                    seed_shards.coalesce(1).mapInArrow(
                        partial(_gather_seeds, sent=request_bc), SHARD_SCHEMA
                    ),
                    "seeds",
                )
                joined = shards.crossJoin(
                    seeds.coalesce(1)
                    .selectExpr("struct(*) AS seeds")
                    .hint(_CROSS_JOIN_HINT)
                )
                is_first = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
                search_input = joined.withColumn("seeds", when(is_first, col("seeds")))
                return _fetch_neighbour_lists(
                    search_input.mapInArrow(
                        partial(_answer, sent=request_bc), _RESULT_SCHEMA
                    ),
                    num_tasks,
                    request,
                    request_bc,
                )
        finally:
            request_bc.destroy()


def _fetch_neighbour_lists(
    answers: DataFrame, num_tasks: int, request: _SearchRequest, sent: Broadcast
) -> np.ndarray:
    """Merge the per-task results on the executors, then collect the neighbour positions one slice at a time."""
    positions = np.empty((len(request.seeds), request.depth), np.uint32)
    while num_tasks > _MERGED_AT_ONCE:
        num_tasks = math.ceil(num_tasks / _MERGED_AT_ONCE)
        answers = answers.repartition(num_tasks).mapInArrow(
            partial(_merge_partial_results, shape=positions.shape), _RESULT_SCHEMA
        )
    ranked = (
        materialise(answers, "answers")
        .coalesce(1)
        .mapInArrow(partial(_rank_results, sent=sent), _RESULT_SCHEMA)
    )
    for start, payload in ranked.toLocalIterator():
        chunk = np.frombuffer(payload, np.uint32).reshape(-1, request.depth)
        positions[start : start + len(chunk)] = chunk
    return positions


def _gather_seeds(
    batches: Iterator[pa.RecordBatch], sent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Extract the seed rows from the input shards and combine them into a single shard."""
    if parts := list(filter_shards(batches, np.sort(sent.value.seeds))):
        yield Shard.joined(parts).as_row()


def _answer(
    batches: Iterator[pa.RecordBatch], sent: Broadcast
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is not None:
        queries, query_ids = _build_queries(
            Shard.from_row(first_batch["seeds"][0]), sent.value
        )
        yield from _serialise_slices(
            _find_top_candidates(
                chain([first_batch], batches), queries, query_ids, sent.value
            )
        )


def _build_queries(seeds: Shard, request: _SearchRequest) -> tuple[Queries, np.ndarray]:
    """Return the seed shard's queries and the query index for each seed in the request."""
    return (
        seeds.counted.queries(),
        seeds.texts[pc.index_in(request.seeds, pa.array(seeds.row_ids)).to_numpy()],
    )


def _merge_partial_results(
    answers: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    yield from _serialise_slices(_merge_results(answers, shape))


def _rank_results(
    answers: Iterator[pa.RecordBatch], sent: Broadcast
) -> Iterator[pa.RecordBatch]:
    request = sent.value
    yield from _serialise_slices(
        _candidate_positions(
            _merge_results(answers, (len(request.seeds), request.depth)), request
        )
    )


def _candidate_positions(best: np.ndarray, request: _SearchRequest) -> np.ndarray:
    """Decode each seed's candidates into positions in `request.unused`, best first."""
    positions = np.empty(best.shape, np.uint32)
    for row, origin, candidates in zip(positions, request.origins, best):
        row[:] = (_TIE_MASK - (np.sort(candidates)[::-1] & _TIE_MASK) + origin) % len(
            request.unused
        )
    return positions


def _merge_results(
    answers: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    rows = (row for batch in answers for row in zip(batch["first"], batch["best"]))
    return _merge_slices(
        ((start.as_py(), payload.as_py()) for start, payload in rows), shape
    )


def _serialise_slices(best: np.ndarray) -> Iterator[pa.RecordBatch]:
    step = _SLICE_CANDIDATES // best.shape[1] + 1
    for start in range(0, len(best), step):
        yield pa.record_batch(
            {"first": [start], "best": [best[start : start + step].tobytes()]}
        )


def _merge_slices(
    slices: Iterable[tuple[int, bytes]], shape: tuple[int, int]
) -> np.ndarray:
    best = np.zeros(shape, np.int64)
    for start, payload in slices:
        candidates = np.frombuffer(payload, np.int64).reshape(-1, shape[1])
        seeds = slice(start, start + len(candidates))
        best[seeds] = _merge(best[seeds], candidates)
    return best


def _find_top_candidates(
    batches: Iterable[pa.RecordBatch],
    queries: Queries,
    query_ids: np.ndarray,
    request: _SearchRequest,
) -> np.ndarray:
    """Return each seed's top candidates among the unused rows of the input shards, padded with zeros.

    Seed `i` uses query `query_ids[i]`. Seeds with duplicate text may share a query.
    """
    best = np.zeros((len(request.seeds), request.depth), np.int64)
    seed_order = np.argsort(query_ids)
    for shard in coalesce_shards(
        filter_shards(batches, request.unused), request.shard_bytes
    ):
        for group_query_ids, scores in ShardIndex(
            shard.counted, request.statistics
        ).scores(queries):
            seeds = seed_order[np.isin(query_ids[seed_order], group_query_ids)]
            # Non-negative floats keep their sort order when reinterpreted as integers.
            _improve(
                best,
                seeds,
                np.searchsorted(group_query_ids, query_ids[seeds]),
                scores.T.view(np.int32),
                shard,
                request,
            )
    return best


def _improve(
    best: np.ndarray,
    seeds: np.ndarray,
    columns: np.ndarray,
    scores: np.ndarray,
    shard: Shard,
    request: _SearchRequest,
) -> None:
    """Merge a shard's candidates for the given `seeds` into `best`, in place.

    `scores` has one row per text, and `columns` gives each seed's column in it. A candidate's rank
    is its score plus one, or zero if its text hash is listed for that seed in `request.shunned`.
    """
    thresholds = np.full(scores.shape[1], np.iinfo(np.int32).max, np.int32)
    np.minimum.at(
        thresholds, columns, (best[seeds, 0] >> _TIE_BITS).astype(np.int32) - 1
    )
    is_candidate = (scores >= thresholds).any(axis=1)[shard.texts]
    text_ids = shard.texts[is_candidate]
    hashes = shard.hashes[is_candidate]
    positions = np.searchsorted(request.unused, shard.row_ids[is_candidate])
    lengths = np.diff(request.bounds)[seeds]
    seed_indices = parent_indices(lengths_to_bounds(lengths))
    seen_hashes = request.shunned[concat_ranges(request.bounds[seeds], lengths)]
    matches = np.flatnonzero(np.isin(seen_hashes, hashes))
    step = _RANKS_AT_ONCE // (len(text_ids) + request.depth) + 1
    for start in range(0, len(seeds), step):
        batch_seeds = seeds[start : start + step]
        batch_cols = columns[start : start + step]
        ranks = np.add(
            scores[text_ids, batch_cols[0] : batch_cols[-1] + 1].T[
                batch_cols - batch_cols[0]
            ],
            1,
            order="C",
        )
        for i in matches[seed_indices[matches] // step == start // step]:
            ranks[seed_indices[i] - start, hashes == seen_hashes[i]] = 0
        candidates = _prune_candidates(
            ranks,
            best[batch_seeds, 0],
            positions,
            request.origins[batch_seeds],
            len(request.unused),
        )
        best[batch_seeds] = _merge(best[batch_seeds], candidates)


def _prune_candidates(
    ranks: np.ndarray,
    cutoffs: np.ndarray,
    positions: np.ndarray,
    origins: np.ndarray,
    num_unused: int,
) -> np.ndarray:
    """Encode the candidates that rank at or above each seed's current top-k cutoff, padding each row with zeros."""
    flat_indices = np.flatnonzero(
        ranks >= (cutoffs >> _TIE_BITS).astype(np.int32)[:, None]
    )
    counts = np.diff(
        np.searchsorted(flat_indices, np.arange(len(ranks) + 1) * len(positions))
    )
    seeds = np.repeat(np.arange(len(ranks)), counts)
    distances = positions.take(flat_indices - seeds * len(positions)) - origins.take(
        seeds
    )
    distances += (distances < 0) * num_unused
    padded = np.zeros((len(ranks), counts.max()), np.int64)
    candidates = (ranks.take(flat_indices).astype(np.int64) << _TIE_BITS) | (
        _TIE_MASK - distances
    )
    padded.ravel()[
        concat_ranges(np.arange(len(ranks)) * padded.shape[1], counts)
    ] = candidates
    return padded


def _merge(best: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each row's top k values across both arrays, with the minimum first, where k is the width of `best`."""
    return np.partition(np.hstack([candidates, best]), candidates.shape[1])[
        :, candidates.shape[1] :
    ]
