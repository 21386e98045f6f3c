"""A BM25 index that is sharded by document and weights terms using corpus-wide statistics.

Terms are lower-cased words. A document's score does not depend on the shard that holds it, so a
query's results can be merged across shards.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidyroll.llm.common.arrays import lengths_to_bounds, parent_indices, concat_ranges
from tidyroll.llm.common.batches import byte_lengths, find_group_bounds, split_batches
from tidyroll.llm.common.words import TokenizedTexts, split_words
from tidyroll.operators.combine import summarise

# Terms are counted in hash slots, so the statistics have a fixed size regardless of the corpus.
_TERM_BITS = 18
_TERM_SLOTS = 1 << _TERM_BITS
# Each posting is sorted as a single integer, with the document index in these low bits of the term hash.
_DOC_BITS = np.uint64(20)
# Short documents count as this many bytes, which bounds the number of documents in a shard.
_MIN_DOC_BYTES = 512
# Standard BM25 parameters for term-frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Impact scores are quantised to this step so that their sums are exact in any order.
_IMPACT_STEP = 2.0**-26
# Queries are clustered on the most frequent query terms, then scored against small batches of similar documents.
_QUERIES_AT_ONCE = 3 << 10
_DOCS_AT_ONCE = 128
_GROUPING_TERMS = 128
# A term matching more than this fraction of a batch's query-document pairs is cheaper to score by matrix product.
_DENSE_SHARE = 0.02
# Matches for the remaining terms are accumulated in arrays that fit in the CPU cache.
_MATCHES_PER_BATCH = 1 << 15
_TERMS_PER_BATCH = 1 << 17
# At this length or above, a term's list of query ids is cheaper to copy in bulk than to gather by index.
_LONG_LIST_THRESHOLD = 12


class CorpusStatistics(NamedTuple):
    """Inverse document frequency per term slot, mean document length in terms, and total `estimate_shard_bytes`."""

    idf: np.ndarray
    mean_length: float
    load: int


@dataclass(frozen=True)
class Queries:
    """A batch of queries in compressed sparse row (CSR) layout.

    Query `i` contains `vocabulary[terms[bounds[i] : bounds[i + 1]]]`. `askers` is the number of queries per term.
    """

    vocabulary: np.ndarray
    askers: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        term_lists: pa.ListArray | pa.ChunkedArray,
        indices: Iterable[int] | None = None,
    ) -> "Queries":
        """Build one query per list from `hash_distinct_terms`, optionally restricted to `indices`.

        The vocabulary is sorted. Lists are processed in batches to avoid copying the entire input.
        """
        arrays = [
            term_list.values.to_numpy().view(np.uint64) for term_list in term_lists
        ]
        arrays = arrays if indices is None else [arrays[i] for i in indices]
        bounds = lengths_to_bounds([len(array) for array in arrays])
        batch_ranges = list(
            pairwise(find_group_bounds(bounds[:-1] // _TERMS_PER_BATCH))
        )
        vocabulary = np.zeros(0, np.uint64)
        for start, end in batch_ranges:
            vocabulary = np.sort(np.concatenate([vocabulary, *arrays[start:end]]))
            vocabulary = vocabulary[find_group_bounds(vocabulary)[:-1]]
        terms = np.empty(bounds[-1], np.int32)
        query_counts = np.zeros(len(vocabulary), np.int64)
        for start, end in batch_ranges:
            order = np.argsort(hashes := np.concatenate(arrays[start:end]))
            terms[bounds[start] + order] = term_ids = np.searchsorted(
                vocabulary, hashes[order]
            )
            np.add.at(query_counts, term_ids, 1)
        return cls(vocabulary, query_counts, terms, bounds)

    @cached_property
    def groups(self) -> list["_QueryGroup"]:
        """All queries, clustered by shared terms. The grouping only affects scoring speed."""
        top_terms = np.argsort(self.askers)[-_GROUPING_TERMS:]
        columns = np.full(len(self.vocabulary), len(top_terms))
        columns[top_terms] = np.arange(len(top_terms))
        features = np.zeros((len(self.bounds) - 1, len(top_terms) + 1), np.float32)
        for row, (start, end) in zip(features, pairwise(self.bounds)):
            row[columns.take(self.terms[start:end])] = 1
        features /= np.linalg.norm(features, axis=1, keepdims=True).clip(min=1)
        return [
            _QueryGroup(self, members)
            for members in _cluster_similar(features, np.arange(len(features)))
        ]


class TermCounts(NamedTuple):
    """Term frequencies per text in compressed sparse row (CSR) layout.

    Text `i` contains `vocabulary[terms[bounds[i] : bounds[i + 1]]]`, with frequencies in the same slice of `counts`.
    """

    vocabulary: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermCounts":
        """Count the terms of one shard's texts. The vocabulary is sorted."""
        terms, docs, counts = _build_postings(_terms(texts))
        term_bounds = find_group_bounds(terms)
        doc_order = np.argsort(
            docs.astype(np.min_scalar_type(len(texts))), kind="stable"
        )
        bounds = lengths_to_bounds(np.bincount(docs, minlength=len(texts)))
        return cls(
            terms[term_bounds[:-1]],
            parent_indices(term_bounds).astype(np.int32)[doc_order],
            counts.astype(np.int32)[doc_order],
            bounds,
        )

    @classmethod
    def joined(cls, parts: Sequence["TermCounts"]) -> "TermCounts":
        """Concatenate `parts` in order, merging their vocabularies."""
        if len(parts) == 1:
            return parts[0]
        vocabulary = np.sort(np.concatenate([part.vocabulary for part in parts]))
        vocabulary = vocabulary[find_group_bounds(vocabulary)[:-1]]
        terms = [
            np.searchsorted(vocabulary, part.vocabulary)
            .astype(np.int32)
            .take(part.terms)
            for part in parts
        ]
        bounds = lengths_to_bounds(
            np.concatenate([np.diff(part.bounds) for part in parts])
        )
        return cls(
            vocabulary,
            np.concatenate(terms),
            np.concatenate([part.counts for part in parts]),
            bounds,
        )

    @classmethod
    def unpacked(cls, payload: pa.Buffer | bytes) -> "TermCounts":
        """Deserialise the output of `packed`."""
        row = pa.ipc.open_stream(
            payload, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        vocabulary, terms, counts, bounds = (
            column.values.to_numpy() for column in row.columns
        )
        return cls(
            np.cumsum(vocabulary), np.cumsum(terms, dtype=np.int32), counts, bounds
        )

    def packed(self) -> bytes:
        """Serialise to compressed Arrow IPC, delta-encoding the vocabulary and term ids for better compression."""
        fields = self._replace(
            vocabulary=_delta_encode(self.vocabulary), terms=_delta_encode(self.terms)
        )._asdict()
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in fields.items()
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
            writer.write(row)
        return sink.getvalue().to_pybytes()

    def take(self, indices: np.ndarray) -> "TermCounts":
        """Select the texts at `indices`, dropping unused terms from the vocabulary."""
        lengths = np.diff(self.bounds)[indices]
        postings = concat_ranges(self.bounds[indices], lengths)
        is_used = np.zeros(len(self.vocabulary), bool)
        is_used[terms := self.terms.take(postings)] = True
        new_ids = np.cumsum(is_used, dtype=np.int32) - 1
        return TermCounts(
            self.vocabulary.compress(is_used),
            new_ids[terms],
            self.counts.take(postings),
            lengths_to_bounds(lengths),
        )

    def queries(self) -> Queries:
        """Build one query per text, containing all of its terms."""
        query_counts = np.zeros(len(self.vocabulary), np.int64)
        np.add.at(query_counts, self.terms, 1)
        return Queries(self.vocabulary, query_counts, self.terms, self.bounds)


class _QueryGroup:
    """An inverted index over the queries at the indices in `members`."""

    def __init__(self, queries: Queries, members: np.ndarray):
        lengths = np.diff(queries.bounds)[members]
        postings = queries.terms[
            concat_ranges(queries.bounds[members], lengths)
        ].astype(np.int64)
        postings <<= 16
        postings |= np.repeat(np.arange(len(members), dtype=np.uint16), lengths)
        postings.sort()
        query_ids = postings.astype(np.uint16)
        terms = np.right_shift(postings, 16, out=postings)
        bounds = find_group_bounds(terms)
        self.members = members
        self.vocabulary = queries.vocabulary[terms[bounds[:-1]]]
        self._askers = query_ids
        self._starts = bounds[:-1].astype(np.int32)
        self._counts = np.diff(bounds).astype(np.int32)
        self._long_lists = np.empty(len(self._counts), object)
        for term in np.flatnonzero(self._counts >= _LONG_LIST_THRESHOLD):
            self._long_lists[term] = query_ids[
                bounds[term] : bounds[term + 1]
            ].tobytes()

        # Each common term gets a bitmap row with one bit per query. All other terms map to an empty sentinel row.
        common = np.flatnonzero(self._counts > _DENSE_SHARE * len(members))
        self._rows = np.full(len(self.vocabulary), len(common), np.int32)
        self._rows[common] = np.arange(len(common))
        self._shares = np.append(self._counts[common] / len(members), 0)
        self._wanted = np.zeros((len(common), -(-len(members) // 8)), np.uint8)
        byte, bit = np.divmod(self._askers_of(common), 8)
        flat_indices = (
            np.repeat(
                np.arange(len(common)) * self._wanted.shape[1], self._counts[common]
            )
            + byte
        )
        np.add.at(self._wanted.ravel(), flat_indices, (128 >> bit).astype(np.uint8))

    def score(
        self,
        scores: np.ndarray,
        docs: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Fill the document-by-query matrix `scores` from postings whose `terms` index the group's `vocabulary`."""
        rows = self._rows.take(terms)
        counts = self._counts.take(terms)
        is_dense = np.bincount(
            rows, minlength=len(self._shares)
        ) * self._shares > _DENSE_SHARE * len(scores)
        is_sparse = ~is_dense.take(rows)
        is_long = counts >= _LONG_LIST_THRESHOLD
        dense, long, short = map(
            np.flatnonzero, (~is_sparse, is_sparse & is_long, is_sparse & ~is_long)
        )
        query_matrix = np.unpackbits(
            self._wanted[is_dense[:-1]], axis=1, count=len(self.members)
        )
        doc_matrix = np.zeros((len(scores), len(query_matrix)))
        doc_matrix[docs.take(dense), np.cumsum(is_dense).take(rows.take(dense)) - 1] = (
            impacts.take(dense)
        )
        np.matmul(doc_matrix, query_matrix.astype(np.float64), out=scores)
        self._add_long_lists(
            scores, *(column.take(long) for column in (docs, terms, counts, impacts))
        )
        self._add_short_lists(
            scores, *(column.take(short) for column in (docs, terms, counts, impacts))
        )

    def _add_long_lists(
        self,
        scores: np.ndarray,
        docs: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Accumulate impacts one document at a time, so that query ids index directly into its row of `scores`."""
        query_lists = self._long_lists.take(terms).tolist()
        for start, end in pairwise(find_group_bounds(docs).tolist()):
            query_ids = np.frombuffer(b"".join(query_lists[start:end]), np.uint16)
            scores[docs[start]] += np.bincount(
                query_ids, impacts[start:end].repeat(counts[start:end]), scores.shape[1]
            )

    def _add_short_lists(
        self,
        scores: np.ndarray,
        docs: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        row_offsets = docs * scores.shape[1]
        for start, end in pairwise(
            find_group_bounds(np.cumsum(counts) // _MATCHES_PER_BATCH)
        ):
            postings = np.repeat(np.arange(start, end), counts[start:end])
            flat_indices = row_offsets.take(postings)
            flat_indices += self._askers_of(terms[start:end])
            np.add.at(scores.ravel(), flat_indices, impacts.take(postings))

    def _askers_of(self, terms: np.ndarray) -> np.ndarray:
        return self._askers.take(
            concat_ranges(self._starts.take(terms), self._counts.take(terms))
        )


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute BM25 statistics over the `text` column. Each task pre-aggregates its counts before the shuffle."""
    partial_counts = docs.select("text").mapInArrow(
        _count_terms, "slot int, amount bigint"
    )
    totals = summarise(partial_counts, ["slot"], amount="sum(amount)").toArrow()
    counters, (doc_freqs, corpus_totals) = _new_counters()
    counters[totals["slot"].to_numpy()] = totals["amount"].to_numpy()
    num_docs, num_terms, total_bytes = corpus_totals
    doc_freqs = np.minimum(doc_freqs, num_docs)
    # Robertson-Sparck Jones IDF, which gives zero weight to a term that occurs in half of all documents.
    idf = np.log((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).clip(min=0)
    return CorpusStatistics(
        idf.astype(np.float32), max(num_terms, 1) / max(num_docs, 1), int(total_bytes)
    )


def hash_distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the hashes of each text's distinct terms."""
    chunks = [pa.array([], pa.list_(pa.int64()))]
    for batch in split_batches([pa.record_batch({"text": texts})], "text"):
        terms, docs, _ = _build_postings(_terms(batch["text"]))
        bounds = lengths_to_bounds(np.bincount(docs, minlength=len(batch)))
        chunks.append(
            pa.ListArray.from_arrays(
                bounds, terms[np.argsort(docs, kind="stable")].view(np.int64)
            )
        )
    return pa.concat_arrays(chunks)


def estimate_shard_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate how many bytes each text takes up in its shard."""
    return np.maximum(byte_lengths(texts), _MIN_DOC_BYTES)


class ShardIndex:
    """An inverted index over one shard, used to score queries from anywhere in the corpus."""

    def __init__(self, texts: pa.Array | TermCounts, statistics: CorpusStatistics):
        self._vocabulary, self._terms, counts, bounds = (
            texts if isinstance(texts, TermCounts) else TermCounts.of(texts)
        )
        self._size = len(bounds) - 1
        self._docs = parent_indices(bounds)
        idf = statistics.idf[_to_term_slots(self._vocabulary)].take(self._terms)
        length_norm = _K1 * (
            1
            - _B
            + _B * np.diff(lengths_to_bounds(counts)[bounds]) / statistics.mean_length
        )
        impacts = idf * counts * (_K1 + 1) / (counts + length_norm[self._docs])
        self._impacts = np.rint(impacts / _IMPACT_STEP) * _IMPACT_STEP

    def scores(self, queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and the query-by-document BM25 score matrix for each query group."""
        for group in queries.groups:
            yield group.members, self._scores(group).T

    def _scores(self, group: _QueryGroup) -> np.ndarray:
        """Score documents in batches with similar match counts, so unrelated ones need only a small matrix product."""
        term_ids = np.searchsorted(group.vocabulary, self._vocabulary)
        is_queried = term_ids < len(group.vocabulary)
        is_queried[is_queried] = (
            group.vocabulary[term_ids[is_queried]] == self._vocabulary[is_queried]
        )
        matches = np.flatnonzero(is_queried.take(self._terms))
        lengths = np.bincount(self._docs.take(matches), minlength=self._size)
        starts = lengths_to_bounds(lengths)
        order = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        scores = np.zeros((self._size, len(group.members)), np.float32)
        for offset in range(0, len(order), _DOCS_AT_ONCE):
            docs = order[offset : offset + _DOCS_AT_ONCE]
            postings = matches.take(concat_ranges(starts[docs], lengths[docs]))
            block = np.empty((len(docs), len(group.members)))
            terms = term_ids.take(self._terms.take(postings))
            group.score(
                block,
                parent_indices(lengths_to_bounds(lengths[docs])),
                terms,
                self._impacts.take(postings),
            )
            scores[docs] = block
        return scores


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `max_bytes` of `text`, as measured by `estimate_shard_bytes`."""
    pending, total_bytes = [], 0
    for batch in filter(len, batches):
        ends = total_bytes + np.cumsum(sizes := estimate_shard_bytes(batch["text"]))
        for start, end in pairwise(find_group_bounds((ends - sizes) // max_bytes)):
            pending.append(batch.slice(start, end - start))
            if ends[end - 1] // max_bytes > (ends[start] - sizes[start]) // max_bytes:
                yield pa.concat_batches(pending)
                pending = []
        total_bytes = ends[-1]
    if pending:
        yield pa.concat_batches(pending)


def _cluster_similar(features: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Bisect `members` on the first principal component of their `features` until every cluster is small enough."""
    if len(members) <= _QUERIES_AT_ONCE:
        return [members] if len(members) else []
    centred = features[members] - features[members].mean(axis=0)
    split_mask = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1] > 0
    if not 0.1 < split_mask.mean() < 0.9:
        split_mask = np.arange(len(members)) < len(members) // 2
    return _cluster_similar(features, members[split_mask]) + _cluster_similar(
        features, members[~split_mask]
    )


def _delta_encode(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=values.dtype.type(0))


def _new_counters() -> tuple[np.ndarray, list[np.ndarray]]:
    """Allocate the counters and two views: document frequencies, and corpus totals (documents, terms, bytes)."""
    counters = np.zeros(_TERM_SLOTS + 3, np.int64)
    return counters, np.split(counters, [_TERM_SLOTS])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters, (doc_freqs, totals) = _new_counters()
    for batch in split_batches(batches, "text"):
        words = _terms(batch["text"])
        np.add.at(doc_freqs, _to_term_slots(_build_postings(words)[0]), 1)
        totals += (
            len(batch),
            len(words.hashes),
            estimate_shard_bytes(batch["text"]).sum(),
        )
    used_slots = np.flatnonzero(counters)
    yield pa.record_batch(
        {"slot": used_slots.astype(np.int32), "amount": counters[used_slots]}
    )


def _terms(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts))


def _build_postings(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (term, document) pairs and their term frequencies, sorted by term and then document."""
    terms = words.hashes >> _DOC_BITS << _DOC_BITS
    postings, counts = np.unique(
        terms | parent_indices(words.bounds).view(np.uint64), return_counts=True
    )
    terms = postings >> _DOC_BITS << _DOC_BITS
    return terms, (postings - terms).view(np.int64), counts


def _to_term_slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - _TERM_BITS)).view(np.int64)
