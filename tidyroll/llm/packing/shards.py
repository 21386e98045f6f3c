"""Store the corpus as a table with one row per shard, holding the term counts of that shard's texts.

Term counts are computed once and reused by every search.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidyroll.llm.common.arrays import lengths_to_bounds
from tidyroll.llm.packing.bm25 import TermCounts, rebatch_by_size, estimate_shard_bytes

SHARD_SCHEMA = "row_ids array<bigint>, hashes array<bigint>, loads array<bigint>, texts array<bigint>, counted binary"


class Shard(NamedTuple):
    """Dictionary-encoded term counts: row `i` maps to entry `texts[i]` of `counted`, so duplicates are scored once."""

    row_ids: np.ndarray
    hashes: np.ndarray
    loads: np.ndarray
    texts: np.ndarray
    counted: TermCounts

    @classmethod
    def joined(cls, shards: Sequence["Shard"]) -> "Shard":
        """Concatenate shards in order."""
        *row_arrays, text_indices, term_counts = zip(*shards)
        offsets = lengths_to_bounds([len(counts.bounds) - 1 for counts in term_counts])
        text_indices = [
            indices + offset for indices, offset in zip(text_indices, offsets)
        ]
        return cls(
            *map(np.concatenate, [*row_arrays, text_indices]),
            TermCounts.joined(term_counts),
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Shard":
        """Deserialise a shard from a `SHARD_SCHEMA` row."""
        row_arrays = (row[name].values.to_numpy().copy() for name in cls._fields[:-1])
        return cls(*row_arrays, TermCounts.unpacked(row["counted"].as_buffer()))

    def as_row(self) -> pa.RecordBatch:
        """Serialise this shard as a single `SHARD_SCHEMA` row."""
        row_arrays = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in self[:-1]
        ]
        return pa.record_batch(
            [*row_arrays, pa.array([self.counted.packed()])], list(self._fields)
        )

    def where(self, mask: np.ndarray) -> "Shard":
        """Filter rows by a boolean mask, dropping term counts that are no longer referenced."""
        referenced_indices, text_indices = np.unique(
            self.texts[mask], return_inverse=True
        )
        term_counts = self.counted.take(referenced_indices)
        return Shard(
            self.row_ids[mask],
            self.hashes[mask],
            self.loads[mask],
            text_indices,
            term_counts,
        )


def build_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Convert batches of `row_id`, `text` and `text_hash` to `SHARD_SCHEMA` rows of about `shard_bytes` of text each."""
    for docs in rebatch_by_size(batches, shard_bytes):
        encoded = docs["text"].dictionary_encode()
        text_indices = encoded.indices.to_numpy().astype(np.int64)
        term_counts = TermCounts.of(encoded.dictionary)
        row_ids = docs["row_id"].to_numpy()
        hashes = docs["text_hash"].to_numpy()
        yield Shard(
            row_ids,
            hashes,
            estimate_shard_bytes(docs["text"]),
            text_indices,
            term_counts,
        ).as_row()


def filter_shards(
    batches: Iterable[pa.RecordBatch], row_ids: np.ndarray
) -> Iterator[Shard]:
    """Filter each shard to `row_ids`, which must be sorted. Shards with no match are not deserialised."""
    for batch in batches:
        for row in batch.to_struct_array():
            shard_row_ids = row["row_ids"].values.to_numpy()
            if (
                mask := row_ids.take(
                    np.searchsorted(row_ids, shard_row_ids), mode="clip"
                )
                == shard_row_ids
            ).any():
                yield Shard.from_row(row).where(mask)


def coalesce_shards(shards: Iterable[Shard], shard_bytes: int) -> Iterator[Shard]:
    """Merge consecutive shards as long as doing so brings their combined size closer to `shard_bytes`."""
    buffer, buffered_bytes = [], 0
    for shard in shards:
        if buffer and buffered_bytes + shard.loads.sum() / 2 > shard_bytes:
            yield Shard.joined(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(shard)
        buffered_bytes += shard.loads.sum()
    if buffer:
        yield Shard.joined(buffer)
