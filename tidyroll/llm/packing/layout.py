"""Assign document chunks to context windows using only document lengths and ranked neighbours.

Many windows are open at once, so one pass over the corpus serves all of their seed documents. Windows
are filled in turn. If all of a window's candidates are already assigned, it stays open and is retried
in the next pass, so the top-k limit never forces it to use a lower-ranked document.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa

from tidyroll.llm.common.arrays import mix64
from tidyroll.llm.packing.search import NeighbourSearch

PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(["row_id", "start", "length", "sequence_id", "offset"], pa.int64())
)

# Per-pass limits on the number of seeds, their text size, and the total number of neighbours retrieved.
_SEEDS_PER_PASS = 1 << 13
_SEED_BYTES_PER_PASS = 1 << 26
_NEIGHBOURS_PER_PASS = 1 << 20
# Cap free space in open windows at this fraction of the unplaced tokens, so the last window still has a choice.
_OPEN_SHARE = 0.25


@dataclass
class _Window:
    number: int
    seed: int
    room: int
    texts: set[int] = field(default_factory=set)


class WindowPacker:
    """Packs documents into windows, given a table of their `row_id`, `doc_tokens`, `text_hash` and `load`."""

    def __init__(
        self,
        docs: pa.Table,
        search: NeighbourSearch,
        window_size: int,
        shard_bytes: int,
    ):
        columns = (
            docs.select(["row_id", "doc_tokens", "text_hash", "load"])
            .sort_by("row_id")
            .columns
        )
        self._row_ids, self._lengths, self._hashes, self._loads = (
            column.to_numpy() for column in columns
        )
        self._left = self._lengths.copy()
        self._search = search
        self._window = window_size
        self._shard_bytes = shard_bytes
        self._open: list[_Window] = []
        self._places: list[tuple[int, ...]] = []
        self._numbers, self._seed_order = count(), np.argsort(
            mix64(self._row_ids.view(np.uint64))
        )

    def places(self) -> Iterator[pa.RecordBatch]:
        """Yield the placements of all chunks, as one `PLACEMENT_SCHEMA` batch per pass."""
        while self._left.any():
            self._open_windows()
            if self._open and self._left.any():
                self._fill_windows()
            yield pa.record_batch(
                list(np.array(self._places, np.int64).T), PLACEMENT_SCHEMA
            )
            self._places = []

    def _open_windows(self) -> None:
        unplaced_tokens = self._left.sum()
        free_space = sum(window.room for window in self._open)
        seed_bytes = sum(self._loads[window.seed] for window in self._open)
        for seed in self._next_seeds():
            is_full = (
                len(self._open) >= _SEEDS_PER_PASS or seed_bytes >= _SEED_BYTES_PER_PASS
            )
            unplaced_tokens -= self._left[seed]
            free_space += -self._left[seed] % self._window
            if self._open and (is_full or free_space > _OPEN_SHARE * unplaced_tokens):
                return
            while self._left[seed]:
                self._lay(
                    seed, window := _Window(next(self._numbers), seed, self._window)
                )
            if window.room:
                self._open.append(window)
                seed_bytes += self._loads[seed]

    def _next_seeds(self) -> list[int]:
        """Return partially placed documents first, then unplaced ones in a deterministic random order."""
        is_unplaced = self._left == self._lengths
        partial_docs = np.flatnonzero(~is_unplaced & (self._left > 0))
        return [
            *partial_docs,
            *self._seed_order[is_unplaced[self._seed_order]][:_SEEDS_PER_PASS],
        ]

    def _fill_windows(self) -> None:
        seeds = np.array([window.seed for window in self._open])
        unused = np.flatnonzero(self._left)
        if (
            self._loads[active_docs := np.concatenate([seeds, unused])].sum()
            <= self._shard_bytes
        ):
            self._search.hold(self._row_ids[active_docs])
        seen_hashes = [window.texts for window in self._open]
        top_k = max(_NEIGHBOURS_PER_PASS // len(seeds), 1)
        ranked = self._search.best(
            self._row_ids[seeds], seen_hashes, self._row_ids[unused], top_k
        )
        is_available = self._left > 0
        for i, (window, neighbours) in enumerate(
            zip(self._open, map(unused.take, ranked))
        ):
            if self._hashes[neighbours[0]] in window.texts:
                # Duplicates of the window's texts rank last, so only duplicates remain.
                candidates = unused[i :: len(seeds)]
                excluded_hashes = frozenset()
            else:
                candidates = neighbours
                excluded_hashes = window.texts
            for doc in candidates[is_available[candidates]]:
                if self._hashes[doc] not in excluded_hashes:
                    self._lay(doc, window)
                    is_available[doc] = False
                    if not window.room:
                        break
        self._open = [window for window in self._open if window.room]

    def _lay(self, doc: int, window: _Window) -> None:
        start = self._lengths[doc] - self._left[doc]
        length = min(self._left[doc], window.room)
        self._places.append(
            (
                self._row_ids[doc],
                start,
                length,
                window.number,
                self._window - window.room,
            )
        )
        self._left[doc] -= length
        window.room -= length
        window.texts.add(self._hashes[doc])
