"""Weighted shingling, ProbMinHash sketches and the probability Jaccard similarity they estimate.

Based on Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability)
Jaccard similarity" (2020). When no shingle repeats, this similarity equals the ordinary Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidyroll.llm.common.arrays import (
    GOLDEN_GAMMA,
    parent_indices,
    concat_ranges,
    mix64,
)
from tidyroll.llm.common.words import split_words

# Each shingle is packed into one integer sort key: the text index in the high bits, the hash in the low bits.
_HASH_BITS = np.uint64(50)
_HALF_WORD_BITS = np.uint64(32)


class Shingles(NamedTuple):
    """Weighted shingles for a batch. Text `i` has the sorted, distinct `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        text_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def compute_weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Compute shingles of `width` lower-cased words for up to 16,384 texts. A shorter text yields one shingle.

    A shingle that occurs n times has weight 1 + ln n, so a frequently repeated line cannot dominate the similarity.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.hashes) + width * len(texts), np.uint64)
    padded_hashes[concat_ranges(starts, word_counts)] = words.hashes
    window_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded_hashes[offset : offset + len(window_hashes)]

    shingle_counts = np.maximum(word_counts - width + 1, 1)
    key_prefixes = np.arange(len(texts), dtype=np.uint64) << _HASH_BITS
    keys = np.repeat(key_prefixes, shingle_counts) | mix64(
        window_hashes[concat_ranges(starts, shingle_counts)]
    ) >> (np.uint64(64) - _HASH_BITS)
    keys, frequencies = np.unique(keys, return_counts=True)
    bounds = np.append(np.searchsorted(keys, key_prefixes), len(keys))
    return Shingles(
        keys - (keys >> _HASH_BITS << _HASH_BITS), 1 + np.log(frequencies), bounds
    )


def compute_sketches(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute a sketch of one-byte registers per text. The fraction of matching registers estimates similarity.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Every
    arrival goes to a random register, which stores a one-byte hash of its earliest arrival. A shingle
    is dropped once its arrival time reaches the maximum across its text's registers, so a long text
    needs little more than one arrival per shingle.
    """
    num_texts = len(shingles.bounds) - 1
    min_arrivals = np.full(num_texts * num_registers, np.inf)
    sketches = np.zeros(num_texts * num_registers, np.uint8)
    seeds = shingles.hashes
    weights = shingles.weights
    text_indices = parent_indices(shingles.bounds)
    last_arrivals, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        # Short texts need many arrivals per shingle, so later iterations draw several at once.
        draw_indices = np.arange(
            num_draws, num_draws := num_draws + 1 + num_draws // 3, dtype=np.uint64
        )
        random_bits = mix64(
            seeds + (draw_indices[:, None] + np.uint64(1)) * GOLDEN_GAMMA
        )
        interarrival_times = (
            -np.log(((random_bits >> _HALF_WORD_BITS) + 0.5) / 2**32) / weights
        )
        arrivals = last_arrivals + interarrival_times.cumsum(axis=0)
        register_indices = text_indices * num_registers + (
            random_bits.astype(np.uint32).astype(np.int64) * num_registers >> 32
        )
        np.minimum.at(min_arrivals, register_indices.ravel(), arrivals.ravel())
        is_earliest = arrivals == min_arrivals[register_indices]
        sketches[register_indices[is_earliest]] = mix64(
            random_bits[is_earliest]
        ).astype(np.uint8)
        active = np.flatnonzero(
            arrivals[-1]
            < min_arrivals.reshape(num_texts, num_registers).max(axis=1)[text_indices]
        )
        seeds = seeds[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_arrivals = arrivals[-1][active]
    return sketches.reshape(num_texts, num_registers)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two texts from their hashes and weights x and y.

    It is the sum, over shared shingles i, of 1 / (the sum over all j of max(x_j / x_i, y_j / y_i)).
    Sorting by x / y reduces each inner sum to two cumulative sums.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    right_indices = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[right_indices] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[right_indices[is_shared]]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float(
        np.sum(
            1
            / (
                (left_weights.sum() - x.sum() + x.cumsum()) / x
                + (right_weights.sum() - y.cumsum()) / y
            )
        )
    )
