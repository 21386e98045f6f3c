"""Spherical-cap filters whose directions form a random product code.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (2016). A randomly rotated space is split into a few subspaces, each
with its own small subcode, and a filter's direction concatenates one codeword from each subcode.
The cost of listing a vector's matching filters then scales with the number of matches rather than
the total number of filters.
"""

import math
from typing import NamedTuple

import numpy as np

from tidyroll.llm.common.arrays import concat_ranges

_MIN_PART_WORDS = 64
_MAX_PART_WORDS = 1024
_MIN_PART_WIDTH = 4
# Vectors and directions are quantised to this grid so that dot products are exact in double
# precision. A vector then matches the same filters regardless of machine or batch size.
_GRID_STEP = 2.0**-16
_CALIBRATION_PAIRS = 2000


class CapFilters(NamedTuple):
    """A set of spherical-cap filters, each defined by one codeword from every subcode in `parts`.

    A vector matches a filter if its dot products with those codewords sum to at least `height`.
    """

    parts: np.ndarray
    height: float

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every match. Supports at most 100,000 unit vectors."""
        scores = _quantise(unit_vectors) @ self.parts.transpose(0, 2, 1)
        num_codewords = scores.shape[2]
        max_scores = scores.max(axis=2)
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        slack = max_scores.sum(axis=0) - self.height
        for score_gaps in max_scores[:, :, None] - scores:
            # A codeword may score below its subcode's maximum by at most the slack left by earlier subcodes.
            order = np.argsort(score_gaps, axis=1)
            sorted_gaps = np.take_along_axis(score_gaps, order, axis=1)
            # Gaps and slack are always below 4, so offsetting each row by 4 lets all rows share one sorted array.
            offset_gaps = (
                sorted_gaps + 4 * np.arange(len(unit_vectors))[:, None]
            ).ravel()
            ends = np.searchsorted(offset_gaps, slack + 4 * rows, side="right")
            counts = np.maximum(ends - rows * num_codewords, 0)
            selected = concat_ranges(rows * num_codewords, counts)
            filter_ids = (
                np.repeat(filter_ids, counts) * num_codewords + order.ravel()[selected]
            )
            rows = np.repeat(rows, counts)
            slack = np.repeat(slack, counts) - sorted_gaps.ravel()[selected]
        return rows, filter_ids


def design_filters(
    dimensions: int, filters: int, threshold: float, recall: float, seed: int
) -> CapFilters:
    """Build at least `filters` filters, with caps just wide enough to reach `recall` at cosine similarity `threshold`.

    The rotation is random, so a pair's collision probability depends only on its angle. The cap
    height can therefore be calibrated on random pairs without reading any data.
    """
    rng = np.random.default_rng([seed, dimensions])
    num_parts = max(2, math.ceil(math.log(max(filters, 1), _MAX_PART_WORDS)))
    num_words = max(_MIN_PART_WORDS, math.ceil(filters ** (1 / num_parts)))
    width = max(_MIN_PART_WIDTH, math.ceil(dimensions / num_parts))
    rotation = _random_orthonormal(num_parts * width, dimensions, rng).reshape(
        num_parts, width, dimensions
    )
    parts = _quantise(
        np.stack([_random_subcode(num_words, width, rng) for _ in range(num_parts)])
        @ rotation
        / math.sqrt(num_parts)
    )

    left, right = _random_pairs(dimensions, threshold, rng)
    max_scores = (left @ parts.transpose(0, 2, 1)).max(axis=2).sum(axis=0)
    height = np.median(max_scores)
    step = np.median(max_scores) / 50
    while True:
        code = CapFilters(parts, float(_quantise(height := height - step)))
        matches = (
            rows + _CALIBRATION_PAIRS * filter_ids
            for rows, filter_ids in (code.decode(left), code.decode(right))
        )
        if (
            len(
                np.unique(
                    np.intersect1d(*matches, assume_unique=True) % _CALIBRATION_PAIRS
                )
            )
            >= recall * _CALIBRATION_PAIRS
        ):
            return code


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in double precision, avoiding overflow and underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.round(values / _GRID_STEP) * _GRID_STEP


def _random_orthonormal(
    num_rows: int, num_columns: int, rng: np.random.Generator
) -> np.ndarray:
    return np.linalg.qr(rng.standard_normal((num_rows, num_columns)))[0]


def _random_subcode(num_words: int, width: int, rng: np.random.Generator) -> np.ndarray:
    """Sample orthonormal bases and their negations, which cover the sphere more evenly than independent samples."""
    bases = [
        _random_orthonormal(width, min(width, num_words), rng).T
        for _ in range(math.ceil(num_words / 2 / width))
    ]
    directions = np.concatenate(bases)[: math.ceil(num_words / 2)]
    return np.concatenate([directions, -directions])


def _random_pairs(
    dimensions: int, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, orthogonal = (
        normalise_rows(rng.standard_normal((_CALIBRATION_PAIRS, dimensions)))
        for _ in range(2)
    )
    if dimensions == 1:
        return anchors, anchors
    orthogonal = normalise_rows(
        orthogonal - anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
