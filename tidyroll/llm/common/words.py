"""Batch tokenization and word hashing directly on UTF-8 bytes, without allocating Python strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidyroll.llm.common.arrays import GOLDEN_GAMMA, concat_ranges, mix64

_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], dtype=np.uint64
)


class TokenizedTexts(NamedTuple):
    """Tokenized batch. Text `i` has words `bounds[i]:bounds[i + 1]`; `starts` and `lengths` locate them in `data`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray

    def spellings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        padded_lengths = self.lengths[indices] + 1
        delimited = self.data[concat_ranges(self.starts[indices], padded_lengths)]
        delimited[np.cumsum(padded_lengths) - 1] = ord(" ")
        return delimited.tobytes().decode().split(" ")[:-1]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each followed by a space, and their offsets. Null is treated as empty."""
    empty, space = pa.array(["", " "], pa.large_string())
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), empty, space
    )
    _, offsets, data = delimited.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(delimited) + 1)
    return np.frombuffer(data, np.uint8, bounds[-1]), bounds


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and compute a 64-bit hash over all bytes of each word."""
    data, text_bounds = utf8_bytes(texts)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    return TokenizedTexts(
        _hashes(data, starts, lengths),
        np.searchsorted(starts, text_bounds),
        starts,
        lengths,
        data,
    )


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its eight-byte chunks, each salted with the remaining byte count."""
    padded = np.concatenate([data, np.zeros(_CHUNK_BYTES, np.uint8)])
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunk_view[offsets] & _PREFIX_MASKS[np.minimum(remaining, _CHUNK_BYTES)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
    extra_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
    word_indices = np.repeat(long_words, extra_chunks)
    chunk_offsets = _CHUNK_BYTES * concat_ranges(
        np.ones_like(extra_chunks), extra_chunks
    )
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes
