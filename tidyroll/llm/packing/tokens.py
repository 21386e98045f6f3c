"""Encode batches of whole documents as token IDs."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tidyroll.llm.common.arrays import lengths_to_bounds, concat_ranges
from tidyroll.llm.common.words import TokenizedTexts, split_words

_TOKEN_DTYPE = np.dtype("<u4")

# Each worker's cache uses about 40 bytes per word and is cleared once it exceeds either limit.
_MAX_KNOWN_WORDS = 2_000_000
_MAX_CACHED_IDS = 10_000_000

# Most words are Latin letters with optional trailing punctuation. The probe checks if a tokenizer supports the fast paths.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&)*,.:;?'
_SIMPLE_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = f"It's  two\twords,\nnot (one) 12 3 !! é 日本 Unbelievable... {_LETTERS}{_PUNCTUATION}"


class DocumentEncoder:
    """Encode whole texts with a `tokenizers` definition, without adding special tokens.

    If the tokenizer discards whitespace, a text can be encoded word by word. Each distinct
    word is then tokenized once and cached by its 64-bit hash, which is many times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = None
        if json.loads(definition)["model"].get("end_of_word_suffix"):
            candidates = (
                [self._shortcut(), self._text_ids]
                if self._tokenizer.pre_tokenizer
                else []
            )
            expected_ids = self._text_ids(_PROBE_TEXT)
            self._word_ids = next(
                (
                    encode
                    for encode in candidates
                    if _encode_each(encode, _PROBE_TEXT.split())[0].tolist()
                    == expected_ids
                ),
                None,
            )
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` after each text, and each text's bounds. Nulls count as empty."""
        if self._word_ids:
            token_ids, bounds = self._from_words(split_words(texts))
        else:
            token_ids, bounds = _encode_each(
                self._text_ids, texts.fill_null("").to_pylist()
            )
        return np.insert(token_ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _shortcut(self) -> Callable[[str], list[int]]:
        """Build a fast path that passes simple words directly to the model, using a precomputed character mapping."""
        normalize = (
            self._tokenizer.normalizer.normalize_str
            if self._tokenizer.normalizer
            else str
        )
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        char_map = {
            ord(char): "".join(piece for piece, _ in pre_tokenize(normalize(char)))
            for char in _LETTERS + _PUNCTUATION
        }

        def encode_word(word: str) -> list[int]:
            if match := _SIMPLE_WORD.fullmatch(word):
                return [
                    token.id
                    for piece in match.groups()
                    if piece
                    for token in tokenize(piece.translate(char_map))
                ]
            return self._text_ids(word)

        return encode_word

    def _from_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > _MAX_KNOWN_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        codes, hashes = pd.factorize(words.hashes, sort=True)
        representative_indices = np.empty(len(hashes), np.int64)
        representative_indices[codes] = np.arange(len(codes))
        cache_indices = np.searchsorted(self._hashes, hashes)
        is_miss = self._hashes[cache_indices] != hashes

        token_ids, bounds = _encode_each(
            self._word_ids, words.spellings(representative_indices[is_miss])
        )
        self._hashes = np.insert(self._hashes, cache_indices[is_miss], hashes[is_miss])
        self._starts = np.insert(
            self._starts, cache_indices[is_miss], len(self._ids) + bounds[:-1]
        )
        self._lengths = np.insert(
            self._lengths, cache_indices[is_miss], np.diff(bounds)
        )
        self._ids = np.concatenate([self._ids, token_ids])

        cache_indices += np.cumsum(is_miss) - is_miss
        starts = self._starts[cache_indices][codes]
        lengths = self._lengths[cache_indices][codes]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        # The cache is sorted by hash; the maximum hash is a sentinel that keeps every lookup in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._lengths = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._ids = np.zeros(0, _TOKEN_DTYPE)


def _encode_each(
    encode: Callable[[str], list[int]], texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, bounds = array("I"), [0]
    for text in texts:
        token_ids.fromlist(encode(text))
        bounds.append(len(token_ids))
    return np.array(token_ids, _TOKEN_DTYPE), np.array(bounds)
