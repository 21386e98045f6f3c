"""Test that the sparse and dense BM25 scoring paths produce identical scores."""

import random

import numpy as np
import pyarrow as pa

from tests.llm.support import make_dataframe
from tidyroll.llm.packing import bm25
from tidyroll.llm.packing.bm25 import (
    Queries,
    ShardIndex,
    compute_corpus_statistics,
    hash_distinct_terms,
)


def test_long_query_posting_lists_are_not_looked_up_per_document(spark, monkeypatch):
    rng = random.Random(6)
    common_words = [
        [f"common{rng.randrange(100)}" for _ in range(8)] for _ in range(600)
    ]
    texts = pa.array(
        [" ".join([*words, f"rare{rng.randrange(300)}"]) for words in common_words]
    )
    index = ShardIndex(
        texts,
        compute_corpus_statistics(
            make_dataframe(spark, list(enumerate(texts.to_pylist())))
        ),
    )
    lookup_sizes = []
    original_lookup = bm25._QueryGroup._askers_of

    def lookup_spy(group, terms):
        lookup_sizes.append(len(postings := original_lookup(group, terms)))
        return postings

    monkeypatch.setattr(bm25._QueryGroup, "_askers_of", lookup_spy)
    [(_, sparse_scores)] = index.scores(Queries.of(hash_distinct_terms(texts)))
    assert sum(lookup_sizes) < np.count_nonzero(sparse_scores) / 10
    monkeypatch.setattr(bm25, "_DENSE_SHARE", 0)
    [(_, dense_scores)] = index.scores(Queries.of(hash_distinct_terms(texts)))
    assert np.array_equal(sparse_scores, dense_scores)
