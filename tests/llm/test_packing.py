"""Test that sequence packing round-trips exactly and that its index matches a reference BM25 implementation."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_dataframe, group_rows_by, generate_text, tokenize
from tests.support.tables import assert_same_rows, collect_rows, read_table_rows
from tidyroll.llm.common.words import split_words
from tidyroll.llm.packing import bm25, layout, search, tokens
from tidyroll.llm.packing.bm25 import (
    Queries,
    ShardIndex,
    compute_corpus_statistics,
    hash_distinct_terms,
)
from tidyroll.llm.packing.sequences import pack_by_retrieval
from tidyroll.llm.queries import TOKENIZER_FILE, retrieval_packing

EDGE_CASE_TEXT = st.text(
    st.sampled_from("ab'sÉΣİé \t\n\x0b\x00\x1c\x85\xa0 日😀1.!")
    | st.characters(codec="utf-8")
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens.DocumentEncoder(tokenizer.to_str())


def expected_token_ids(tokenizer, text):
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


def encode_to_tuples(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
    return [tuple(part) for part in np.split(token_ids, offsets[1:-1])]


def assert_round_trip(chunks, docs, tokenizer, window_size):
    reconstructed = Counter()
    for doc_chunks in group_rows_by(chunks, "row_id").values():
        token_ids = []
        for chunk in sorted(doc_chunks, key=lambda chunk: chunk["start"]):
            assert (
                chunk["start"] == len(token_ids)
                and chunk["length"] * 4 == len(chunk["token_ids"]) > 0
            )
            token_ids += np.frombuffer(chunk["token_ids"], "<u4").tolist()
        assert {chunk["doc_tokens"] for chunk in doc_chunks} == {len(token_ids)}
        reconstructed[doc_chunks[0]["doc_id"], tuple(token_ids)] += 1
    assert reconstructed == Counter(
        (doc_id, expected_token_ids(tokenizer, text)) for doc_id, text in docs
    )
    assert_gapless(chunks, window_size)


def assert_gapless(chunks, window_size):
    for sequence in group_rows_by(chunks, "sequence_id").values():
        next_offset = 0
        for chunk in sorted(sequence, key=lambda chunk: chunk["offset"]):
            assert chunk["offset"] == next_offset
            next_offset += chunk["length"]
        assert next_offset <= window_size


@settings(deadline=None)
@given(st.lists(st.none() | EDGE_CASE_TEXT, min_size=1))
def test_words_and_hashes_match_reference_split(texts):
    actual = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in tokenize(text)]
    assert actual.spellings(np.arange(len(expected))) == expected
    assert np.diff(actual.bounds).tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(actual.hashes))
        == len(set(zip(expected, actual.hashes)))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | EDGE_CASE_TEXT | st.just("a<|endoftext|>b <|startoftext|>"),
        min_size=1,
    )
)
def test_cached_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encode_to_tuples(encoder, texts) == [
        expected_token_ids(tokenizer, text) for text in texts
    ]


def test_encoding_matches_tokenizer_for_all_latin1_pairs_with_suffix(
    tokenizer, encoder
):
    text = " ".join(
        chr(first) + chr(second) + chr(33 + first * second % 31)
        for first in range(256)
        for second in range(256)
    )
    assert encode_to_tuples(encoder, [text]) == [expected_token_ids(tokenizer, text)]


def test_word_cache_resets_when_full(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 50)
    for seed in range(5):
        text = generate_text(random.Random(seed), 60)
        assert encode_to_tuples(encoder, [text]) == [
            expected_token_ids(tokenizer, text)
        ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    byte_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = ["two  spaces\n\nand lines ", None]
    assert encode_to_tuples(tokens.DocumentEncoder(byte_tokenizer.to_str()), texts) == [
        expected_token_ids(byte_tokenizer, text) for text in texts
    ]


def test_shard_scores_match_bm25_with_global_statistics(spark):
    rng = random.Random(0)
    vocabulary = [f"Word{number}" for number in range(120)]
    zipf_weights = [1 / rank for rank in range(1, 121)]
    texts = [
        " ".join(rng.choices(vocabulary, zipf_weights, k=rng.randint(0, 40)))
        for _ in range(90)
    ]
    term_counts = [Counter(tokenize(text)) for text in texts]
    mean_length = sum(counts.total() for counts in term_counts) / len(term_counts)

    def reference_bm25(query, doc):
        score = 0
        for term in query:
            doc_freq = sum(term in counts for counts in term_counts)
            idf = max(
                0, math.log((len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
            )
            score += (
                idf
                * doc[term]
                * 2.2
                / (doc[term] + 1.2 * (0.25 + 0.75 * doc.total() / mean_length))
            )
        return score

    index = ShardIndex(
        pa.array(texts[:30]),
        compute_corpus_statistics(make_dataframe(spark, list(enumerate(texts)))),
    )
    scores = np.vstack(
        [
            rows
            for _, rows in index.scores(
                Queries.of(hash_distinct_terms(pa.array(texts)))
            )
        ]
    )
    for seed in range(90):
        candidates = [i for i in range(30) if i != seed]
        assert scores[seed, candidates] == pytest.approx(
            [reference_bm25(term_counts[seed], term_counts[i]) for i in candidates],
            rel=1e-5,
        )


def test_matmul_skips_unrelated_texts_without_changing_scores(spark, monkeypatch):
    rng = random.Random(4)
    topic_words = [
        [f"topic{i % 4}word{rng.randrange(60)}" for _ in range(40)] for i in range(400)
    ]
    texts = pa.array(
        [" ".join([*words, f"shared{rng.randrange(200)}"]) for words in topic_words]
    )
    index = ShardIndex(
        texts,
        compute_corpus_statistics(
            make_dataframe(spark, list(enumerate(texts.to_pylist())))
        ),
    )
    multiply_counts, original_matmul = [], np.matmul

    def matmul_spy(left, right, **kwargs):
        multiply_counts.append(left.size * right.shape[1])
        return original_matmul(left, right, **kwargs)

    def compute_score_matrix():
        scores = np.full((400, 400), np.nan)
        for seeds, rows in index.scores(Queries.of(hash_distinct_terms(texts))):
            scores[seeds] = rows
        return scores

    monkeypatch.setattr(bm25, "_QUERIES_AT_ONCE", 100)
    monkeypatch.setattr(bm25, "_DOCS_AT_ONCE", 20)
    monkeypatch.setattr(np, "matmul", matmul_spy)
    pruned_scores = compute_score_matrix()
    assert 0 < sum(multiply_counts) < 400 * 400 * 240 / 8
    monkeypatch.undo()
    monkeypatch.setattr(bm25, "_DENSE_SHARE", 1)
    assert (
        np.array_equal(pruned_scores, compute_score_matrix())
        and pruned_scores[0::4, 1::4].any()
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, tokenizer):
    rng = random.Random(1)
    docs = [
        (doc_id, generate_text(rng, rng.randint(1, 90), rng.choice(["en", "fr"])))
        for doc_id in range(120)
    ]
    docs += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (None, "no id"),
        (None, None),
        (3, "an id twice"),
    ]
    docs += [
        (203, generate_text(rng, 30_000)),
        (204, "x" * 5_000),
        (205, "a " * 63),
        *[(206, "one row often")] * 150,
    ]
    input_dfs = (make_dataframe(spark, docs, partitions=count) for count in (1, 5))
    chunks, repartitioned_chunks = (
        collect_rows(pack_by_retrieval(df, tokenizer_path(), 64, shard_bytes=8_000))
        for df in input_dfs
    )
    assert_round_trip(chunks, docs, tokenizer, 64)
    assert_same_rows(chunks, repartitioned_chunks)
    assert len(group_rows_by(chunks, "sequence_id")) == math.ceil(
        sum(chunk["length"] for chunk in chunks) / 64
    )


def test_windows_group_related_documents_and_avoid_duplicates(spark):
    rng = random.Random(2)
    topics = [
        "cat dog horse sheep goat cow",
        "red blue green pink grey black",
        "one two three four five six",
    ]
    topics += ["rain snow wind sun cloud fog", "bread milk cheese rice soup egg"]
    labelled_texts = list(
        {
            " ".join(rng.choices(topics[i % 5].split(), k=7)): i % 5 for i in range(200)
        }.items()
    )
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(labelled_texts)] * 2
    windows = group_rows_by(
        collect_rows(
            pack_by_retrieval(make_dataframe(spark, docs), tokenizer_path(), 32)
        ),
        "sequence_id",
    ).values()
    doc_ids = [[chunk["doc_id"] for chunk in window] for window in windows]
    assert sum(
        len({labelled_texts[doc_id][1] for doc_id in window}) == 1 for window in doc_ids
    ) >= 0.9 * len(doc_ids)
    assert sum(len(set(window)) < len(window) for window in doc_ids) <= 1


def test_seed_finds_its_only_neighbour_across_shards(spark, tokenizer, monkeypatch):
    keywords = "cat dog red blue one two rain sun".split()
    docs = list(
        enumerate(
            f"{keyword} {keyword} {suffix}"
            for keyword in keywords
            for suffix in ("a", "the")
        )
    )
    assert {len(expected_token_ids(tokenizer, text)) for _, text in docs} == {4}
    monkeypatch.setattr(layout, "_SEEDS_PER_PASS", 1)
    monkeypatch.setattr(search, "_MERGED_AT_ONCE", 4)
    chunks = collect_rows(
        pack_by_retrieval(
            make_dataframe(spark, docs), tokenizer_path(), 8, shard_bytes=2_500
        )
    )
    windows = sorted(
        sorted(chunk["doc_id"] for chunk in sequence)
        for sequence in group_rows_by(chunks, "sequence_id").values()
    )
    assert windows == [[i, i + 1] for i in range(0, len(docs), 2)]


def test_searches_again_when_neighbour_list_is_exhausted(spark, monkeypatch):
    rng = random.Random(3)
    docs_df = make_dataframe(
        spark,
        [(doc_id, generate_text(rng, rng.randint(3, 12))) for doc_id in range(60)],
    )
    monkeypatch.setattr(layout, "_SEEDS_PER_PASS", 1)
    expected = collect_rows(pack_by_retrieval(docs_df, tokenizer_path(), 128))
    monkeypatch.setattr(layout, "_NEIGHBOURS_PER_PASS", 1)
    assert_same_rows(pack_by_retrieval(docs_df, tokenizer_path(), 128), expected)


def test_prunes_candidates_that_cannot_reach_top_k():
    ranks = np.array([np.arange(1_000), np.arange(1_000)[::-1]], np.int32)
    candidates = search._prune_candidates(
        ranks, np.array([997, 999]) << 32, np.arange(1_000), np.zeros(2, int), 1_000
    )
    assert (candidates >> 32).tolist() == [[997, 998, 999], [999, 0, 0]]


def test_merge_peak_memory_is_below_twice_result_size():
    partial_results = np.random.default_rng(0).integers(1, 1 << 62, (6, 4_096, 64))
    slices = (
        tuple(row.values())
        for result in partial_results
        for batch in search._serialise_slices(result)
        for row in batch.to_pylist()
    )
    tracemalloc.start()
    merged = search._merge_slices(slices, partial_results[0].shape)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * merged.nbytes
    assert np.array_equal(np.sort(merged), np.sort(np.hstack(partial_results))[:, -64:])


def test_query_construction_peak_memory_is_below_input_size():
    hashes = np.random.default_rng(0).integers(-5_000, 5_000, (2_000, 1_000))
    term_lists = pa.ListArray.from_arrays(
        np.arange(0, hashes.size + 1, 1_000), hashes.ravel()
    )
    row_indices = [7, *range(len(hashes))[::-1]]
    tracemalloc.start()
    queries = Queries.of(
        pa.chunked_array([term_lists[:3], term_lists[3:]]), row_indices
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < hashes.nbytes
    assert np.array_equal(
        queries.vocabulary[queries.terms].view(np.int64), hashes[row_indices].ravel()
    )
    assert np.array_equal(queries.askers, np.bincount(queries.terms))


def test_search_tasks_receive_small_arrow_batches(spark, monkeypatch):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_answer = search._answer

    def check_batch_size(batch):
        assert batch.nbytes < 1 << 20
        return batch

    monkeypatch.setattr(
        search,
        "_answer",
        lambda batches, request: original_answer(
            map(check_batch_size, batches), request
        ),
    )
    docs_df = spark.range(400, numPartitions=1).selectExpr(
        "id AS row_id",
        "repeat('word' || id % 200 || ' ', 1000) AS text",
        "id AS text_hash",
    )
    original_value = spark.conf.get(conf_key)
    searcher = search.NeighbourSearch(
        docs_df, compute_corpus_statistics(docs_df), 1 << 22
    )
    assert searcher.best(np.array([0]), [set()], np.arange(1, 400), 1).tolist() == [
        [199]
    ]
    assert spark.conf.get(conf_key) == original_value


def test_seed_terms_are_deserialised_only_in_search_tasks(spark):
    text_expr = "array_join(transform(sequence(1, 2000), at -> id % 10 || 'word' || at), ' ') AS text"
    docs_df = spark.range(2_000, numPartitions=4).selectExpr(
        "id AS row_id", text_expr, "id AS text_hash"
    )
    searcher = search.NeighbourSearch(
        docs_df, compute_corpus_statistics(docs_df), 1 << 22
    )
    seeds = np.arange(10, 2_000)[::-1]
    tracemalloc.start()
    neighbours = searcher.best(seeds, [set()] * len(seeds), np.arange(10), 1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(seeds) * 2_000
    assert np.array_equal(neighbours[:, 0], seeds % 10)


def test_empty_input_returns_no_rows(spark):
    assert pack_by_retrieval(make_dataframe(spark, []), tokenizer_path()).count() == 0


def test_packs_entire_sample_corpus_with_minimal_padding(spark, sample_dir, tokenizer):
    token_ids_by_doc = {
        doc["doc_id"]: expected_token_ids(tokenizer, doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    chunks = collect_rows(retrieval_packing(spark, sample_dir))
    for chunk in chunks:
        expected_ids = token_ids_by_doc[chunk["doc_id"]][
            chunk["start"] : chunk["start"] + chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    assert_gapless(chunks, 2048)
    total_tokens = sum(chunk["length"] for chunk in chunks)
    assert (
        total_tokens
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 2048 * len(group_rows_by(chunks, "sequence_id"))
    )
