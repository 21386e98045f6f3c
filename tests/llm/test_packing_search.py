"""Test the data transfer and compute cost of neighbour search, and compare its results to a reference ranking."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tidyroll.llm.packing import search, sequences
from tidyroll.llm.packing.bm25 import (
    Queries,
    ShardIndex,
    compute_corpus_statistics,
    hash_distinct_terms,
)
from tidyroll.llm.packing.layout import PLACEMENT_SCHEMA


def make_hashed_docs(spark, texts):
    df = spark.createDataFrame(pa.table({"row_id": range(len(texts)), "text": texts}))
    return df.selectExpr("*", "xxhash64(text) AS text_hash")


def test_seed_terms_stay_on_executors(spark):
    text_expr = "array_join(transform(sequence(1, 2000), at -> id || 'word' || at), ' ') || ' topic' || id % 10 AS text"
    docs_df = spark.range(1_000, numPartitions=4).selectExpr(
        "id AS row_id", text_expr, "id AS text_hash"
    )
    searcher = search.NeighbourSearch(
        docs_df, compute_corpus_statistics(docs_df), 1 << 22
    )
    seeds = np.arange(10, 1_000)
    tracemalloc.start()
    neighbours = searcher.best(seeds, [set()] * len(seeds), np.arange(10), 1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * len(seeds) * 2_000
    assert np.array_equal(neighbours[:, 0], seeds % 10)


def test_placements_are_batched_into_few_spark_rows(spark, monkeypatch):
    placements = pa.record_batch(
        [np.arange(10_000) + i for i in range(len(PLACEMENT_SCHEMA))], PLACEMENT_SCHEMA
    )
    row_counts = []
    original_create_df = spark.createDataFrame
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda rows: row_counts.append(len(rows)) or original_create_df(rows),
    )
    placements_df = sequences._write_placements(
        spark, iter([placements[:9_000], placements[9_000:]])
    )
    assert sum(row_counts) < 10
    assert (
        placements_df.toArrow().sort_by("row_id").to_pydict() == placements.to_pydict()
    )


def test_texts_are_read_once_for_all_searches(spark):
    docs_df = make_hashed_docs(spark, [f"word{i % 20}" for i in range(40)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    searcher = search.NeighbourSearch(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        compute_corpus_statistics(docs_df),
        2_000,
    )
    for seed in range(2):
        assert searcher.best(
            np.array([seed]), [set()], np.arange(10, 40), 1
        ).tolist() == [[seed + 10]]
    assert rows_read.value == 40


def test_duplicates_are_scored_once_and_ranked_like_other_rows(spark, monkeypatch):
    rng = random.Random(5)
    base_texts = [
        " ".join(f"word{rng.randrange(80)}" for _ in range(rng.randint(0, 20)))
        for _ in range(50)
    ]
    texts = sorted(rng.choices(base_texts, k=150))
    docs_df = make_hashed_docs(spark, texts)
    seeds = np.array(rng.sample(range(150), 60))
    statistics = compute_corpus_statistics(docs_df)
    candidates = np.setdiff1d(np.arange(150), seeds)
    hashes = dict(docs_df.select("row_id", "text_hash").collect())
    penalised_by_seed = [{hashes[seed], hashes[rng.randrange(150)]} for seed in seeds]
    [(_, scores)] = ShardIndex(pa.array(texts), statistics).scores(
        Queries.of(hash_distinct_terms(pa.array(texts)))
    )

    def rank_candidates(seed, penalised_hashes):
        sort_keys = [
            (
                1 if hashes[row] in penalised_hashes else -scores[seed, row],
                (row - seed) % 150,
            )
            for row in candidates
        ]
        return sorted(range(len(candidates)), key=sort_keys.__getitem__)

    expected = np.array(list(map(rank_candidates, seeds, penalised_by_seed)))
    searcher = search.NeighbourSearch(docs_df, statistics, 4_000)
    for top_k in (3, len(candidates)):
        assert np.array_equal(
            searcher.best(seeds, penalised_by_seed, candidates, top_k),
            expected[:, :top_k],
        )

    scored_counts = []
    original_improve = search._improve
    monkeypatch.setattr(
        search,
        "_improve",
        lambda *args: scored_counts.append(len(args[3])) or original_improve(*args),
    )
    monkeypatch.setattr(search, "_RANKS_AT_ONCE", 500)
    local_searcher = search.NeighbourSearch(docs_df, statistics, 1 << 22)
    local_searcher.hold(np.arange(150))
    assert np.array_equal(
        local_searcher.best(seeds, penalised_by_seed, candidates, len(candidates)),
        expected,
    )
    assert scored_counts == [len({texts[row] for row in candidates})]
