"""Test near-duplicate text detection against a brute-force all-pairs reference using exact similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    connected_components,
    make_dataframe,
    preserves_columns,
    generate_text,
    tokenize,
)
from tests.support.tables import assert_same_rows, read_table_rows
from tidyroll.llm.dedup import texts as text_duplicates
from tidyroll.llm.dedup.probminhash import (
    probability_jaccard,
    compute_sketches,
    compute_weighted_shingles,
)
from tidyroll.llm.dedup.texts import (
    TextSimilarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tidyroll.llm.queries import minhash_near_duplicates


def compute_shingle_weights(text, width=5):
    words = tokenize((text or "").lower())
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_similarity(x, y):
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        shared_count
        / sum(
            count * max(xj / xi, yj / yi)
            for (xj, yj), count in weight_pair_counts.items()
        )
        for (xi, yi), shared_count in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(docs):
    weights = [compute_shingle_weights(text) for _, text in docs]
    inverted_index = defaultdict(list)
    for index, doc_weights in enumerate(weights):
        for shingle in doc_weights:
            inverted_index[shingle].append(index)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (i, j)
        for i, j in candidate_pairs
        if reference_similarity(weights[i], weights[j]) >= 0.8 - 1e-9
    ]
    expected = []
    for index, cluster in enumerate(connected_components(len(docs), edges)):
        representative = min(
            cluster,
            key=lambda member: (docs[member][0] is None, docs[member][0] or 0, member),
        )
        ids = {"doc_id": docs[index][0], "class_id": docs[representative][0]}
        expected.append(
            ids | {"class_size": len(cluster), "kept": index == representative}
        )
    return expected


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_sketches_approximate_exact_weighted_shingle_similarity():
    rng = random.Random(0)
    lengths = 1, 6, 40, 300, 900
    texts = [
        " ".join(
            rng.choices("abcdefgh", [rng.random() ** 4 for _ in range(8)], k=length)
        )
        for length in lengths
    ]
    shingles = compute_weighted_shingles(pa.array(texts), 2)
    registers = compute_sketches(shingles, 8_192)
    for i, j in combinations(range(len(texts)), 2):
        exact = reference_similarity(
            compute_shingle_weights(texts[i], 2), compute_shingle_weights(texts[j], 2)
        )
        assert probability_jaccard(shingles.of(i), shingles.of(j)) == pytest.approx(
            exact
        )
        assert np.mean(registers[i] == registers[j]) == pytest.approx(
            exact + (1 - exact) / 256, abs=0.025
        )


def test_sketch_is_independent_of_other_texts_in_batch():
    rng = random.Random(1)
    texts = [
        "",
        "one two",
        generate_text(rng, 5),
        generate_text(rng, 4_000),
        None,
        "three",
    ]
    batched = compute_sketches(compute_weighted_shingles(pa.array(texts), 5), 64)
    individual = [
        compute_sketches(
            compute_weighted_shingles(pa.array([text], pa.string()), 5), 64
        )[0]
        for text in texts
    ]
    assert np.array_equal(batched, individual)


def test_skewed_clusters_chains_and_edge_cases_match_brute_force(spark, many_tasks):
    rng = random.Random(2)
    frequent_text = generate_text(rng, 120)
    passage = generate_text(rng, 100)
    long_text = generate_text(rng, 60_000)
    chain = [generate_text(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    threshold_pair = [" ".join(f"w{i}" for i in range(length)) for length in (84, 104)]
    texts = (
        [frequent_text] * 60
        + [apply_random_edits(rng, frequent_text, rng.randint(1, 5)) for _ in range(90)]
        + chain
        + threshold_pair
    )
    texts += [
        f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(90)
    ] + [generate_text(rng, 50) for _ in range(30)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        f"{long_text[:2_000]} {generate_text(rng, 3_000)}",
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
    ]
    rng.shuffle(texts)
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "an id twice"),
        (None, frequent_text),
        (None, "nameless"),
        (None, "nameless"),
    ]

    expected = brute_force_clusters(docs)
    assert_same_rows(
        cluster_near_duplicates(
            make_dataframe(spark, docs), TextSimilarity(block_rows=8)
        ),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    docs = [
        (5, text),
        (2, apply_random_edits(rng, text, 1)),
        (None, text),
        *[(7, "twice")] * 2,
    ]
    docs += [(7, "other"), (None, "alone"), (8, None)]
    deduplicated_df = drop_near_duplicates(make_dataframe(spark, docs))
    assert preserves_columns(deduplicated_df)
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter([docs[1], *docs[4:]])


def test_near_duplicates_and_shared_passages_need_few_comparisons_per_text(
    spark, monkeypatch
):
    comparison_counts = []
    original_verify = text_duplicates._verified

    def verify_spy(candidates_df, *args):
        comparison_counts.append(candidates_df.distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(text_duplicates, "_verified", verify_spy)
    rng = random.Random(4)
    text = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    texts = [apply_random_edits(rng, text, 1) for _ in range(2_000)] + [
        f"{passage} {generate_text(rng, 18)}" for _ in range(1_000)
    ]
    # These texts fall just below the similarity threshold against every near duplicate.
    texts += [f"{text} {generate_text(rng, 55)}" for _ in range(50)]
    clusters_df = cluster_near_duplicates(make_dataframe(spark, list(enumerate(texts))))
    assert {row.class_id for row in clusters_df.collect()} == {
        0,
        *range(2_000, len(texts)),
    }
    assert sum(comparison_counts) < 5 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_dataframe(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    folder = sample_dir.replace("sf0.01", "sf0.001")
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(folder, "documents")
    ]
    expected = pa.Table.from_pylist(brute_force_clusters(docs)).select(
        ["doc_id", "class_id", "kept"]
    )
    assert_same_rows(minhash_near_duplicates(spark, folder), expected)
