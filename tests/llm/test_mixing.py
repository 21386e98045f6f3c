"""Test source mixing against a reference implementation of the water-filling algorithm."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    make_dataframe,
    group_rows_by,
    preserves_columns,
    get_executed_plan,
    generate_text,
    tokenize,
)
from tests.support.tables import assert_same_rows, collect_rows, read_table_rows
from tidyroll.llm.mixing import (
    MixConfig,
    allocate_repeats,
    assign_cyclic_weights,
    mix_documents,
)
from tidyroll.llm.queries import source_mixing
from tidyroll.session import create_summary_df

_rng = random.Random(0)
SOURCES = ["hot"] * 12 + ["mid"] * 5 + ["Zed", "é", "😀", "￿", "", None]
DOCS = [
    (doc_id, generate_text(_rng, _rng.randint(1, 60)), "en", _rng.choice(SOURCES))
    for doc_id in range(900)
]
DOCS += [
    (900, None, "en", "hot"),
    (901, " \t", "en", "blank"),
    (None, "no id", None, "mid"),
    DOCS[0],
]
DOCS += [(902, "a\xa0b\x0bc " * 3_000, "en", "long")]


def compute_water_filling_targets(docs):
    sizes = Counter()
    for _, text, _, source in docs:
        sizes[source] += len(tokenize(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source in uncapped_weights
            if budget_per_weight * uncapped_weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return sizes, targets | {
                source: budget_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(rows, docs):
    sizes, targets = compute_water_filling_targets(docs)
    expected_doc_sizes = Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, *_ in docs
    )
    assert Counter((row["doc_id"], row["size"]) for row in rows) == expected_doc_sizes
    for source, source_rows in group_rows_by(rows, "source").items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        max_group_size = max(
            sum(row["size"] for row in doc_rows)
            for doc_rows in group_rows_by(source_rows, "doc_id").values()
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max_group_size / 2
        )
        repeats = {row["repeats"] for row in source_rows}
        assert max(repeats) <= min(2, min(repeats) + 1)


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, many_tasks):
    docs_df = make_dataframe(spark, DOCS)
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    allocation_df = allocate_repeats(docs_df, weights_df)
    rows = collect_rows(allocation_df)
    assert_meets_targets(rows, DOCS)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(allocation_df))

    mixed_df = mix_documents(
        make_dataframe(spark, DOCS[::-1], partitions=5), weights_df
    )
    assert preserves_columns(mixed_df)
    assert_same_rows(
        mixed_df.select("doc_id"),
        [{"doc_id": row["doc_id"]} for row in rows for _ in range(row["repeats"])],
    )


def test_seed_determines_sampled_documents(spark):
    docs_df = make_dataframe(
        spark, [(doc_id, "word", "en", "only") for doc_id in range(200)]
    )
    weights_df = assign_cyclic_weights(docs_df, [1])
    sample_a, sample_b = (
        set(mix_documents(docs_df, weights_df, MixConfig(0.5, seed=seed)).collect())
        for seed in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == 100
    assert 25 < len(sample_a & sample_b) < 75


def test_unreachable_budget_caps_all_sources_and_excludes_unweighted_ones(spark):
    docs_df = make_dataframe(
        spark,
        [
            (1, "a b", "en", "small"),
            (2, "a b c d", "en", "large"),
            (3, "a b c", "en", "unlisted"),
        ],
    )
    weights_df = create_summary_df(
        spark,
        [("small", 9.0), ("large", 1.0), ("absent", 5.0)],
        "source string, weight double",
    )
    rows = (
        allocate_repeats(docs_df, weights_df, MixConfig(budget=10, max_epochs=3))
        .select("doc_id", "target", "taken")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(1, 6.0, 6), (2, 12.0, 12), (3, 0.0, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs_df = make_dataframe(spark, rows)
    assert [
        row.taken
        for row in allocate_repeats(
            docs_df, assign_cyclic_weights(docs_df, [1])
        ).collect()
    ] == [0] * len(rows)


def test_sample_corpus_meets_targets(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"])
        for doc in read_table_rows(sample_dir, "documents")
    ]
    assert_meets_targets(collect_rows(source_mixing(spark, sample_dir)), docs)
