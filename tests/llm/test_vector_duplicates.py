"""Embedding near duplicates against all pairs."""

import numpy as np
import pytest

from tests.llm.support import EMBEDDINGS, connected_components, make_dataframe
from tests.support.tables import assert_same_rows, read_table_rows
from tidyroll.llm.dedup import vectors as vector_duplicates
from tidyroll.llm.dedup.product_code import design_filters, normalise_rows
from tidyroll.llm.dedup.vectors import VectorSimilarity, find_near_duplicate_vectors
from tidyroll.llm.queries import embedding_near_duplicates


def random_vectors_at_cosine(rng, units, cosine):
    """For each unit vector, a random one at exactly this cosine."""
    aside = rng.standard_normal(units.shape)
    aside = normalise_rows(aside - units * np.sum(units * aside, axis=1, keepdims=True))
    return cosine * units + np.sqrt(1 - cosine**2) * aside


def brute_force_components(rows):
    units = normalise_rows(np.array([vector for _, vector in rows]))
    linked = (units @ units.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    expected = []
    for (vec_id, _), links, group in zip(
        rows, linked.sum(axis=1), connected_components(len(rows), np.argwhere(linked))
    ):
        lowest = min(
            (rows[at][0] for at in group if rows[at][0] is not None), default=None
        )
        kept = vec_id is not None and vec_id == lowest
        expected.append(
            {"vec_id": vec_id, "n_links": links, "component_id": lowest, "kept": kept}
        )
    return expected


def expected_singleton_row(vec_id):
    return {
        "vec_id": vec_id,
        "n_links": 0,
        "component_id": vec_id,
        "kept": vec_id is not None,
    }


@pytest.mark.parametrize("filters", [1, 1_200_000], ids=["two parts", "three parts"])
def test_list_decoding_finds_exactly_the_filters_that_a_vector_passes(filters):
    code = design_filters(24, filters, 0.9, 0.9, seed=0)
    units = (
        np.round(
            normalise_rows(np.random.default_rng(0).standard_normal((6, 24))) * 2**16
        )
        / 2**16
    )
    rows, numbers = code.decode(units)
    for at, unit in enumerate(units):
        heights = sum(np.ix_(*(part @ unit for part in code.parts)))
        assert (
            sorted(numbers[rows == at])
            == np.flatnonzero(heights >= code.height).tolist()
        )
    assert len(rows) > 0


@pytest.mark.parametrize(
    ("dimensions", "filters"), [(2, 1), (64, 1), (64, 10**7), (384, 10**4)]
)
def test_pairs_at_the_threshold_share_a_filter_at_any_size(dimensions, filters):
    rng = np.random.default_rng(1)
    code = design_filters(dimensions, filters, 0.9, 0.995, seed=0)
    # All-positive vectors are far from the uniform ones on which the height is chosen.
    ones = normalise_rows(np.abs(rng.standard_normal((500, dimensions))))
    shared = set(zip(*code.decode(ones))) & set(
        zip(*code.decode(random_vectors_at_cosine(rng, ones, 0.9)))
    )
    assert len({row for row, _ in shared}) >= 0.97 * len(ones)


def test_hot_groups_chains_and_odd_rows_equal_all_pairs(spark, many_tasks):
    rng = np.random.default_rng(2)
    spread_out = normalise_rows(rng.standard_normal((200, 32)))
    chain = [
        np.cos(step) * np.eye(32)[0] + np.sin(step) * np.eye(32)[1]
        for step in np.arange(8) * 0.25
    ]
    vectors = [
        *spread_out,
        *random_vectors_at_cosine(rng, spread_out[:30], 0.97),
        *random_vectors_at_cosine(rng, spread_out[30:60], 0.899),
        *chain,
    ]
    vectors += [
        *random_vectors_at_cosine(rng, spread_out[[70] * 150], 0.99),
        *spread_out[[71] * 90],
    ]
    vectors += [
        *random_vectors_at_cosine(rng, spread_out[[70] * 2], 0.97),
        *random_vectors_at_cosine(rng, spread_out[[70] * 10], 0.85),
    ]
    vectors += [1e200 * spread_out[72], 1e-200 * spread_out[72]]
    rows = [(1_000 - at, vector.tolist()) for at, vector in enumerate(vectors)]
    rows += [rows[80], (None, rows[81][1])]
    nan = [float("nan")] * 32
    infinite = [float("-inf"), *[1.0] * 31]
    zero = [0.0] * 32
    broken = list(
        enumerate(
            [
                None,
                None,
                [],
                zero,
                zero,
                nan,
                nan,
                infinite,
                infinite,
                *[[None, *rows[0][1][1:]]] * 2,
            ]
        )
    )
    broken += [(None, None), (20, rows[0][1][:31])]
    short = [(30, [1.0, 0.0]), (31, [2.0, 0.1]), (32, [-1.0, 0.0])]
    single = [(40, [3.0]), (41, [0.5]), (42, [-1.0])]

    embeddings = make_dataframe(spark, rows + broken + short + single, EMBEDDINGS)
    expected = (
        brute_force_components(rows)
        + [expected_singleton_row(vec_id) for vec_id, _ in broken]
        + brute_force_components(short)
        + brute_force_components(single)
    )
    assert_same_rows(
        find_near_duplicate_vectors(embeddings, VectorSimilarity(block_rows=16)),
        expected,
    )


def test_a_tight_group_of_a_third_of_the_rows_is_counted_without_comparing_its_pairs(
    spark, monkeypatch
):
    tiled = []
    in_tiles = vector_duplicates.tiles_across_labels

    def noting(mixed, *rest):
        tiles = in_tiles(mixed, *rest)
        tiled.append(tiles.count() / mixed.count())
        return tiles

    monkeypatch.setattr(vector_duplicates, "tiles_across_labels", noting)
    rng = np.random.default_rng(4)
    apart = normalise_rows(rng.standard_normal((6_000, 64)))
    rows = [
        (at, vector.tolist())
        for at, vector in enumerate(
            [*apart, *random_vectors_at_cosine(rng, apart[[0] * 3_000], 0.98)]
        )
    ]
    found = find_near_duplicate_vectors(
        make_dataframe(spark, rows, EMBEDDINGS), VectorSimilarity(block_rows=128)
    )
    assert dict(found.groupBy("n_links").count().collect()) == {3_000: 3_001, 0: 5_999}
    assert found.where("kept").count() == 6_000 and tiled[0] < 2


def test_recall_just_above_the_threshold(spark):
    rng = np.random.default_rng(3)
    ones = normalise_rows(rng.standard_normal((600, 64)))
    rows = [
        (at, vector.tolist())
        for at, vector in enumerate(
            [*ones, *random_vectors_at_cosine(rng, ones, 0.9001)]
        )
    ]
    links = [
        row.n_links
        for row in find_near_duplicate_vectors(
            make_dataframe(spark, rows, EMBEDDINGS)
        ).collect()
    ]
    assert max(links) == 1 and np.mean(links) >= 0.98


def test_no_rows_give_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_dataframe(spark, [], EMBEDDINGS)).collect()
        == []
    )


def test_the_sample_vectors_equal_all_pairs(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    assert_same_rows(
        embedding_near_duplicates(spark, sample_dir), brute_force_components(rows)
    )
