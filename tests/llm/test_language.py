"""Test language identification, including accuracy on held-out data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCUMENTS,
    write_table_to_folder,
    make_dataframe,
    preserves_columns,
    generate_text,
)
from tests.support.tables import assert_same_rows, collect_rows, read_table_rows
from tidyroll.llm.language import (
    generate_codewords,
    fit_language_model,
    drop_ambiguous_language,
    predict_language,
)
from tidyroll.llm.queries import language_identification

LANGUAGES = ["de", "en", "es", "fr"]
_rng = random.Random(0)
LABELLED_DOCS = [
    (doc_id, generate_text(_rng, 40, lang), lang)
    for doc_id, lang in enumerate(["en"] * 300 + LANGUAGES * 30)
]
LABELLED_DOCS += [
    (None, None, "xx"),
    (900, "12 !", "yy"),
    (901, "unlabelled", None),
    *[LABELLED_DOCS[0]] * 200,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_dataframe(spark, LABELLED_DOCS), sample_size=100)


def collect_predictions(spark, model, texts):
    predictions_df = make_dataframe(spark, list(enumerate(texts))).select(
        "doc_id", predict_language(col("text"), model)
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_small_sample_covers_all_languages_and_is_independent_of_partitioning(
    spark, model
):
    assert model.languages == LANGUAGES
    refitted_model = fit_language_model(
        make_dataframe(spark, LABELLED_DOCS[::-1], partitions=7), sample_size=100
    )
    assert np.array_equal(model.weights, refitted_model.weights)


def test_classifies_short_and_uppercase_texts_despite_one_corrupted_classifier(
    spark, model
):
    rng = random.Random(1)
    expected = LANGUAGES * 20
    texts = [
        rng.choice([str.upper, str.lower])(generate_text(rng, 6, lang))
        for lang in expected
    ]
    corrupted_weights = model.weights.copy()
    corrupted_weights[:, 0] *= -1
    for variant in (model, model._replace(weights=corrupted_weights)):
        assert [
            prediction.lang_pred
            for prediction in collect_predictions(spark, variant, texts)
        ] == expected


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(2)
    [prediction] = collect_predictions(
        spark,
        model,
        [generate_text(rng, 5_000, "en") + " " + generate_text(rng, 150_000, "de")],
    )
    assert prediction.lang_pred == "de" and not prediction.ambiguous


def test_texts_without_letters_are_undetermined_and_unknown_scripts_ambiguous(
    spark, model
):
    *no_letters, unknown_script = collect_predictions(
        spark, model, [None, "", " \n", "12 34 ?! € 😀", "ж"]
    )
    assert set(map(tuple, no_letters)) == {("und", 0.0, True)}
    assert unknown_script.lang_pred in LANGUAGES and unknown_script.ambiguous


def test_filter_preserves_unambiguous_rows(spark, model):
    text = generate_text(random.Random(3), 20, "fr")
    filtered_df = drop_ambiguous_language(
        make_dataframe(
            spark, [(1, text), (1, text), (None, text), (2, None), (3, "...")]
        ),
        model,
    )
    assert preserves_columns(filtered_df)
    assert_same_rows(
        filtered_df.select("doc_id"), [{"doc_id": 1}, {"doc_id": 1}, {"doc_id": None}]
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([(1, "one", "en")], ("en", 1.0, False))],
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    trivial_model = fit_language_model(make_dataframe(spark, rows))
    assert tuple(collect_predictions(spark, trivial_model, ["any text"])[0]) == expected
    assert collect_predictions(spark, trivial_model, []) == []


@pytest.mark.parametrize("languages", [2, 3, 7, 8, 60])
def test_codewords_meet_minimum_hamming_distance(languages):
    codewords = generate_codewords(languages, np.random.default_rng(0))
    distances = (codewords[:, None] != codewords[None]).mean(axis=2)
    assert distances[np.triu_indices(languages, 1)].min() >= 0.25


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    rows = [
        (doc_id, text, lang if zlib.crc32(str(doc_id).encode()) % 5 else "held")
        for doc_id, text, lang in LABELLED_DOCS[280:420]
    ]
    predictions = language_identification(
        spark, write_table_to_folder(tmp_path, "documents", rows, DOCUMENTS)
    ).collect()
    assert {row.lang_pred for row in predictions} == set(LANGUAGES)
    assert {row.doc_id for row in predictions if row.held_out} == {
        doc_id for doc_id, _, lang in rows if lang == "held"
    }


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_rows(language_identification(spark, sample_dir))
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.97
    )
