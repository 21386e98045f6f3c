"""Test quality metrics against a reference implementation, and verdicts against held-out labels."""

import math
import random
import re
import unicodedata
from collections import Counter

import pytest

from tests.llm.support import make_dataframe, get_executed_plan, generate_text, tokenize
from tests.support.tables import assert_same_rows, collect_rows, read_table_rows
from tidyroll.llm.quality import Vocabulary, build_vocabularies, evaluate_quality
from tidyroll.llm.queries import quality_rules
from tidyroll.llm.text_measures import compute_text_metrics

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id, text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeats = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    values = (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )
    return dict(zip(METRIC_COLUMNS, values))


def distribution_distance(counts, reference_probs):
    probs = [count / sum(counts) for count in counts]
    terms = (
        p * math.log2(2 * p / sum(pair))
        for pair in zip(probs, reference_probs)
        for p in pair
        if p
    )
    return math.sqrt(sum(terms) / 2)


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a b c d ",
        "a b c d ",
        "ab ",
        "a ",
        "b\n",
        "\n",
        "\r\n",
        " \x0b",
        "é😀#",
        "<|>",
        "\xa0",
        "\x1c",
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 50))))
        for doc_id in range(300)
    ]
    long_text = generate_text(rng, 100_000)
    docs += [(300, None), (None, "x " * 9), (None, "x " * 8), docs[5]]
    docs += [(301, f"{long_text}\n{long_text[:5_000]}"), (302, "#" * 500_000)]
    result = evaluate_quality(make_dataframe(spark, docs), []).toArrow()
    assert_same_rows(
        result.select(METRIC_COLUMNS), [expected_metrics(*doc) for doc in docs]
    )
    assert all(
        row["kept"] != row["base_failed"] and row["word_distance"] is None
        for row in collect_rows(result)
    )


def test_distances_match_jensen_shannon_definition(spark):
    vocabulary = Vocabulary("en", ["the", "of"], [0.1, 0.05, 0.85])
    text, baseline_text = (
        "The end of the 2 Étés, (really)! the #1 € 日本 " * 10,
        "Just plain, 1 text. " * 10,
    )

    def classify_char(char):
        category = unicodedata.category(char)
        checks = char == " ", category in ("Ll", "Lo"), category == "Lu", char.isdigit()
        return [*checks, char in ",.()", char == "!", char == "#", True].index(True)

    observed, baseline = (
        [[*map(classify_char, sample)].count(i) / len(sample) for i in range(8)]
        for sample in (text, baseline_text)
    )
    docs_df = make_dataframe(
        spark, [(1, text, "en"), (2, baseline_text, "en"), (3, baseline_text * 2, "en")]
    )
    row = min(evaluate_quality(docs_df, [vocabulary]).collect())
    assert row.class_distance == pytest.approx(
        distribution_distance(observed, baseline)
    )
    assert row.word_distance == pytest.approx(
        distribution_distance(
            [20, 10, len(tokenize(text)) - 30], vocabulary.word_shares
        )
    )


def test_keeps_only_clean_text_when_corpus_has_many_corrupted_duplicates(
    spark, many_tasks
):
    rng = random.Random(1)
    clean = [
        (generate_text(rng, rng.randint(20, 400), lang), lang)
        for lang in ["en", "fr"] * 40
    ]
    clean += [
        (generate_text(rng, 200, "fr"), None),
        (generate_text(rng, 200, "en"), "rare"),
    ]
    # The corrupted texts are synthetic.
    corrupted = [
        (generate_text(rng, 200).replace(" ", filler), "en")
        for filler in (" | ", "### ", " 123 ")
    ]
    corrupted += [
        (generate_text(rng, 200).upper(), "en"),
        (generate_text(rng, 300, "de"), "fr"),
        (None, "en"),
        ("too short", None),
    ]
    corrupted += [(generate_text(rng, 500, "es").replace(" ", "!!! "), "en")] * 100
    docs_df = make_dataframe(
        spark, [(i, *doc) for i, doc in enumerate(clean + corrupted)]
    )
    vocabularies = build_vocabularies(docs_df)
    assert sorted(vocabulary.lang for vocabulary in vocabularies) == ["en", "fr"]
    assert {
        row.doc_id
        for row in evaluate_quality(docs_df, vocabularies).collect()
        if row.kept
    } == set(range(len(clean)))


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_vocabulary_counts_duplicate_texts_once_at_scale(
    spark, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    texts = [f"the number{i}" for i in range(12_000)] * 2 + [
        f"of number{i}" for i in range(12_000)
    ]
    docs_df = make_dataframe(spark, [(i, text, "en") for i, text in enumerate(texts)])
    assert build_vocabularies(docs_df) == [
        Vocabulary("en", ["of", "the"], [0.25, 0.25, 0.5])
    ]


def test_unlabelled_corpus_is_used_as_its_own_baseline(spark):
    rng = random.Random(2)
    docs_df = make_dataframe(
        spark,
        [
            (0, generate_text(rng, 200).upper()),
            *((i, generate_text(rng, 200)) for i in range(1, 20)),
        ],
    )
    assert [
        row.doc_id
        for row in evaluate_quality(docs_df, build_vocabularies(docs_df)).collect()
        if not row.kept
    ] == [0]


def test_rare_language_is_not_scored_against_another_vocabulary(spark):
    rng = random.Random(3)
    rare_text = generate_text(rng, 300, "de")
    docs_df = make_dataframe(
        spark,
        [
            (0, rare_text, "de"),
            (1, rare_text, None),
            *((i, generate_text(rng, 200, "fr"), "fr") for i in range(2, 20)),
        ],
    )
    labelled, unlabelled, *_ = sorted(
        evaluate_quality(docs_df, build_vocabularies(docs_df)).collect()
    )
    assert labelled.kept and labelled.word_distance is None
    assert unlabelled.word_distance is not None


def test_empty_input_returns_no_rows(spark):
    docs_df = make_dataframe(spark, [])
    assert evaluate_quality(docs_df, build_vocabularies(docs_df)).collect() == []


def test_sample_corpus_verdicts_match_labels(spark, sample_dir):
    result = quality_rules(spark, sample_dir).toArrow()
    expected = [
        expected_metrics(doc["doc_id"], doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(result.select(METRIC_COLUMNS), expected)
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_rows(result)
        if not row["base_failed"]
    }
    for quality in (0, 1):
        labelled_ids = [
            label["doc_id"]
            for label in read_table_rows(sample_dir, "labels")
            if label["quality"] == quality
        ]
        verdicts = [
            kept_by_id[doc_id] for doc_id in labelled_ids if doc_id in kept_by_id
        ]
        assert verdicts.count(bool(quality)) >= 0.95 * len(verdicts) > 0


def test_metrics_plan_tokenizes_once_without_shuffles_or_python_udfs(spark, sample_dir):
    plan = get_executed_plan(
        compute_text_metrics(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        ).where("n_repeat_words > 0")
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("split(regexp_replace") == 1
