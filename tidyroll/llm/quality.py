"""Quality filtering by distribution divergence, using only DataFrame operations.

Prose in a given language has stable distributions of character classes and common words; keyword
lists, all-caps text and symbol-heavy text do not. Each document's two histograms are compared with
its language's by Jensen-Shannon distance. One pass finds the common words, a second computes
per-document metrics, and later steps use only those metrics. The texts are shuffled only in the
first pass, and only if the table of duplicate counts is too large to broadcast.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    ifnull,
    length,
    lit,
    log2,
    nullifzero,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tidyroll.llm.common.columns import (
    select_with_barrier,
    coalesce_empty,
    bind_once,
    split_on_whitespace,
)
from tidyroll.llm.text_measures import array_sum, compute_text_metrics, word_counts
from tidyroll.operators.combine import summarise
from tidyroll.operators.lookups import look_up
from tidyroll.storage import materialise, temporary_scratch

_SHARE_STEPS = 10_000


class Vocabulary(NamedTuple):
    """A language's common words and their relative frequencies. The last `word_shares` entry covers all other words."""

    lang: str | None
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for dropping a document.

    A document fails outright if it has fewer than `min_words` words or more than `max_repeat_percent` of
    them are in repeated n-grams. A histogram is checked only if the text reaches `min_judged_chars` or
    `min_judged_words`. Its threshold is relaxed by `noise_allowance` times the divergence expected from
    sampling noise at that length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.15
    max_word_distance: float = 0.25
    min_judged_chars: int = 100
    min_judged_words: int = 50
    noise_allowance: float = 3.0
    # Characters per independent sample, since characters of one class come in runs (e.g. the digits of a number).
    chars_per_draw: int = 3


def build_vocabularies(
    docs: DataFrame,
    size: int = 20,
    max_length: int = 5,
    min_words: int = 2000,
    max_languages: int = 500,
) -> list[Vocabulary]:
    """Build a vocabulary per `lang` from every `text` in the corpus, treating null as its own language.

    The common words are the `size` most frequent words of up to `max_length` characters, i.e. the
    function words. To bound the result, only the `max_languages` largest languages with at least
    `min_words` words get a vocabulary. Vocabularies are ordered by total word count, descending.
    """
    rank = expr("row_number() OVER (PARTITION BY lang ORDER BY uses DESC, word)")
    with temporary_scratch(docs.sparkSession):
        occurrences = _with_dedup_weight(_with_dedup_key(docs)).select(
            "lang", "weight", explode(split_on_whitespace(col("text"))).alias("word")
        )
        masked_words = occurrences.withColumn(
            "word", when(length("word") <= max_length, col("word"))
        )
        counts = materialise(
            summarise(masked_words, ["lang", "word"], uses="round(sum(weight), 3)"),
            "words",
        )
        totals = summarise(counts, ["lang"], total="round(sum(uses))").where(
            col("total") >= min_words
        )
        top_languages = (
            totals.orderBy(desc("total"), "lang")
            .limit(max_languages)
            .toDF("named", "total")
        )
        top_words = (
            counts.where("word IS NOT NULL")
            .withColumn("rank", rank)
            .where(col("rank") <= size)
        )
        words_by_language = summarise(
            top_words,
            ["lang"],
            common="sort_array(collect_list(struct(rank, word, uses)))",
        )
        rows = words_by_language.join(
            broadcast(top_languages), expr("lang <=> named")
        ).collect()

    vocabularies = []
    for row in sorted(rows, key=lambda row: (-row.total, row.lang or "")):
        shares = [entry.uses / row.total for entry in row.common]
        common_words = [entry.word for entry in row.common]
        vocabularies.append(
            Vocabulary(row.lang, common_words, [*shares, max(1 - sum(shares), 0.0)])
        )
    return vocabularies


def evaluate_quality(
    docs: DataFrame,
    vocabularies: list[Vocabulary],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics over each row's full `text` and apply the thresholds.

    Returns `doc_id`; the counts from `compute_text_metrics`; `base_failed`; `kept`; and `class_distance`
    and `word_distance`, both from 0 to 1. A language's reference share for a character class is the
    median over its documents, which is robust to outliers.

    A row whose `lang` has no vocabulary is assigned to the language with the most common words in its
    text, with ties going to the largest language. If its `lang` is not null, its words are not compared
    with that fallback vocabulary and `word_distance` is null. A distance is also null if the text is too
    short, and null distances are ignored. A null text is treated as empty and fails. Rows with null IDs and
    duplicate rows each get their own result, other columns are ignored, and empty input gives empty output.
    """
    fields = "lang: string, common_words: array<string>, word_shares: array<double>"
    vocabulary_array = array(
        *(struct(*map(lit, vocab)) for vocab in vocabularies)
    ).cast(f"array<struct<{fields}>>")
    vocabulary = get(vocabulary_array, col("language"))
    metrics = compute_text_metrics(_with_dedup_key(docs), "doc_id", "lang", "key")
    metrics = select_with_barrier(
        metrics, "*", language=_vocabulary_index(vocabulary_array)
    )
    with_word_counts = metrics.withColumn(
        "common", word_counts(col("words"), vocabulary.common_words)
    )
    profiles = materialise(with_word_counts.drop("words"), "profiles")

    n_words = col("n_words")
    n_chars = array_sum(col("classes"))
    class_distance = js_distance(_shares(col("classes")), col("class_shares"))
    word_distance = js_distance(_shares(col("common")), vocabulary.word_shares)
    has_reference = col("lang").isNull() | (col("lang") == vocabulary.lang)
    with_distances = select_with_barrier(
        profiles.join(
            broadcast(_median_class_shares(_with_dedup_weight(profiles))),
            "language",
            "left",
        ),
        "*",
        class_distance=when(n_chars >= thresholds.min_judged_chars, class_distance),
        word_distance=when(
            has_reference & (n_words >= thresholds.min_judged_words), word_distance
        ),
    )

    def exceeds_threshold(
        distance_col: str, threshold: float, counts_col: str, sample_size: Column
    ) -> Column:
        sampling_noise = try_divide(
            F.size(counts_col) - 1, 8 * math.log(2) * sample_size
        )
        return ifnull(
            col(distance_col) ** 2
            > threshold**2 + thresholds.noise_allowance * sampling_noise,
            lit(False),
        )

    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_class_outlier = exceeds_threshold(
        "class_distance",
        thresholds.max_class_distance,
        "classes",
        n_chars / thresholds.chars_per_draw,
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", thresholds.max_word_distance, "common", n_words
    )
    return with_distances.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~(base_failed | is_class_outlier | is_word_outlier)).alias("kept"),
        *("class_distance", "word_distance"),
    )


def js_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda total, term: total + term)))


def _with_dedup_key(docs: DataFrame) -> DataFrame:
    """Add a `key` shared by documents with the same language and text."""
    texts = docs.select(
        "doc_id", col("lang").cast("string"), coalesce_empty("text").alias("text")
    )
    return texts.withColumn("key", xxhash64("lang", "text"))


def _with_dedup_weight(keyed_docs: DataFrame) -> DataFrame:
    """Add a `weight` that sums to 1 across all duplicates of a text."""
    duplicate_counts = materialise(
        summarise(keyed_docs, ["key"], copies="count(*)").where("copies > 1"), "copies"
    )
    with_counts = look_up(
        keyed_docs, duplicate_counts, ["key"], ["doc_id"], "left", size="copies"
    )
    return with_counts.selectExpr(
        "* EXCEPT (copies)", "1 / ifnull(copies, 1) AS weight"
    )


def _vocabulary_index(vocabularies: Column) -> Column:
    """Return the index of the vocabulary for the row's `lang`, falling back to the one with the most word overlap."""
    exact_match = nullifzero(array_position(vocabularies.lang, col("lang")))
    overlaps = transform(
        vocabularies, lambda vocab: F.size(array_intersect("words", vocab.common_words))
    )
    closest_match = bind_once(
        overlaps, lambda sizes: array_position(sizes, array_max(sizes))
    )
    return coalesce(exact_match, closest_match).cast("int") - 1


def _median_class_shares(profiles: DataFrame) -> DataFrame:
    """Compute median `class_shares` per language. Shares are binned and counted first, so the exact median needs no sort."""
    rounded = transform(
        _shares(col("classes")), lambda share: (share * _SHARE_STEPS + 0.5).cast("int")
    )
    shares = profiles.where("n_words > 0").select(
        "language", "weight", posexplode(rounded).alias("kind", "share")
    )
    histogram = summarise(
        shares, ["language", "kind", "share"], docs="bigint(round(sum(weight)))"
    )
    medians = summarise(
        histogram, ["language", "kind"], share="ceil(percentile(share, 0.5, docs))"
    )
    medians_by_language = summarise(
        medians,
        ["language"],
        medians="sort_array(collect_list(struct(kind, share))).share",
    )
    return medians_by_language.select(
        "language", _shares(col("medians")).alias("class_shares")
    )


def _shares(counts: Column) -> Column:
    return bind_once(
        array_sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )
