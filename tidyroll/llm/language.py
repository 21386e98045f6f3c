"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit is predicted by a logistic classifier over hashed n-grams
(Dietterich and Bakiri, 1995). Loss-weighted decoding selects the codeword with the lowest loss,
weighting each bit by its accuracy on that language (Escalera, Pujol and Radeva, 2010).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from tidyroll.llm.common.arrays import parent_indices
from tidyroll.llm.common.batches import split_batches
from tidyroll.llm.common.columns import (
    select_with_barrier,
    coalesce_empty,
    split_on_whitespace,
)
from tidyroll.llm.common.words import utf8_bytes
from tidyroll.operators.lookups import look_up
from tidyroll.storage import materialise, temporary_scratch

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
# One odd hash multiplier per n-gram length, from one to four bytes.
_NGRAM_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32
)
# Non-letter ASCII bytes map to 0, the word separator.
_LETTER_BYTES = np.array(
    [byte * (byte > 127 or chr(byte).isalpha()) for byte in range(256)], dtype=np.uint32
)
# Training data is augmented with excerpts of these word counts, so short texts are classified as well as long ones.
_EXCERPT_WORDS = (3, 15)
# Random guessing has a log loss of 0.69 per bit. A text whose best per-bit loss exceeds this limit matches no codeword.
_MAX_BIT_LOSS = 0.3
_EPOCHS = 4
_STEP_ROWS = 64
_LEARNING_RATE = 0.3
_MIN_STEPS = 200
_MAX_EXHAUSTIVE_LANGUAGES = 7
_RANDOM_CODE_TRIES = 200


class LanguageModel(NamedTuple):
    """A trained language classifier.

    `codewords` (+1 or -1) and `bit_weights` have one row per language; `weights` has one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    sample_size: int = 4000,
    feature_bits: int = 13,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `sample_size` distinct texts, balanced across languages.

    N-grams are hashed to 2 ** `feature_bits` features; increase both parameters for dozens of languages.
    Rows with no label or no letters are skipped. The model does not depend on partitioning.
    """
    excerpt_start = (pmod("draw", F.size("words")) + 1).cast("int")
    text_variants = array(
        "text",
        *(
            array_join(F.slice("words", excerpt_start, count), " ")
            for count in _EXCERPT_WORDS
        )
    )
    schema = "lang string, draw bigint, view int, slots array<int>, values array<float>"
    with temporary_scratch(labelled_docs.sparkSession):
        sample = select_with_barrier(
            _sample_texts(labelled_docs, sample_size, seed),
            "*",
            words=split_on_whitespace(col("text")),
        )
        texts = sample.select(
            "lang", "draw", posexplode(text_variants).alias("view", "text")
        )
        examples = texts.mapInArrow(
            partial(_extract_sparse_features, size=1 << feature_bits), schema
        ).toArrow()
    return _train(examples, 1 << feature_bits, np.random.default_rng(seed))


def predict_language(
    text: Column, model: LanguageModel, min_margin: float = 0.1
) -> Column:
    """Return a struct of `lang_pred`, its probability `score`, and `ambiguous`, using all n-grams regardless of text length.

    A text is ambiguous if the margin between its top two languages is below `min_margin`, or if it is
    far from every codeword. Exact ties are broken by language name. The result is `und`, ambiguous,
    with a score of 0 if the text is null, empty or has no letters, or if the model was trained on no
    labelled rows.
    """

    def predict(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [_predict_languages(chunk["text"], model, min_margin) for chunk in chunks]
        )

    return arrow_udf(predict, _PREDICTION_SCHEMA)(text)


def drop_ambiguous_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Return the rows whose `text` has an unambiguous language, preserving duplicates and all columns."""
    return docs.where(
        ~predict_language(coalesce_empty("text"), model, min_margin).ambiguous
    )


def generate_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Return an exhaustive code for a few languages, or otherwise the best separated of several random codes."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    shape = num_languages, int(np.ceil(10 * np.log2(num_languages)))
    codes = (rng.choice([-1.0, 1.0], shape) for _ in range(_RANDOM_CODE_TRIES))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _sample_texts(labelled_docs: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample at most `size` texts, stratified by language. Only hashes are sorted, and only sampled texts are shuffled."""
    valid_docs = labelled_docs.where(
        col("lang").isNotNull() & coalesce_empty("text").rlike(_LETTER)
    )
    hashed_docs = valid_docs.select(
        col("lang").cast("string"),
        xxhash64(lit(seed), "lang", "text").alias("draw"),
        "text",
    )
    hashes = materialise(hashed_docs.select("lang", "draw").distinct(), "draws")
    with_counts = look_up(
        hashes,
        materialise(hashes.groupBy("lang").count(), "languages"),
        ["lang"],
        ["draw"],
        size="count",
    )
    # A uniform hash multiplied by the language's text count estimates the text's rank within that language.
    sampled = with_counts.orderBy(
        shiftrightunsigned("draw", 1).cast("double") * col("count"), "draw"
    ).limit(size)
    return hashed_docs.join(
        broadcast(sampled.select("draw")), "draw", "semi"
    ).distinct()


def _extract_features(texts: pa.Array, size: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its hashed n-grams."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    letters = _LETTER_BYTES[data]
    row_offsets = parent_indices(offsets) * size
    # Each iteration extends the n-grams back by one byte, but never past the start of the word.
    shift_factors = np.where(letters[:-1] > 0, np.uint32(256), np.uint32(0))
    counts = np.zeros(len(texts) * size, np.float32)
    ngrams = letters.copy()
    for multiplier in _NGRAM_MULTIPLIERS:
        counts += np.bincount(
            row_offsets + (ngrams * multiplier >> np.uint32(33 - size.bit_length())),
            minlength=len(counts),
        )
        ngrams[1:] = ngrams[:-1] * shift_factors + letters[1:]
    counts = counts.reshape(-1, size)
    counts[:, 0] = 0
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(min=1))


def _extract_sparse_features(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        features = _extract_features(batch["text"], size)
        rows, feature_indices = np.nonzero(features)
        to_list_array = partial(
            pa.ListArray.from_arrays, np.searchsorted(rows, np.arange(len(batch) + 1))
        )
        with_indices = batch.drop_columns("text").append_column(
            "slots", to_list_array(feature_indices.astype(np.int32))
        )
        yield with_indices.append_column(
            "values", to_list_array(features[rows, feature_indices])
        )


def _train(examples: pa.Table, size: int, rng: np.random.Generator) -> LanguageModel:
    """Fit all bit classifiers together with AdaGrad, then weight each bit by its accuracy on each language."""
    sort_order = pc.sort_indices(
        examples, [(name, "ascending") for name in ("draw", "lang", "view")]
    ).to_numpy()
    languages, labels = np.unique(
        examples["lang"].to_numpy()[sort_order], return_inverse=True
    )
    codewords = generate_codewords(len(languages), rng).astype(np.float32)
    # The features make up most of the table, so use zero-copy views instead of sorting or copying them in full.
    indices, values = (
        [row for chunk in examples[name].chunks for row in _to_numpy_views(chunk)]
        for name in ("slots", "values")
    )

    def iter_minibatches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        permutation = rng.permutation(len(labels))
        for start in range(0, len(permutation), _STEP_ROWS):
            batch_indices = permutation[start : start + _STEP_ROWS]
            features = np.zeros((len(batch_indices), size), np.float32)
            for row, example_index in zip(features, sort_order[batch_indices].tolist()):
                row[indices[example_index]] = values[example_index]
            yield features, labels[batch_indices]

    weights = np.zeros((size, codewords.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-2)
    for _ in range(max(_EPOCHS, _MIN_STEPS // (len(labels) // _STEP_ROWS + 1))):
        for features, targets in iter_minibatches():
            gradient = features.T @ (
                np.tanh(features @ weights / 2) - codewords[targets]
            )
            squared_gradient_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)

    correct_counts = np.ones_like(codewords)
    for features, targets in iter_minibatches():
        np.add.at(correct_counts, targets, features @ weights * codewords[targets] > 0)
    bit_weights = (
        correct_counts
        * correct_counts.shape[1]
        / correct_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(languages.tolist(), codewords, weights, bit_weights)


def _to_numpy_views(list_array: pa.ListArray) -> list[np.ndarray]:
    return (
        np.split(list_array.values.to_numpy(), list_array.offsets.to_numpy())[1:-1]
        if len(list_array)
        else []
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, min_margin: float
) -> pa.StructArray:
    logits = _extract_features(texts, len(model.weights)) @ model.weights.astype(
        np.float64
    )
    loss_if_set = np.logaddexp(0, -logits)
    loss_if_clear = np.logaddexp(0, logits)
    is_set = model.codewords > 0
    losses = (
        loss_if_set @ (model.bit_weights * is_set).T
        + loss_if_clear @ (model.bit_weights * ~is_set).T
    )
    min_loss = losses.min(axis=1, initial=np.inf)
    likelihoods = np.exp(min_loss[:, None] - losses)
    has_letter = (
        pc.match_substring_regex(texts, _LETTER)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    # Prepend two zero columns as placeholders for `und` and for a missing second-best language.
    probabilities = np.pad(
        likelihoods / likelihoods.sum(axis=1, keepdims=True) * has_letter[:, None],
        ((0, 0), (2, 0)),
    )
    second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
    predictions = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
        probabilities.argmax(axis=1)
    )
    is_ambiguous = (
        ~has_letter
        | (top_score - second_score < min_margin)
        | (min_loss > _MAX_BIT_LOSS * logits.shape[1])
    )
    return pa.StructArray.from_arrays(
        [predictions, top_score.round(9), is_ambiguous],
        ["lang_pred", "score", "ambiguous"],
    )
