"""Per-row word, character, line and repetition metrics, computed in the JVM.

Spark generates code only for expressions without lambda functions, so the projections alternate
between those that need lambdas and those that do not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    char,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidyroll.llm.common.columns import (
    WHITE_SPACE,
    select_with_barrier,
    bind_once,
    split_on_whitespace,
)

# Lowercase and caseless letters, marks and whitespace make up most prose, so they are stripped
# first. Java matches an explicit list of Latin characters many times faster than a Unicode category.
_PLAIN_LATIN = (
    "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ" + WHITE_SPACE
)
_PLAIN = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# The remaining character classes: markup symbols, emphasis, plain punctuation, uppercase letters and digits.
_CHAR_CLASSES = (
    "#*$%&|<>",
    "!?¡¿",
    r""".,;:'"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}、。""",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
)
_REPEAT_WINDOW = 8
_POSITION_MASK = (1 << 31) - 1


def compute_text_metrics(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols`, the `words` of a non-null `text`, and the following metrics.

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: the number of characters from `#*$%&|<>`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words in 8-grams that occur more than once, compared by 64-bit hash;
    - `classes`: character counts for whitespace, plain letters, symbols, emphasis, punctuation,
      uppercase letters, digits, and everything else.
    """
    text, words = col("text"), col("words")
    tokenized = select_with_barrier(
        texts,
        *passthrough_cols,
        words=split_on_whitespace(text),
        lines=split(text, "\n"),
        n_chars=length(text),
        rest=_remove_chars(text, _PLAIN_LATIN),
    )
    hashed = select_with_barrier(
        tokenized,
        *(*passthrough_cols, "words", "n_chars"),
        lines=F.filter("lines", lambda line: line.rlike(f"[^{WHITE_SPACE}]")),
        windows=_window_hashes(words, _REPEAT_WINDOW),
        left=_lengths_after_removal(col("rest"), [*_CHAR_CLASSES, _PLAIN]),
    )
    with_counts = select_with_barrier(
        hashed,
        *(*passthrough_cols, "words", "n_chars", "windows", "left"),
        word_chars=length(array_join(words, "")),
        n_dup_lines=size("lines") - size(array_distinct("lines")),
        has_repeats=size(array_distinct("windows")) < size("windows"),
    )
    remaining_lengths = col("left")
    word_chars = col("word_chars")
    class_counts = [
        remaining_lengths[i] - remaining_lengths[i + 1]
        for i in range(len(_CHAR_CLASSES))
    ]
    other_count = remaining_lengths[len(_CHAR_CLASSES) + 1]
    return with_counts.select(
        *passthrough_cols,
        "words",
        size(words).cast("bigint").alias("n_words"),
        word_chars.cast("bigint"),
        class_counts[0].cast("bigint").alias("n_symbols"),
        col("n_dup_lines").cast("bigint"),
        when(col("has_repeats"), _count_repeated_words(col("windows")))
        .otherwise(0)
        .alias("n_repeat_words"),
        array(
            col("n_chars") - word_chars,
            word_chars - sum(class_counts, other_count),
            *class_counts,
            other_count,
        ).alias("classes"),
    )


def word_counts(words: Column, common_words: Column) -> Column:
    """Return the count in `words` of each of up to 255 `common_words`, followed by the count of all other words.

    Each common word is first encoded as a single character, so counting only has to scan a short string.
    """

    def encode_and_count(vocabulary: Column) -> Column:
        positions = array_remove(
            transform(words, lambda word: array_position(vocabulary, word)),
            lit(0).cast("bigint"),
        )
        return bind_once(
            array_join(transform(positions, char), ""),
            lambda encoded: count_encoded(vocabulary, encoded),
        )

    def count_encoded(vocabulary: Column, encoded: Column) -> Column:
        counts = transform(
            vocabulary,
            lambda _, i: length(encoded) - length(replace(encoded, char(i + 1))),
        )
        return array_append(counts, size(words) - length(encoded))

    return bind_once(common_words, encode_and_count)


def array_sum(counts: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)


def _remove_chars(text: Column, char_class: str) -> Column:
    return regexp_replace(text, f"[{char_class}]+", "")


def _lengths_after_removal(text: Column, char_classes: list[str]) -> Column:
    """Return the length of `text`, followed by its remaining length after removing each character class in turn."""
    if not char_classes:
        return array(length(text))
    remaining_lengths = bind_once(
        _remove_chars(text, char_classes[0]),
        lambda remainder: _lengths_after_removal(remainder, char_classes[1:]),
    )
    return concat(array(length(text)), remaining_lengths)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash every n-gram of `width` words by combining the hashes of its halves. `width` must be a power of two."""
    if width == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        count = greatest(size(half_hashes) - width // 2, lit(0))
        left_hashes = F.slice(half_hashes, 1, count)
        right_hashes = F.slice(half_hashes, 1 + width // 2, count)
        return zip_with(
            left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
        )

    return bind_once(_window_hashes(words, width // 2), combine_halves)


def _count_repeated_words(ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting primitives is fast, so n-grams are first sorted as integers that pack a hash prefix in the high
    bits and the position in the low bits. Only those with a duplicate prefix are re-sorted by full hash.
    """

    def find_duplicates(sorted_items: Column, key) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(get(sorted_items, i - 1)) == key(item)) | (
                key(get(sorted_items, i + 1)) == key(item)
            )

        return F.filter(sorted_items, is_duplicate)

    def resolve_full_hash(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(ngram_hashes[start].alias("hash"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        width = lit(_REPEAT_WINDOW)
        return array_sum(
            transform(starts, lambda start, i: least(get(starts, i + 1) - start, width))
        )

    sorted_by_prefix = sort_array(
        transform(
            ngram_hashes,
            lambda ngram_hash, i: ngram_hash.bitwiseAND(~_POSITION_MASK) + i,
        )
    )
    candidates = bind_once(
        sorted_by_prefix,
        lambda items: find_duplicates(
            items, lambda packed: packed.bitwiseAND(~_POSITION_MASK)
        ),
    )
    duplicates = bind_once(
        sort_array(transform(candidates, resolve_full_hash)),
        lambda items: find_duplicates(items, lambda ngram: ngram.hash),
    )
    return bind_once(sort_array(duplicates.start), count_covered_words)
