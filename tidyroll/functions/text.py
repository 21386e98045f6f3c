"""Normalisation of free text for cleaning and comparison."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from tidyroll.functions.names import ColumnOrName

# Unicode whitespace, including no-break spaces, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set for a regex character class. Java tests listed wide characters one by one, so \p{Z} is faster.
WHITE_SPACE_CLASS = r"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\p{Z}"


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: ColumnOrName) -> Column:
    """Strip the text and capitalise each run of letters: `kelu-DARA 4b` becomes `Kelu-Dara 4B`.

    `initcap` alone treats only spaces as word boundaries, and also changes the case of Roman numerals.
    """
    # Prepending a space puts the letter tokens at odd indices.
    tokens = regexp_extract_all(concat(lit(" "), text), lit(r"\P{L}+|\p{L}+"), 0)
    capitalised = transform(
        tokens, lambda token, i: when(i % 2 == 1, initcap(token)).otherwise(token)
    )
    return strip(array_join(capitalised, ""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_key(text: ColumnOrName) -> Column:
    """Strip the text and lowercase ASCII letters; return null if the result is empty."""
    return nullif(ascii_lower(strip(text)), lit(""))


def shape(text: ColumnOrName) -> Column:
    """Return a value's format mask: ASCII digits become `9`, ASCII letters `a`, and the rest is unchanged."""
    return translate(text, string.digits + string.ascii_letters, "9" * 10 + "a" * 52)


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a person's name into lowercase tokens on spaces, commas and dots."""
    return array_remove(split(lower(name), "[ ,.]"), "")


def normalise_name(name: ColumnOrName) -> Column:
    """Normalise a name to its sorted, space-separated lowercase tokens; return null if there are none."""
    return nullif(array_join(sort_array(tokenize_name(name)), " "), lit(""))
