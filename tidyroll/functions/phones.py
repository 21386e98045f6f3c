"""Standardisation of phone numbers to a single international format."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, regexp_extract_all, regexp_replace

from tidyroll.functions.names import ColumnOrName
from tidyroll.functions.text import WHITE_SPACE_CLASS

# Calling code and national number length for the programme's country.
COUNTRY_CODE = "234"
NATIONAL_DIGITS = 10


def standardise_phone(
    phone: ColumnOrName,
    country_code: str = COUNTRY_CODE,
    national_digits: int = NATIONAL_DIGITS,
) -> Column:
    """Return the country code followed by the national number, or null if the phone number is invalid.

    Whitespace, hyphens, parentheses and dots are ignored. The optional prefixes are `+`, then `00`,
    then a trunk zero or the country code. A matched prefix is never reinterpreted as part of the
    national number, so `2341234567` is three digits short.
    """
    stripped = regexp_replace(phone, f"[-().{WHITE_SPACE_CLASS}]+", "")
    pattern = rf"\A\+?+(?:00)?+(?:0|{country_code})?+([0-9]{{{national_digits}}})\z"
    # Taking the first of all matches yields null on no match without evaluating the regex twice.
    return concat(
        lit(country_code), get(regexp_extract_all(stripped, lit(pattern), 1), 0)
    )
