"""Repair suggestions for phone numbers that fail standardisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
)

from tidyroll.datasets import ROW_NO
from tidyroll.functions.phones import standardise_phone
from tidyroll.operators.standardise import drop_missing
from tidyroll.storage import materialise

# Map full-width digits and the letter O to ASCII digits.
_HOMOGLYPHS = "０１２３４５６７８９Oo"
_DIGITS = "012345678900"


def suggest_phone_repairs(responses: DataFrame) -> DataFrame:
    """Return the first `repair` that gives a valid `suggestion` for each clean response with an invalid phone.

    A suggestion is `confirmed` if the same fellow submitted that number in a valid format in another
    week. Only confirmed suggestions are safe to apply without review.
    """
    phones = drop_missing(responses, "phone_number").select(
        ROW_NO, "fellow_id", "phone_number", "phone_std"
    )
    phones = materialise(phones, "phones")
    candidates = (
        struct(
            lit(name).alias("repair"),
            standardise_phone(repaired_phone).alias("suggestion"),
        )
        for name, repaired_phone in _repair_candidates("phone_number").items()
    )
    valid_candidates = F.filter(
        array(*candidates), lambda candidate: candidate["suggestion"].isNotNull()
    )
    suggestions = (
        phones.where("phone_std IS NULL")
        .withColumn("best", get(valid_candidates, 0))
        .select("*", "best.*")
    )
    known_phones = phones.selectExpr(
        "fellow_id", "phone_std AS suggestion", "true AS known"
    ).distinct()
    return suggestions.join(
        known_phones, ["fellow_id", "suggestion"], "left"
    ).selectExpr(
        ROW_NO,
        "fellow_id",
        "phone_number",
        "repair",
        "suggestion",
        "known IS TRUE AS confirmed",
    )


def _repair_candidates(phone_col: str) -> dict[str, Column]:
    """Return the repair expressions by name, ordered from most to least conservative."""
    return {
        "decimal_suffix": regexp_replace(phone_col, r"\.0\z", ""),
        "bracketed_zero": regexp_replace(phone_col, r"\(0\)", ""),
        "first_of_several": regexp_extract(phone_col, r"\A[^,;]*", 0),
        "lookalike_digits": translate(phone_col, _HOMOGLYPHS, _DIGITS),
        "digits_only": regexp_replace(phone_col, "[^0-9]+", ""),
    }
