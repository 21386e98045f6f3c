"""Field-level agreement between pairs of fellows. All comparisons are symmetric.

Placeholder values are not filtered out. Instead, agreements are weighted by the rarity of the shared
value, so a default birth date or a shared office phone carries little weight at any roster size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidyroll.datasets import ROW_NO
from tidyroll.functions.text import normalise_key, normalise_name, tokenize_name
from tidyroll.operators.combine import summarise
from tidyroll.operators.groups import with_duplicate_group
from tidyroll.operators.lookups import look_up
from tidyroll.operators.standardise import with_column_once
from tidyroll.plans.identities import unpivot_contacts
from tidyroll.storage import materialise

# Agreement level for a field that is null on either side. Level 1 means the values disagree.
MISSING = 0

_SHARED_NAME_TOKEN = (
    "exists(a.pieces, piece -> length(piece) > 1 AND array_contains(b.pieces, piece))"
)
_ABBREVIATED = "a.initials = b.initials AND exists(concat(a.pieces, b.pieces), piece -> length(piece) = 1)"
_TYPO = (
    "levenshtein(a.name, b.name, 2) >= 0"
    " OR levenshtein(array_join(a.pieces, ' '), array_join(b.pieces, ' '), 2) >= 0"
)
_SAME_AGE = "abs(year(try_cast(a.birth_date AS date)) - year(try_cast(b.birth_date AS date))) <= 1"
_DATE_TYPO = (
    "levenshtein(a.birth_date, b.birth_date, 1) >= 0"
    " OR sort_array(split(a.birth_date, '-')) = sort_array(split(b.birth_date, '-'))"
)

# Per-field SQL conditions on profiles `a` and `b` for levels 2 and up, ordered from weakest to strongest.
AGREEMENTS = {
    "name": (
        _SHARED_NAME_TOKEN,
        f"{_SHARED_NAME_TOKEN} AND {_ABBREVIATED}",
        _TYPO,
        "a.name = b.name",
    ),
    "birth_date": (_SAME_AGE, _DATE_TYPO, "a.birth_date = b.birth_date"),
    "town": ("a.town = b.town",),
    "emails": ("arrays_overlap(a.emails.value, b.emails.value)",),
    "phones": ("arrays_overlap(a.phones.value, b.phones.value)",),
}
LEVEL_COUNTS = {field: len(conditions) + 2 for field, conditions in AGREEMENTS.items()}

# For fields whose top level is weighted by rarity, SQL for the highest rarity among the values `a` and `b` share.
RARITIES = {
    "birth_date": "if(a.birth_date = b.birth_date, a.birth_date_rarity, NULL)",
    "emails": "array_max(array_intersect(a.emails, b.emails).rarity)",
    "phones": "array_max(array_intersect(a.phones, b.phones).rarity)",
}

# Lowest level at which two names may be variants of the same name.
MIN_SAME_NAME_LEVEL = 3


def build_profiles(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a normalised comparison profile for each fellow.

    A value has rarity n if about one in 2 ** n of the other fellows shares it.
    """
    fellows = roster.withColumns(
        {
            "name": normalise_name("full_name"),
            "pieces": tokenize_name("full_name"),
            "town": normalise_key("town"),
        }
    ).selectExpr(
        ROW_NO,
        "fellow_id",
        "name",
        "pieces",
        "array_join(sort_array(transform(pieces, piece -> left(piece, 1))), '') AS initials",
        "nullif(birth_date, '') AS birth_date",
        "town",
    )
    fellows = materialise(fellows, "fellows")
    rarity_sql = f"int(round(log2(greatest(({fellows.count()} - 1) / greatest(group_size - 1, 1), 1))))"
    with_rarity = with_duplicate_group(fellows, ["birth_date"]).selectExpr(
        *fellows.columns, f"{rarity_sql} AS birth_date_rarity"
    )
    return materialise(
        with_rarity.join(_contacts(responses, rarity_sql), "fellow_id", "left"),
        "profiles",
    )


def with_profiles(pairs: DataFrame, profiles: DataFrame, key: str) -> DataFrame:
    """Join profiles to each pair on `left_<key>` and `right_<key>`, as struct columns `a` and `b`."""
    pair_columns = pairs.columns
    for side, alias in (("left", "a"), ("right", "b")):
        lookup = profiles.selectExpr(
            f"{key} AS {side}_{key}", f"struct(*) AS {alias}"
        ).where(f"{side}_{key} IS NOT NULL")
        pairs = look_up(pairs, lookup, [f"{side}_{key}"], pair_columns)
    return pairs


def compare_profiles(pairs: DataFrame) -> DataFrame:
    """Replace profiles `a` and `b` with arrays of per-field agreement `levels` and `rarities`."""
    levels_sql = ", ".join(map(_level, AGREEMENTS))
    rarities_sql = ", ".join(f"ifnull({rarity}, 0)" for rarity in RARITIES.values())
    return pairs.selectExpr(
        "* EXCEPT (a, b)",
        f"array({levels_sql}) AS levels",
        f"array({rarities_sql}) AS rarities",
    )


def _level(field: str) -> str:
    cases = [
        f"WHEN {condition} THEN {level}"
        for level, condition in enumerate(AGREEMENTS[field], start=2)
    ]
    return f"CASE WHEN a.{field} IS NULL OR b.{field} IS NULL THEN {MISSING} {' '.join(reversed(cases))} ELSE 1 END"


def _contacts(responses: DataFrame, rarity_sql: str) -> DataFrame:
    """Collect `emails` and `phones` per fellow id, or null if there are none. Each has at most one entry per week."""
    normalised = with_column_once(
        unpivot_contacts(responses).distinct(), "value", normalise_key("value")
    )
    contacts = materialise(normalised.where("value IS NOT NULL").distinct(), "holdings")
    grouped = with_duplicate_group(contacts, ["kind", "value"], order="fellow_id")
    contact_lists = summarise(
        grouped.selectExpr("*", f"struct(value, {rarity_sql} AS rarity) AS contact"),
        ["fellow_id"],
        emails="sort_array(collect_list(contact) FILTER (WHERE kind = 'email'))",
        phones="sort_array(collect_list(contact) FILTER (WHERE kind = 'phone'))",
        shared_contacts="collect_list(kind || ':' || value) FILTER (WHERE group_size > 1)",
    )
    return contact_lists.withColumns(
        {
            name: expr(f"if(size({name}) > 0, {name}, NULL)")
            for name in ("emails", "phones")
        }
    )
