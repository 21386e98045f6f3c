"""Helpers for column names from uploaded files, which may contain any character."""

from collections.abc import Iterable

from pyspark.sql import Column

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote `name` with backticks so that a dot in it is not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def join_identifiers(names: Iterable[str]) -> str:
    """Return the names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote_identifier, names))


def build_string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema with a string column for each name."""
    return ", ".join(f"{quote_identifier(name)} string" for name in names)


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make names unique by adding numeric suffixes, comparing case-insensitively as Spark does."""
    seen = {name.lower() for name in taken}
    result = []
    for name in names:
        candidate = base_name = name or "unnamed"
        suffix = 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{base_name} ({suffix})"
        seen.add(candidate.lower())
        result.append(candidate)
    return result


def temp_column_name(base_name: str, taken: Iterable[str]) -> str:
    """Return a temporary column name that no name in `taken` equals or starts with, ignoring case."""
    taken = [name.lower() for name in taken]
    name = f"_{base_name}"
    while any(existing.startswith(name.lower()) for existing in taken):
        name = f"_{name}"
    return name
