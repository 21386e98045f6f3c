"""Reference DuckDB SQL that the tests use to verify query results.

Each statement lives in the `sql` directory next to its query. A `-- uses: a, b` directive includes
the named statements as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build the self-contained SQL statement for `name`. It expects views named after the input tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for directive in _USES_DIRECTIVE.findall(sql):
        for dependency in directive.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
