"""Reference implementations of the queries in DuckDB SQL over the raw tables, used to validate results.

Each statement is a ``.sql`` file in the ``sql`` directory next to its query. A statement declares its
dependencies in a ``-- uses: first, second`` line and references them as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined."""
    return expand_ctes(list_statement_files()[name].read_text(encoding="utf-8"))


def expand_ctes(sql: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    uses_match = _USES_PATTERN.search(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{load_statement(name)})"
        for name in uses_match.group(1).split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
