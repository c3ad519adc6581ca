"""Reference DuckDB SQL that defines the expected output of jobs. Used for documentation and tests, never by jobs."""

import re
from pathlib import Path

PACKAGE = Path(__file__).parent


def expand(sql: str) -> str:
    """Replace each ``{{name}}`` with the named definition; ``{{name argument}}`` also substitutes its ``$argument``."""

    def render_subquery(match: re.Match) -> str:
        return f"(\n{load_sql_definition(match[1]).replace('$argument', match[2])}\n)"

    return re.sub(r"\{\{(\w+) ?(.*?)\}\}", render_subquery, sql)


def list_sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in PACKAGE.glob("**/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load a fully expanded SQL statement. It expects each landed table to be registered as a view of the same name."""
    return expand(list_sql_files()[name].read_text(encoding="utf-8").strip())
