"""Reference implementations of the analyses in plain DuckDB SQL.

The queries favour clarity over performance, and the tests compare each analysis with its reference
query. They read views named after the input tables. The ``$name`` macro expands to the common table
expressions in ``sql/shared/name.sql``.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"


def expand_macros(statement: str) -> str:
    """Recursively replace each ``$name`` macro in ``statement`` with its shared SQL."""
    return re.sub(
        r"\$(\w+)",
        lambda match: _read(_SQL_FOLDER / "shared" / f"{match[1]}.sql"),
        statement,
    )


def _read(path: Path) -> str:
    return expand_macros(path.read_text(encoding="utf-8").strip())


def sql_definitions() -> dict[str, str]:
    """Return the reference query for each analysis expressible in SQL, keyed by analysis name."""
    return {path.stem: _read(path) for path in sorted(_SQL_FOLDER.glob("*.sql"))}
