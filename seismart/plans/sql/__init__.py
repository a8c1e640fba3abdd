"""DuckDB reference queries over the input tables, used by the tests to verify job output.

Each file holds one query. A ``-- uses: a, b`` header on the first line lists the files to include
as CTEs, and ``$name(argument)`` expands to the expression in ``macros/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_MACRO_CALL_PATTERN = re.compile(r"\$(\w+)\(((?:[^()$]|\([^()$]*\))*)\)")


def has_query(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (_SQL_DIR / f"{name}.sql").exists()


def statement(name: str) -> str:
    """Load the named query and render it as a self-contained statement."""
    return render_query(_read(name))


def render_query(query: str) -> str:
    """Inline a query's dependencies as CTEs and expand its macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        header = re.match(r"-- uses: (.*)", sql)
        for name in header[1].split(", ") if header else ():
            if name not in ctes:
                collect_dependencies(_read(name))
                ctes[name] = _read(name)

    collect_dependencies(query)
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    full_query = f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if ctes else query
    return _MACRO_CALL_PATTERN.sub(
        lambda match: f"({_read(f'macros/{match[1]}').replace('$value', f'({match[2]})')}\n)",
        full_query,
    )


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
