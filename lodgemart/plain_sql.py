"""Reference implementations of the queries in plain DuckDB SQL, used as a specification to test against.

Each statement is stored in the `sql` directory of its query's package and favours obvious correctness
over speed. A `$name` placeholder refers to the result of the statement with that name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a query has a reference SQL statement. Most estimates and trained models don't."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a self-contained SQL statement that reads from views named after the source tables."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each `$name` placeholder with the named statement as a parenthesized subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
