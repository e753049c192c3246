"""Reference SQL definitions for validating query results with DuckDB.

Each definition is stored next to its query's module, as ``sql/<function name>.sql``, and reads
the input tables as views. It is written for clarity on one machine, not for scale. ``$name`` is a
placeholder for the shared subquery in ``skyledger/sql/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def load_sql_definition(query: Callable) -> str | None:
    """Return the expanded SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        expand_subqueries(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with its shared subquery, in parentheses."""

    def load_subquery(match: re.Match) -> str:
        subquery_sql = (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"(\n{expand_subqueries(subquery_sql)})"

    return re.sub(r"\$([a-z_]+)", load_subquery, sql)
