"""Load the DuckDB reference SQL that defines a query's expected result independently of its Spark code.

Each query's SQL file is named after the query and stored in the ``sql`` directory next to its module. A first line
such as ``-- with: deal_metrics`` includes shared SQL from ``dealwright/sql`` as common table expressions (CTEs).
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE_DIRECTIVE = "-- with:"


def get_reference_sql(query: Callable) -> str | None:
    """Return a SQL statement equivalent to the query with default arguments, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(sql: str) -> str:
    """Combine the SQL and the shared CTEs it includes into a single statement."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_shared_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    """Resolve includes recursively and return each CTE's SQL by name, in dependency order."""
    ctes: dict[str, str] = {}
    if sql.startswith(_INCLUDE_DIRECTIVE):
        for name in sql.splitlines()[0].removeprefix(_INCLUDE_DIRECTIVE).split():
            cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= {**_resolve_shared_ctes(cte_sql), name: cte_sql}
    return ctes
