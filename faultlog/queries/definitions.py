"""Reference SQL (DuckDB dialect) for each query's expected result, not tuned for scale.

``sql/<query>.sql`` can reference the CTEs in ``sql/shared`` by file name. Some CTEs read from an
alias that the query binds with a directive such as ``-- let series = stored_series``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql_definition(name: str) -> str:
    """Load the named query as a self-contained SQL statement over the input tables."""
    return with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query references, in dependency order."""
    available_ctes = {
        path.stem: path.read_text() for path in _SQL_DIR.glob("shared/*.sql")
    }
    for alias, cte_name in re.findall(r"^-- let (\w+) = (\w+)$", query, re.MULTILINE):
        available_ctes[alias] = f"SELECT * FROM {cte_name}\n"

    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for cte_name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if cte_name in available_ctes and cte_name not in required_ctes:
                resolve_dependencies(available_ctes[cte_name])
                required_ctes[cte_name] = available_ctes[cte_name]

    resolve_dependencies(query)
    if not required_ctes:
        return query
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in required_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
