"""Independent DuckDB SQL implementations of the queries, used to cross-check their results.

Each query that can be expressed in SQL has a ``.sql`` file of the same name next to its module. The statements
read the raw tables by domain name and build on shared CTEs for the cleaned tables and the wide table.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_FILES = [
    Path(__file__).parent / "operators" / name
    for name in ("cleaned_tables.sql", "wide_table.sql")
]


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query function's SQL file, which may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_query_sql(query: Callable) -> str:
    """Load the complete SQL statement for a query function, including the shared CTEs."""
    return with_shared_definitions(get_sql_path(query).read_text(encoding="utf-8"))


def with_shared_definitions(select_sql: str) -> str:
    """Wrap ``select_sql`` in a statement that defines the cleaned tables and the wide table as CTEs."""
    shared_ctes = ",\n".join(
        path.read_text(encoding="utf-8").strip() for path in _SHARED_SQL_FILES
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{select_sql}\n)"
