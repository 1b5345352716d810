"""Check each query that has a companion SQL file against DuckDB's result for that file."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

import pytest

import tallylake
from tallylake.crosscheck import get_sql_path, load_query_sql
from tests.support import assert_matches_sql


def _discover_sql_queries() -> list[Callable]:
    packages = {path.parent for path in Path(tallylake.__file__).parent.glob("*/*.sql")}
    module_names = sorted(
        f"tallylake.{pkg.name}.{path.stem}"
        for pkg in packages
        for path in pkg.glob("[!_]*.py")
    )
    modules = map(importlib.import_module, module_names)
    return [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and get_sql_path(function).exists()
    ]


QUERIES = _discover_sql_queries()


def test_no_orphaned_sql_files():
    sql_names = {path.stem for path in Path(tallylake.__file__).parent.rglob("*.sql")}
    assert sql_names - {query.__name__ for query in QUERIES} == {
        "cleaned_tables",
        "wide_table",
    }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, query, data_dir):
    assert_matches_sql(result_of(query, data_dir), data_dir, load_query_sql(query))
