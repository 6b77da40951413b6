"""Named reports and jobs over a folder of saved tables.

A query is a public function of this package that takes `(spark, data_dir)` and returns a DataFrame.
Queries never modify the tables: a job that changes a bucket works on a clone in the shared folder.
Where a result can be expressed in plain SQL, `sql/NAME.sql` is the reference that the query is tested against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if (
                function.__module__ == module.__name__
                and has_query_signature
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries


def sql_specifications() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query that has it. The SQL reads views named after the tables."""
    return {name: expand_sql(sql) for name, sql in _load_sql_files("sql").items()}


def expand_sql(sql: str) -> str:
    """Replace every `$name` in SQL with the subquery or expression in `sql/shared/name.sql`."""
    fragments = {
        name: f"({fragment})"
        for name, fragment in _load_sql_files("sql/shared").items()
    }
    while (expanded := Template(sql).safe_substitute(fragments)) != sql:
        sql = expanded
    return sql


def _load_sql_files(folder: str) -> dict[str, str]:
    files = sorted(
        resources.files(__name__).joinpath(folder).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
