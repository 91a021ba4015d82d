"""Discovery of named queries and loading of their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "annotation",
    "facts",
    "profiles",
    "features",
    "classifiers",
    "matching",
    "exploration",
    "streams",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every topic's `queries` module, keyed by name."""
    modules = [import_module(f"{__package__}.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """Load the DuckDB SQL that reproduces `query` from the input tables, or None if it has none."""
    package = inspect.getmodule(query).__package__
    sql_file = package and resources.files(package) / f"{query.__name__}.sql"
    return (
        prepend_shared_sql(sql_file.read_text())
        if sql_file and sql_file.is_file()
        else None
    )


def prepend_shared_sql(statement: str) -> str:
    """Prepend `shared/a.sql` and `shared/b.sql` as CTEs if `statement` has `-- uses: a, b`."""
    ctes = {}
    _resolve_shared_sql(statement, ctes)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_shared_sql(statement: str, resolved: dict[str, str]) -> None:
    """Recursively add the shared SQL that `statement` uses to `resolved`, in dependency order."""
    for dependency_list in _USES_PATTERN.findall(statement):
        for name in dependency_list.split(", "):
            if name not in resolved:
                sql = (
                    resources.files(__package__) / "shared" / f"{name}.sql"
                ).read_text()
                _resolve_shared_sql(sql, resolved)
                resolved[name] = sql
