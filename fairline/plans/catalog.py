"""Discovery of named queries and their reference DuckDB SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fairline.plans import (
    bookmakers,
    checks,
    comparisons,
    fitted,
    ingestion,
    layers,
    markets,
    serving,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    layers,
    steps,
    checks,
    serving,
    bookmakers,
    markets,
    comparisons,
    fitted,
    streams,
)

SQL_FOLDER = resources.files("fairline.plans") / "sql"


def get_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate queries and fitted models do not."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` with its dependencies inlined as CTEs, so it needs only the source tables.

    Each file declares its dependencies in a ``-- uses:`` line.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
