"""Independent DuckDB SQL reference implementations of the queries, using their default options.

`sql/NAME.sql`, next to the module that defines query NAME, implements it against the input tables.
It may reference the shared relations in `sql/shared/`, each named after its file.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

# Statements that omit id columns, because the ids are database-generated or depend on micro-batching.
WITHOUT_IDS = (
    "stream_sync_training",
    "stream_upsert_employees",
    "sync_employees_database",
    "sync_training_database",
)


def statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(_load_statements())


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for the query, prepending the shared relations it uses as CTEs."""
    shared_sql = _read_sql_files("sql/shared")
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if relation in shared_sql and relation not in ctes:
                collect_ctes(shared_sql[relation])
                ctes[relation] = (
                    f"{relation} AS MATERIALIZED (\n{shared_sql[relation]})"
                )

    query_sql = _load_statements()[name]
    collect_ctes(query_sql)
    if not ctes:
        return query_sql
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query_sql})"


def _load_statements() -> dict[str, str]:
    return _read_sql_files("sql") | _read_sql_files("steps/sql")


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    sql_files = (
        file
        for file in files(__package__).joinpath(folder).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
