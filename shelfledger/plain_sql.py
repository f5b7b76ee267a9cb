"""DuckDB reference queries for the jobs, stored in the ``sql`` folder next to each job's code.

They are written for clarity, not speed, and the tests compare the Spark jobs against them. A query references input
tables by name, and may reference any other query by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build the SQL for the named query, including its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte
                    for dependency in dependencies
                    for cte in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )
