"""Independent DuckDB SQL reference queries, used by tests to verify job outputs.

Each file holds one SELECT over the input tables. A ``-- uses: a, b`` line makes the results of other
files available as tables, and ``${NAME}`` expands to the column name constant in :mod:`stationcast.grains`.
"""

import re
from collections.abc import Collection
from functools import cache
from importlib import resources

from stationcast import grains

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{([A-Z_]+)\}")


@cache
def names() -> frozenset[str]:
    entries = resources.files(__name__).iterdir()
    return frozenset(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )


def _resolve_dependencies(
    name: str, provided_tables: Collection[str]
) -> dict[str, str]:
    """Return the SQL of a query and its transitive dependencies, keyed by name in dependency order."""
    query = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    queries: dict[str, str] = {}
    for line in _USES_PATTERN.findall(query):
        for dependency in line.split(", "):
            queries |= (
                {}
                if dependency in provided_tables
                else _resolve_dependencies(dependency, provided_tables)
            )
    return queries | {
        name: _PLACEHOLDER_PATTERN.sub(lambda match: getattr(grains, match[1]), query)
    }


def build_statement(name: str, provided_tables: Collection[str] = ()) -> str:
    """Build query ``name`` with its dependencies as CTEs. It needs only the input tables and ``provided_tables``."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{query})"
        for table, query in _resolve_dependencies(name, provided_tables).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
