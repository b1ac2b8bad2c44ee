"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder. They serve as documentation and produce the expected results for tests.
A statement declares its dependencies on its first line, for example ``-- uses: song_day_rows, title_popularity``.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        resolved for dep in deps for resolved in _resolve_dependencies(dep.strip())
    ] + [name]


def has_sql_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL definition."""
    return name in _load_statements()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name``, over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
