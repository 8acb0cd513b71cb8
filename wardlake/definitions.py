"""Reference SQL implementations of the jobs.

Each ``sql/<name>.sql`` defines the expected result of the job of that name, in the DuckDB dialect and without
regard to scale. The tests compare the Spark jobs against these statements. A statement may reference others
as tables by listing them in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Load every SQL statement in the package, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def definition_sql(name: str) -> str:
    """Return a job's self-contained reference query, which reads the input tables by name."""
    return with_dependency_ctes(statements()[name])


def with_dependency_ctes(statement: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    direct = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct
            for dep in (*_resolve_dependencies(statements()[name]), name)
        )
    )
