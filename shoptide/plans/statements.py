"""Reference SQL, in DuckDB's dialect, for jobs with exact results.

Each statement is a ``.sql`` file next to its job. It defines the expected output as simply as
possible, without optimizing for scale, and the tests compare the job against it. A first line of
``-- uses: a, b`` declares dependencies on other statements, exposed as CTEs under their names.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _files()


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, in topological order."""
    sql = _files()[name].read_text(encoding="utf-8")
    header = sql.partition("\n")[0]
    sql_by_name: dict[str, str] = {}
    if header.startswith(_USES_PREFIX):
        for dependency in header.removeprefix(_USES_PREFIX).split(","):
            sql_by_name |= _resolve_dependencies(dependency.strip())
    return {**sql_by_name, name: sql}


def sql_for(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies included as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
