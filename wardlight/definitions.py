"""Load the reference SQL definitions stored next to the jobs, one ``<query>.sql`` file per query.

Each file specifies a query's expected result in DuckDB SQL and is not optimized for scale. The
tests compare the Spark jobs against them. A file declares its dependencies on other definitions
with a line such as ``-- uses: parse_packets, normalize_event_time``.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_sql_texts() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _parse_dependencies(sql: str) -> list[str]:
    dependencies = []
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for name in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                dependencies += [*_parse_dependencies(_load_sql_texts()[name]), name]
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(sql: str) -> str:
    """Prepend the definitions that ``sql`` depends on as common table expressions."""
    ctes = [
        f"{name} AS (\n{_load_sql_texts()[name]})" for name in _parse_dependencies(sql)
    ]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


def has_definition(name: str) -> bool:
    """Check whether query ``name`` has a SQL definition. Estimates and trained models have none."""
    return name in _load_sql_texts()


def get_definition(name: str) -> str:
    """Return a standalone SQL statement that computes query ``name`` from the input tables."""
    return build_standalone_sql(_load_sql_texts()[name])
