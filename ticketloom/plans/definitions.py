"""Reference SQL queries for the job outputs, in DuckDB's dialect.

They are written for clarity rather than scale: tests compare the Spark jobs' results against them.
Each query reads input tables by name and lists the queries it depends on in a ``-- uses:`` comment.
"""

import re
from importlib.resources import files

_SQL_DIR = files("ticketloom.plans") / "sql"


def sql_for(name: str) -> str:
    """Return the query in ``sql/<name>.sql`` with its transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})"
        for cte_name, query in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _steps(dependency)
    return ctes | {name: query}
