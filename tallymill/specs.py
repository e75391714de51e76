"""Reference queries for the job results, written in plain DuckDB SQL.

The ``sql`` folder next to a job's code has one file per result. The library never runs these
queries: they document the result, and the tests compare the Spark output against them. A
``-- uses: a, b`` line exposes ``a.sql`` and ``b.sql`` as CTEs with those names.
"""

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def spec_sql(name: str) -> str:
    """Build a self-contained query for a spec, over views named after the input tables."""
    ctes: dict[str, str] = {}
    _collect_sql_parts(name, ctes)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _collect_sql_parts(name: str, ctes: dict[str, str]) -> None:
    (path,) = Path(__file__).parent.glob(f"**/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in _USES.findall(sql):
        for dependency in line.split(", "):
            _collect_sql_parts(dependency, ctes)
    ctes.setdefault(name, sql)
