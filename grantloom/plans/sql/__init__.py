"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark code. Not designed to scale.

`<query>.sql` defines the query of that name. A `-- uses: a, b` line declares dependencies on other files in this
directory or in `views`, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Map each query that has a SQL file to a self-contained statement over the input tables."""
    return {
        path.stem: build_statement(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def build_statement(name: str, **overrides: str) -> str:
    """Build the SQL for a query or view with its dependencies as CTEs. `overrides` replaces CTE bodies by name."""
    ctes = _resolve_dependencies(name) | overrides
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    sql, ctes = path.read_text(encoding="utf-8"), {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
