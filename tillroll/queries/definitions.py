"""Reference DuckDB SQL for the queries, used to verify the Spark plans independently.

Each definition references the input tables by name. A `-- uses: a, b` line declares dependencies
on other definitions.
"""

import re
from importlib.resources import files

_SQL_DIR = files("tillroll.queries") / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model-based queries do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def get_sql(name: str) -> str:
    """Return a self-contained SQL statement that computes the query from the input tables."""
    return prepend_ctes(f"-- uses: {name}\nSELECT * FROM {name}")


def prepend_ctes(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^\s*-- uses: (.+)$", statement, re.MULTILINE):
        for name in line.split(", "):
            sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
