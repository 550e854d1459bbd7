"""DuckDB SQL reference implementations of corpus queries, used to cross-check the Spark results."""

from importlib.resources import files

_SQL_DIR = files("tillroll.llm") / "sql"

CONTAMINATION_SQL = (_SQL_DIR / "contamination.sql").read_text(encoding="utf-8")
ARCHIVED_PAGES_SQL = (_SQL_DIR / "archived_pages.sql").read_text(encoding="utf-8")
