"""DuckDB reference SQL for the queries that have an exact result.

The SQL is written independently of the Spark code and serves as a test oracle. A statement can
depend on other files: `-- uses: a, b` adds them as CTEs, and `-- include: a` inlines one.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"^-- include: (.+)\n", re.MULTILINE)


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Return the SQL for the query `name` with all dependencies resolved."""
    return prepend_dependency_ctes(_read(name))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the transitive `-- uses:` dependencies of `statement` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in ctes:
                collect_dependencies(_read(name))
                ctes[name] = f"{name} AS MATERIALIZED (\n{_read(name)})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"


def _read(name: str) -> str:
    directory = _SQL_DIR if has_sql(name) else _SQL_DIR / "parts"
    sql = (directory / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: _read(match[1]), sql)
