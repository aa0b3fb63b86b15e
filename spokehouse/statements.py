"""Reference SQL implementations of the jobs, used to cross-check the Spark code.

Each package keeps its statements in ``sql/<name>.sql``, written in DuckDB's dialect for a UTC
session. Statements reference feeds and other statements by name. They favour clarity over speed,
and no job runs them.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")


def load_statement(name: str) -> str:
    """Return the named statement with its dependencies included."""
    return expand_dependencies(f"select * from {name}")


def expand_dependencies(sql: str, **overrides: str) -> str:
    """Prepend referenced statements as CTEs, using self-contained ``overrides`` where given."""
    ctes = {name: f"{name} as ({body})" for name, body in overrides.items()}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_NAME_PATTERN.findall(query):
            if name in _files() and name not in ctes:
                body = _files()[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = f"{name} as (\n{body})"

    collect_dependencies(sql)
    if not ctes:
        return sql
    return "with " + ",\n".join(ctes.values()) + f"\nselect * from ({sql})"


def over(hires_sql: str, name: str) -> str:
    """Return the named statement with ``hires_sql`` substituted for ``cycle_hire``."""
    subquery = f"with cycle_hire as (select * from given) select * from ({load_statement(name)})"
    return f"with given as ({hires_sql}) select * from ({subquery})"


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_files())


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
