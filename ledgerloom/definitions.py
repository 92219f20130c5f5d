"""Reference SQL implementations of the jobs (DuckDB dialect).

The queries are in the ``sql`` directory next to each job's code, and tests compare job output
against them. They read the raw tables by name, in a UTC session, and favour clarity over speed.
``${name}`` includes the statement from another file, and ``core/sql/relations.sql`` defines the
typed relations, such as ``trades``, that are available to every query.
"""

import re
from functools import cache
from pathlib import Path


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _files()


def get_job_sql(name: str) -> str:
    """Return a self-contained query that computes the job's output from the raw tables."""
    return f"{_expand_sql_includes('relations')}\nSELECT * FROM (\n{_expand_sql_includes(name)})"


def _expand_sql_includes(name: str) -> str:
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: _expand_sql_includes(match[1]), sql)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
