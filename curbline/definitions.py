"""Reference SQL (DuckDB dialect) that defines query results independently of the Spark implementation.

Each package stores its statements in its ``sql`` directory, one per file. A ``${name}`` placeholder
expands to the named statement, so shared steps such as decoding are written once. A query declares
its reference SQL with :func:`defined_by`, and the tests verify that the results match.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def defined_by(name: str) -> Callable[[Query], Query]:
    """Declare that a query, run with its default arguments, returns the same rows as ``sql/<name>.sql``."""

    def decorator(query: Query) -> Query:
        query.definition_name = name
        return query

    return decorator


def get_sql_definition(query: Query) -> str | None:
    """Return the query's expanded reference SQL, or ``None`` if it has no SQL equivalent."""
    name = getattr(query, "definition_name", None)
    return definition(name) if name else None


def definition(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return expand_sql(_files()[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the named statement in parentheses."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{definition(match[1])})", statement
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
