"""DuckDB reference queries that define each job's expected result. Used only by the tests.

Each query lives in ``sql/<name>.sql`` next to the job's module and is written for clarity rather
than scale. A line of the form ``-- with: first, second as alias`` lists other SQL files to
prepend, in order, as common table expressions (CTEs).
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_statement(name: str) -> str:
    """Build the named query, including its CTEs, to run against a data directory's tables."""
    query = _load_statements()[name]
    ctes = []
    for line in re.findall(r"^-- with: (.*)$", query, re.MULTILINE):
        for entry in line.split(", "):
            source, _, alias = entry.partition(" as ")
            ctes.append(f"{alias or source} AS (\n{_load_statements()[source]})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def expected_sql(job: Callable) -> str | None:
    """Return a job's reference query, or None for approximate, heuristic and ML jobs."""
    return build_statement(job.__name__) if job.__name__ in _load_statements() else None
