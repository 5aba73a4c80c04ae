"""Load the reference .sql files stored alongside the jobs.

Each file defines the expected output of the job of the same name in plain DuckDB SQL, without optimizing for
scale. Tests compare the jobs against these queries. In a file, `${name}` includes `name.sql` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_plain_sql(name: str) -> str:
    """Return the SQL statement for `name` with all includes expanded."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace every `${name}` with the statement in `name.sql`, as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_plain_sql(match[1])})", statement
    )
