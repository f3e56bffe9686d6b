"""Reference SQL definitions of the job outputs.

Most jobs have an accompanying `.sql` file that defines their result as simply as possible, in
DuckDB's dialect, for the default settings and without optimizing for scale. These queries are the
source of truth for business rules, and the tests validate the Spark plans against them. A `${name}`
placeholder expands to the contents of `name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_definition(name: str) -> str:
    """Load and expand the named query, which reads from views named after the input tables."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return expand_definitions(path.read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with its SQL definition."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{get_definition(match[1])}", sql)
