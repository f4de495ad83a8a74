"""DuckDB reference queries that define each job's expected output. The tests compare job results against them.

Each query is stored as ``<name>.sql`` next to the code it describes and can include another query with ``{{name}}``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from query name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_query(name: str) -> str:
    """Return the named query with its includes expanded, so it references only the input tables."""
    template = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda include: f"(\n{build_query(include[1])})", template
    )
