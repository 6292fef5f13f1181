"""Reference DuckDB SQL that defines each query's expected result independently of Spark."""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_statement(name: str) -> str:
    """Load and expand ``<name>.sql``, ready to run on views named after the input tables."""
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"there is no statement named {name}")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as includes."""
    return {path.stem for path in Path(__file__).parent.glob("*/*.sql")}
