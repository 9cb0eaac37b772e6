"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify each query's result."""

import re
from importlib.resources import files

_SQL_DIR = files("screenmart.queries") / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def expand_includes(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named SQL definition as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` and expand its includes. The statement references the input tables by name."""
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
