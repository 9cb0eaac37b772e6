"""Helpers for escaping and sanitising column names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9]+"


def escaped(name: str) -> str:
    """Quote an identifier with backticks so dots, spaces and slashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Reference a column by its literal name. Column expressions are returned unchanged."""
    return F.expr(escaped(name)) if isinstance(name, str) else name


def columns(names: Iterable[str | Column]) -> list[Column]:
    """Reference multiple columns by their literal names."""
    return [column(name) for name in names]


def safe_name(name: str) -> str:
    """Sanitise a name to lowercase ASCII letters, digits and inner underscores: ``Class/ASD`` becomes ``class_asd``.

    The result never starts with an underscore, as that prefix is reserved for the operators' helper columns.
    """
    return re.sub(_UNSAFE_CHARS_PATTERN, "_", name).strip("_").lower()


def as_safe_name(name: Column) -> Column:
    """Apply the ``safe_name`` rules to column values, such as CSV header fields."""
    return F.lower(
        F.btrim(F.regexp_replace(name, _UNSAFE_CHARS_PATTERN, "_"), F.lit("_"))
    )
