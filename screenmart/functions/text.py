"""Parsing helpers for manually entered text. Trimming removes ASCII spaces only."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenmart.functions.names import column, escaped

# Encodings of missing, true and false values in the source forms.
SENTINELS = ("?",)
TRUE_VALUES = ("yes", "y", "1")
FALSE_VALUES = ("no", "n", "0")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NUMERIC_PATTERNS = {
    "tinyint": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "float": _DECIMAL_PATTERN,
    "double": _DECIMAL_PATTERN,
}

# Matches a comma and the following field. Possessive quantifiers keep matching linear on very long fields.
_CSV_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_sentinel(col: str, sentinels: Sequence[str] = SENTINELS) -> Column:
    """Return whether the trimmed value is a missing-value sentinel."""
    return (
        F.expr(
            f"trim({escaped(col)}) IN ({', '.join(map(_sql_string_literal, sentinels))})"
        )
        if sentinels
        else F.lit(False)
    )


def is_quoted(col: str, quote: str = "'") -> Column:
    """Return whether the untrimmed value starts or ends with the quote character."""
    return column(col).startswith(quote) | column(col).endswith(quote)


def unquote(col: str, quote: str = "'") -> Column:
    """Strip at most one leading and one trailing quote character, then trim the result."""
    col_sql = escaped(col)
    quote_sql = _sql_string_literal(quote)
    leading = f"int(startswith({col_sql}, {quote_sql}))"
    trailing = f"int(endswith({col_sql}, {quote_sql}))"
    return F.expr(
        f"trim(substr({col_sql}, 1 + {leading}, length({col_sql}) - {leading} - {trailing}))"
    )


def parse_boolean(
    col: str,
    true_values: Sequence[str] = TRUE_VALUES,
    false_values: Sequence[str] = FALSE_VALUES,
) -> Column:
    """Parse a column as boolean, case-insensitively and without trimming. Unrecognised values become null."""
    value_map = {
        value.lower(): value in true_values for value in (*false_values, *true_values)
    }
    entries = ", ".join(
        f"{_sql_string_literal(value)}, {parsed}" for value, parsed in value_map.items()
    )
    return F.expr(f"try_element_at(map({entries}), lower({escaped(col)}))")


def is_integer_string(text: Column) -> Column:
    """Return whether the text is an optionally signed string of ASCII digits, with no length limit."""
    return text.rlike(_INTEGER_PATTERN)


def try_parse(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed or out of range.

    Numbers must be plain ASCII. Spark's cast alone would also accept tabs, ``NaN``, ``1d`` and hexadecimal.
    """
    value = text.try_cast(data_type)
    pattern = _NUMERIC_PATTERNS.get(data_type)
    return F.when(text.rlike(pattern), value) if pattern else value


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields. Fields may be double-quoted, with inner quotes escaped by doubling.

    ``from_csv`` needs the number of fields in advance and does not expose a line's actual field count.
    """

    def unquote_field(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote_field)).otherwise(
        F.split(line, ",")
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in input order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
