"""Row-level cleaning transformations and a declarative spec that applies them in the required order.

Only deduplication shuffles. All other steps are projections or filters and also work on streaming DataFrames.

Whole-stage codegen fuses the steps into one method, and the JVM won't JIT-compile a method over 8,000 bytes. The
expressions are chosen to keep all cleaning steps for a form well below that limit.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from screenmart.functions.dates import timestamp_or_now
from screenmart.functions.names import column, columns, escaped, safe_name
from screenmart.functions.numbers import bucketize, row_hash
from screenmart.functions.text import (
    FALSE_VALUES,
    SENTINELS,
    TRUE_VALUES,
    parse_boolean,
    is_sentinel,
    try_parse,
    unquote,
)
from screenmart.operators.row_packing import RowPacking

# Hot rows are detected by sampling. This only affects where they are deduplicated, not the final result.
_SAMPLE_FRACTION = 0.01


def _transform_string_columns(
    df: DataFrame, cols: Collection[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Cast columns to string and transform them. Schema inference may read a clean CSV column as numeric or boolean."""
    non_string_cols = [
        name for name in cols if not isinstance(df.schema[name].dataType, StringType)
    ]
    if non_string_cols:
        df = df.withColumns(
            {name: column(name).cast("string") for name in non_string_cols}
        )
    return df.withColumns({name: transform(name) for name in cols})


def sanitize_names(df: DataFrame) -> DataFrame:
    """Sanitize column names for storage. Raises ``ValueError`` if any resulting name is duplicated or empty."""
    sanitized_names = [safe_name(name) for name in df.columns]
    invalid_cols = [
        old
        for old, new in zip(df.columns, sanitized_names)
        if not new or sanitized_names.count(new) > 1
    ]
    if invalid_cols:
        raise ValueError(
            f"These columns have no safe name of their own: {invalid_cols}"
        )
    return df.toDF(*sanitized_names)


def add_ingest_metadata(
    df: DataFrame, source: str | Column, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp and source file. ``source`` is a literal name or a column expression."""
    return df.withColumns(
        {"ingested_at": timestamp_or_now(ingested_at), "source_file": F.lit(source)}
    )


def add_processed_at(df: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Add the same processing timestamp to every row."""
    return df.withColumn("processed_at", timestamp_or_now(processed_at))


def nullify_sentinels(
    df: DataFrame,
    sentinels: Sequence[str] = SENTINELS,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Replace sentinel values with null, by default in every string column. Other values are not trimmed."""
    if cols is None:
        cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return _transform_string_columns(
        df, cols, lambda name: F.when(~is_sentinel(name, sentinels), column(name))
    )


def strip_quotes(df: DataFrame, cols: Sequence[str], quote: str = "'") -> DataFrame:
    """Remove one leading and one trailing quote, then trim. A quote with a space outside it is not removed."""
    return _transform_string_columns(df, cols, lambda name: unquote(name, quote))


def canonicalize(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Map spelling variants to their canonical form, ignoring case. Unmapped values keep their case."""
    replacements = [
        F.when(F.lower(column(col)) == variant.lower(), canonical)
        for variant, canonical in mapping.items()
    ]
    return _transform_string_columns(
        df, [col], lambda name: F.coalesce(*replacements, column(name))
    )


def lowercase(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert the values in the given columns to lowercase."""
    return _transform_string_columns(df, cols, lambda name: F.lower(column(name)))


def try_cast_columns(
    df: DataFrame, types: Mapping[str, str], trim: bool = True
) -> DataFrame:
    """Cast strings to the given types. Malformed values become null."""
    return _transform_string_columns(
        df,
        types,
        lambda name: try_parse(
            F.trim(column(name)) if trim else column(name), types[name]
        ),
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Trim strings and cast them to the given types. Malformed values fail the job regardless of ANSI mode."""

    def cast_or_raise(name: str) -> Column:
        trimmed = F.trim(column(name))
        error = F.raise_error(
            F.concat(F.lit(f"Malformed {types[name]} in column {name}: "), trimmed)
        )
        return F.when(
            F.isnotnull(trimmed), F.coalesce(try_parse(trimmed, types[name]), error)
        )

    return _transform_string_columns(df, types, cast_or_raise)


def null_outside_range(
    df: DataFrame, col: str, lower: float, upper: float
) -> DataFrame:
    """Replace values outside the inclusive range with null, without dropping rows."""
    return df.withColumn(col, F.when(column(col).between(lower, upper), column(col)))


def to_boolean(
    df: DataFrame,
    cols: Sequence[str],
    true_values: Sequence[str] = TRUE_VALUES,
    false_values: Sequence[str] = FALSE_VALUES,
) -> DataFrame:
    """Parse strings as booleans, ignoring case but without trimming. Unrecognized values become null."""
    return _transform_string_columns(
        df, cols, lambda name: parse_boolean(name, true_values, false_values)
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously. Unlike Spark's built-in renaming, this raises if a source column is missing."""
    missing_cols = sorted(set(mapping) - set(df.columns))
    if missing_cols:
        raise ValueError(f"Cannot rename {missing_cols}; the table has {df.columns}")
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def add_row_sum(df: DataFrame, cols: Sequence[str], output_col: str) -> DataFrame:
    """Add a row-wise sum, widening integers to bigint. The sum is null on overflow or if any input is null."""
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    terms = [
        column(name).cast("bigint") if name in integer_cols else column(name)
        for name in cols
    ]
    return df.withColumn(output_col, reduce(F.try_add, terms))


def flag_mismatch(
    df: DataFrame, left_col: str, right_col: str, output_col: str
) -> DataFrame:
    """Flag rows where two columns differ. The flag is null if either value is null."""
    return df.withColumn(output_col, column(left_col) != column(right_col))


def bucketize_column(
    df: DataFrame,
    col: str,
    edges: Sequence[float],
    labels: Sequence[str],
    null_label: str | None,
    output_col: str,
) -> DataFrame:
    """Bin a numeric column into labeled buckets, using ``edges`` as exclusive upper bounds."""
    return df.withColumn(output_col, bucketize(column(col), edges, labels, null_label))


def project(
    df: DataFrame, keep: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns in order (all columns by default), omitting those in ``exclude``."""
    return df.select(
        columns(
            name
            for name in (df.columns if keep is None else keep)
            if name not in exclude
        )
    )


def select_flagged_rows(df: DataFrame, flag_col: str, cols: Sequence[str]) -> DataFrame:
    """Select the given columns from rows where the flag is true."""
    return df.filter(column(flag_col)).select(columns(cols))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return df.dropna(subset=[escaped(name) for name in cols])


def deduplicate(df: DataFrame, packed: bool = False) -> DataFrame:
    """Drop exact duplicate rows. Map-side aggregation keeps heavily duplicated rows from causing skew.

    ``packed`` reduces memory and disk usage, but prevents column pruning when a query only needs the distinct
    values of a few columns. The result is the same either way.
    """
    if not packed:
        return df.dropDuplicates()
    packing = RowPacking(df.schema)
    return packing.unpack(packing.pack(df).dropDuplicates())


def deduplicate_hot_rows(df: DataFrame, threshold: int, by: Sequence[str]) -> DataFrame:
    """Deduplicate rows that occur roughly ``threshold`` times or more, to prevent downstream skew.

    Rows are selected by the ``by`` columns, which should be cheap to compute. All rows with a hot key are deduplicated.
    """
    key_hash = row_hash(columns(by))
    counts_df = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash, row_hash(columns(df.columns)))
        .count()
    )
    hot_hashes = [
        key
        for key, _, _ in counts_df.filter(
            F.col("count") > threshold * _SAMPLE_FRACTION
        ).collect()
    ]
    if not hot_hashes:
        return df
    return df.filter(~key_hash.isin(hot_hashes)).unionByName(
        deduplicate(df.filter(key_hash.isin(hot_hashes)))
    )


@dataclass(frozen=True)
class SumCheck:
    """A check that columns add up to a reported total, with output column names for the sum and mismatch flag."""

    terms: Sequence[str]
    reported: str
    sum_name: str
    flag_name: str


@dataclass(frozen=True)
class CleaningSpec:
    """Per-column cleaning rules. ``sum_check`` uses the renamed columns; all other rules use the raw names.

    ``marked`` lists columns that may contain ``sentinels``. Booleans can be omitted, as unknown values become null.
    """

    marked: Sequence[str] = ()
    quoted: Sequence[str] = ()
    spellings: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    lowercased: Sequence[str] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    booleans: Sequence[str] = ()
    renames: Mapping[str, str] = field(default_factory=dict)
    sum_check: SumCheck | None = None
    sentinels: Sequence[str] = SENTINELS


def clean_values(df: DataFrame, spec: CleaningSpec, strict: bool = False) -> DataFrame:
    """Apply the spec's cleaning rules. With ``strict``, malformed numbers fail the job instead of becoming null.

    Order matters: sentinels are nullified before quotes are stripped, so a quoted sentinel remains a category.
    """
    df = nullify_sentinels(df, spec.sentinels, spec.marked)
    df = strip_quotes(df, spec.quoted)
    for col, mapping in spec.spellings.items():
        df = canonicalize(df, col, mapping)
    df = lowercase(df, spec.lowercased)
    df = cast_columns(df, spec.types) if strict else try_cast_columns(df, spec.types)
    for col, (lower, upper) in spec.ranges.items():
        df = null_outside_range(df, col, lower, upper)
    df = to_boolean(df, spec.booleans)
    return rename_columns(df, spec.renames)


def apply_sum_check(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Add the computed sum and mismatch flag to cleaned rows, if the spec defines a sum check.

    A sum that overflows the data type of the reported total is flagged and set to null.
    """
    if (check := spec.sum_check) is None:
        return df
    flagged_df = flag_mismatch(
        add_row_sum(df, check.terms, check.sum_name),
        check.sum_name,
        check.reported,
        check.flag_name,
    )
    return flagged_df.withColumn(
        check.sum_name,
        column(check.sum_name).try_cast(df.schema[check.reported].dataType),
    )
